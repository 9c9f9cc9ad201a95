"""A Spark warehouse for music streaming data that builds a star schema and reports from raw logs and song files."""

__version__ = "0.1.0"
