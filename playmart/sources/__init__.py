"""Readers for raw files and source tables, and parsers that convert raw JSON into typed records."""
