"""Source profiling, and pre-load and post-load data quality checks for the star schema."""
