"""Batch jobs that build and update the star schema."""
