"""Analytical reports on song plays, listeners and usage patterns."""
