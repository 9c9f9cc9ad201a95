"""Warehouse namespaces and tables in the Spark catalog, and utilities for writing to them safely."""
