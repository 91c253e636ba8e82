"""Readers for the raw inputs: landed Parquet, daily extract files, and uploaded CSV or JSON."""
