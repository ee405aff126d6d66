"""Typed scans of the venue tables and Parquet result tables."""
