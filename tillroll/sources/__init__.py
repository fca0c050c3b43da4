"""Readers and writers for landed data: Parquet exports, CSV files and workbooks."""
