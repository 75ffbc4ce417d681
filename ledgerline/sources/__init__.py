"""Readers and writers for Parquet, CSV and JDBC tables."""

from ledgerline.sources.files import CSV_ROUND_TRIP_OPTIONS, read_csv, read_jdbc, read_parquet

__all__ = [
    "CSV_ROUND_TRIP_OPTIONS",
    "read_csv",
    "read_jdbc",
    "read_parquet",
]
