"""Readers: Parquet and CSV tables, and the paged sales API."""

from rentlake.sources.tables import CSV_OPTIONS, CSV_TIMESTAMP_FORMAT, Tables, read_csv_table, write_csv_table

__all__ = ["CSV_OPTIONS", "CSV_TIMESTAMP_FORMAT", "Tables", "read_csv_table", "write_csv_table"]
