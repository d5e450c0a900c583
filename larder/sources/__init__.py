"""Data I/O: table schemas, CSV and Parquet tables, deliveries and output folders."""
