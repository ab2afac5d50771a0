"""Readers and writers: Parquet tables, CSV files and the paginated JSON feed."""
