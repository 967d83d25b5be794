"""Data sources and storage: CSV extracts, Parquet tables and the catalog."""
