"""Data sources and sinks: CSV exports, Parquet tables, JSON reports and synthetic data."""
