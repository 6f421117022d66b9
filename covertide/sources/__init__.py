"""Readers and writers: Parquet tables, CSV and JSON files, and the company-data provider."""
