"""Readers and writers for Parquet tables, input CSV files, dashboard exports, snapshots and databases."""
