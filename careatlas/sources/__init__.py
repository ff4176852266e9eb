"""Readers and writers for source CSV files, the line archive, Parquet tables and scratch space."""
