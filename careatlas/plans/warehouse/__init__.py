"""Warehouse ETL from source CSV files: landing, raw tables, staging, fact and panel."""
