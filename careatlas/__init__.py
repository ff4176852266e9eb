"""Spark pipelines that turn wide yearly CSV releases into county primary care access reports."""
