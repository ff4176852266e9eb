"""Batch jobs and reports, grouped by domain.

Functions that take ``(spark, data_dir)`` read their tables from that directory. Those that also
write output take an ``output_dir``, which defaults to a new scratch directory.
"""
