"""Column expressions shared by the jobs.

Each function takes column names (or SQL expressions) and returns a ``Column`` that uses only
built-in Spark functions.
"""
