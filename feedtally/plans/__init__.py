"""Whole jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

Reference SQL for DuckDB sits beside each job as a ``*_SQL`` constant; it runs
over views named after the tables and states what the job returns.
"""
