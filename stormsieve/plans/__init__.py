"""Batch jobs and reports built from the operators.

Functions whose first arguments are `(spark, source)` read their tables from the `source` folder.
"""
