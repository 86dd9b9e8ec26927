"""Readers and writers for source tables, log directories, CSV files and job output."""
