"""Spark jobs that train and evaluate models from raw tables and sparse text logs."""

__version__ = "0.1.0"
