"""Incremental classification and clustering of incident reports on Apache Spark."""

__version__ = "0.1.0"
