"""Spark jobs that turn multi-site clinical data into an analysis-ready data lake."""

__version__ = "0.1.0"
