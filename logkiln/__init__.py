"""Summaries, data-quality checks and analytics for web access logs and JSON application logs, on Spark."""

__version__ = "0.1.0"
