"""Contract-driven ingestion, data marts and monitoring for retail events on Spark."""

__version__ = "0.1.0"
