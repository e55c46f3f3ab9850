"""Ball-by-ball cricket data on Spark: ingestion, quality checks, reports, streams and models."""

__version__ = "0.1.0"
