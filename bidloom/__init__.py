"""Bidloom: ingestion, cleaning, aggregation and streaming of bid activity on Apache Spark."""

__version__ = "0.1.0"
