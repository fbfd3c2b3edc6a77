"""Tripyard: ingestion, warehouse tables, reports, streaming and tip prediction for trip records on Apache Spark."""

__version__ = "0.1.0"
