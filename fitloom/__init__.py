"""Fitloom: Spark pipelines for large tables, from raw data ingestion to model evaluation."""

__version__ = "0.1.0"
