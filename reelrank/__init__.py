"""Recommendation analytics on Spark: event ingestion, model training, serving and evaluation."""

__version__ = "0.1.0"
