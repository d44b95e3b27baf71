"""Catalog hierarchies, product enrichment and clickstream analytics on Apache Spark, in batch and streaming modes."""

__version__ = "0.2.0"
