"""Catalog transformations: node hierarchies, product links and enrichment."""
