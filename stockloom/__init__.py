"""Retail analytics on Spark: catalog loading, brand resolution, customer segmentation and trading reports."""

__version__ = "0.1.0"
