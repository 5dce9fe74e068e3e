"""Spark pipelines for finding zones with high taxi demand and no public transport coverage."""

__version__ = "0.1.0"
