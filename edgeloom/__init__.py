"""Spark jobs that build and maintain a property-graph collection from raw files and tables."""

__version__ = "0.1.0"
