"""Ingest, classify and analyse geolocated news articles with PySpark."""

__version__ = "0.1.0"
