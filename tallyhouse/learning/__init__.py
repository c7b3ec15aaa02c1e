"""Spark MLlib models trained on warehouse data."""
