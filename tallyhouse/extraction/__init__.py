"""Extraction of raw sales rows from report pages."""
