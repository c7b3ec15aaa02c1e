"""Readers for input tables, landing folders and report documents."""
