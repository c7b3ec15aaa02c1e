"""Analytical queries over the silver layer and the star schema."""
