"""Data quality constraints, audits and repairs for the stored tables."""
