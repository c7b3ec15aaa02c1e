"""Batch jobs that read and write a warehouse."""
