"""Continuous ingestion of landed feed files."""
