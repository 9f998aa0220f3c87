"""Readers for the landed tables and files."""
