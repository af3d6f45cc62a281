"""Readers for the stored tables and for the raw files that counties deliver."""
