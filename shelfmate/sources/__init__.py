"""Readers and writers for site tables, rating files, outputs and intermediate tables."""
