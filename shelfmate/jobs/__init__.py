"""Batch jobs that each manage their own output directory."""
