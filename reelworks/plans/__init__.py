"""Batch jobs and reports for the catalogue."""
