"""Warehouse load and export jobs."""
