"""Ingest web API data into the lake and flatten it into rows."""
