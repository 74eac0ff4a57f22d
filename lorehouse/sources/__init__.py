"""Data sources and sinks: the web API, the lake, the warehouse, databases and scratch space."""
