"""Data-quality reports on errors and anomalies in pending rows, the lake, the staging history and the warehouse."""
