"""Structured Streaming jobs that process files as they arrive in a folder.

Rows may arrive arbitrarily late and must not be dropped, which rules out watermarks. Each job therefore keeps its state
in its own tables, sorted by key. A micro-batch reads only the files that may contain its keys and writes only the rows
it changes.
"""
