"""Text preparation for language model training: deduplication, filtering, mixing, formatting and archiving.

Nothing else in the library imports this package, so it can be left out of an installation.
"""
