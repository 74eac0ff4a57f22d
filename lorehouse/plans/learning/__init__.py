"""Duplicate person detection and models that impute missing catalogue values."""
