"""Data marts and statistics over the warehouse."""
