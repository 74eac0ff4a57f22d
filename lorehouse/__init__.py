"""Lorehouse: a catalogue of story characters, from a paginated JSON API to a data lake, a warehouse and data marts."""

__version__ = "0.1.0"
