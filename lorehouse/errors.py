"""Exceptions raised explicitly by jobs. None of them leaves a table partially written."""


class LorehouseError(Exception):
    """Base class for all Lorehouse exceptions."""


class ConfigurationError(LorehouseError):
    """A required setting is missing or invalid."""


class DataQualityError(LorehouseError):
    """The data violates a constraint, or a job in strict mode encountered an invalid value."""


class TableError(LorehouseError):
    """A stored table is not in the expected state."""
