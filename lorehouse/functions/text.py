"""String helpers for the catalogue: the missing-value sentinel, comma-separated lists and name normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorehouse.functions.columns import ColumnOrName, as_column

# The API's sentinel for a missing value. Only an exact match counts.
UNKNOWN = "unknown"


def is_known(text: ColumnOrName) -> Column:
    """Return a predicate that filters out null and ``unknown``. It is pushed down to Parquet scans."""
    return as_column(text) != UNKNOWN


def known_or_null(text: ColumnOrName) -> Column:
    """Replace ``unknown`` with null."""
    return F.nullif(text, F.lit(UNKNOWN))


def list_items(text: ColumnOrName) -> Column:
    """Split a comma-separated list into distinct, trimmed, lowercase items, dropping empty and ``unknown`` ones."""
    items = F.transform(F.split(text, ","), lambda item: F.lower(F.trim(item)))
    return F.array_except(items, F.lit(["", UNKNOWN]))


def spelling(name: ColumnOrName) -> Column:
    """Normalize a name for comparison by trimming and lowercasing it."""
    return F.lower(F.trim(name))
