"""Feature binning and the train/holdout split shared by the ML jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_FRACTION = 0.2
# Heights within about 20% of each other tend to belong to the same species.
HEIGHT_BIN_WIDTH = 0.2


def log_bin(measure_col: str, width: float) -> Column:
    """Return the log-scale bin index of ``measure_col``, or null if the value is not positive."""
    return F.floor(F.ln(measure_col) / width)


def is_holdout(label_col: str) -> Column:
    """Return whether a row is labelled and in the holdout set. The split depends only on a hash of ``api_id``."""
    normalized_hash = F.xxhash64(F.lit("holdout"), "api_id") / 2.0**64 + 0.5
    return F.isnotnull(label_col) & (normalized_hash < HOLDOUT_FRACTION)
