"""Deduplication and upserts with last-write-wins semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.columns import ColumnOrName


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order`` per key (nulls sort lowest), plus any per-key ``aggregates``.

    Partial aggregation means each task shuffles one row per key, regardless of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    grouped = df.groupBy(*keys).agg(
        latest, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return grouped.select(*keys, "_latest.*", *aggregates)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key. Matched rows are fully replaced, so nulls also overwrite values."""
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged.select(*target.columns).unionByName(updates)
