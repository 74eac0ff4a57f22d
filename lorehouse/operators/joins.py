"""Joins where both sides may be large and have skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.operators.key_filter import BloomFilter
from lorehouse.operators.sequences import (
    first_non_null_after,
    last_non_null_before,
    order_within_keys,
)
from lorehouse.operators.skew import find_hot_keys, can_broadcast

MAX_IN_LIST_VALUES = 200


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to ``dimension`` many-to-one. The join keys must have the same names and types on both sides.

    A dimension within the session's broadcast threshold is broadcast. Otherwise, hot keys are salted to spread their
    fact rows across tasks, and only the dimension rows for those keys are replicated.
    """
    hot_keys = None if can_broadcast(dimension) else find_hot_keys(facts, keys)
    if hot_keys is None:
        return facts.join(dimension, list(keys), how)
    num_salts = (
        F.when(hot_keys.is_hot, hot_keys.most_slices).otherwise(1).cast("bigint")
    )
    # Unlike a random salt, the partition id is stable across task retries.
    salted = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table at scan time to the rows whose key is in ``keys_df``. Non-matching rows may remain.

    Broadcasts the keys if they are within the session's threshold, and a Bloom filter of them otherwise. This is useful
    before a left join, where Spark cannot broadcast the small left side and would shuffle the whole table.
    """
    keys_df = keys_df.select(*keys)
    if can_broadcast(df):
        return df
    if can_broadcast(keys_df):
        return df.join(keys_df, list(keys), "left_semi").select(*df.columns)
    return BloomFilter.of(keys_df, keys).possible(df)


def prune_files(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``column`` to its values in ``keys_df`` with a predicate that Parquet statistics can use to skip data.

    Uses equality predicates for up to ``MAX_IN_LIST_VALUES`` values and a min/max range beyond that. Non-matching rows
    may remain.
    """
    if can_broadcast(df):
        return df
    values = keys_df.select(column).dropna()
    conditions = [
        F.col(column) == value
        for (value,) in values.distinct().limit(MAX_IN_LIST_VALUES + 1).collect()
    ]
    if len(conditions) > MAX_IN_LIST_VALUES:
        return df.where(
            F.col(column).between(*values.agg(F.min(column), F.max(column)).first())
        )
    while len(conditions) > 1:
        conditions = [*conditions[2:], conditions[0] | conditions[1]]
    return df.where(conditions[0] if conditions else F.lit(False))


def exclude_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join a large table against ``keys_df``, which is read twice. Rows with a null key are kept.

    Only rows that might match are shuffled, and none are if the keys are within the session's broadcast threshold.
    """
    keys_df = keys_df.select(*[F.col(name).alias(name) for name in keys])
    join_conditions = [df[name] == keys_df[name] for name in keys]
    if can_broadcast(keys_df):
        return df.join(keys_df, join_conditions, "left_anti")
    bloom_filter = BloomFilter.of(keys_df, keys)
    return bloom_filter.excluded(df).union(
        bloom_filter.possible(df).join(keys_df, join_conditions, "left_anti")
    )


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    probe_order: tuple[str, str],
    version_order: tuple[str, str],
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each probe row: the latest version of its key at or before its timestamp, or null.

    With ``forward``, match the earliest version at or after the timestamp. Each order names a timestamp column and a
    unique tie-breaker column. Both sides are unioned and sorted per key, which avoids generating candidate pairs.
    """

    def to_events(
        df: DataFrame, order: tuple[str, str], side: int, struct_name: str
    ) -> DataFrame:
        time_col, tie_break_col = order
        return df.select(
            *keys,
            F.col(time_col).alias("_time"),
            F.lit(side).alias("_side"),
            F.col(tie_break_col).alias("_tie"),
            F.struct(*df.drop(*keys).columns).alias(struct_name),
        )

    # On equal timestamps, sort versions before probes (after them if forward) so that the match is inclusive.
    version_events = to_events(
        versions.dropna(subset=[*keys, version_order[0]]),
        version_order,
        1 if forward else -1,
        "_version",
    )
    events = to_events(probes, probe_order, 0, "_probe").unionByName(
        version_events, allowMissingColumns=True
    )
    nearest_version = (
        first_non_null_after("_version")
        if forward
        else last_non_null_before("_version")
    )
    matched = (
        order_within_keys(events, keys, ["_time", "_side", "_tie"])
        .scan(match=nearest_version)
        .rows
    )
    return matched.where("_side = 0").select(*keys, "_probe.*", "match")
