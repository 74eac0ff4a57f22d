"""Joins that minimize text shuffling and mitigate key skew, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.operators.joins import exclude_keys
from lorehouse.sources.scratch import materialize

ROWS_PER_SALT = 256
MAX_SALTS = 4_096
MAX_HOT_KEYS = 10_000


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving all columns. Rows with null ids are kept.

    Only candidates for exclusion are shuffled.
    """
    return exclude_keys(
        docs,
        materialize(excluded_docs.select("doc_id").dropna().distinct()),
        ["doc_id"],
    )


def salted_join(
    df: DataFrame, groups: DataFrame, join_key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, which has one row per ``join_key`` with that key's row count in ``group_size``.

    Rows in the ``MAX_HOT_KEYS`` largest groups are salted by the ``spread_by`` column. Only the hot key list is
    broadcast, and every other group holds less than 0.01% of the rows.
    """
    hot_key_salts = F.least(
        F.ceil(F.col("group_size") / ROWS_PER_SALT), F.lit(MAX_SALTS)
    )
    largest_groups = (
        groups.where(F.col("group_size") > ROWS_PER_SALT)
        .orderBy(F.desc("group_size"), join_key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(
        largest_groups.select(join_key, hot_key_salts.alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys, join_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated_groups = groups.join(hot_keys, join_key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_groups.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )
