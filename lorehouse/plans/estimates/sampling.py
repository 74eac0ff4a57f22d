"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.operators.sequences import row_number, order_within_keys, total


def stratified_sample(
    df: DataFrame, stratum_col: str, key_col: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceiling(n / one_in)`` of each stratum's ``n`` rows, adding ``stratum_size`` and ``weight``.

    Rows are ranked by a hash of ``key_col``, which must be unique, so the sample is independent of the physical layout.
    """
    hash_ordered = order_within_keys(
        df.withColumn("_lot", F.xxhash64(F.lit(seed), key_col)),
        [stratum_col],
        ["_lot", key_col],
    )
    ranked_df = hash_ordered.scan(
        _place=row_number(), stratum_size=total(F.lit(1))
    ).rows
    sample_size = F.expr(f"(stratum_size + {one_in - 1}) div {one_in}")
    weight = F.col("stratum_size") / sample_size
    return ranked_df.where(F.col("_place") <= sample_size).select(
        *df.columns, "stratum_size", weight.alias("weight")
    )
