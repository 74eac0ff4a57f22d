"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.operators.sequences import order_within_keys, sum_before, total
from lorehouse.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return ``known_count`` and one column per entry of ``percentiles`` for each group. Values must not be null.

    Uses the nearest-rank method, without interpolation: percentile ``p`` of ``n`` values is the value at rank
    ``ceiling(p * n / 100)``. Duplicate values are counted before the shuffle, and no task has to hold a whole group.
    """
    histogram = materialize(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("copies"))
    )
    cumulative = (
        order_within_keys(histogram, group_cols, [value_col])
        .scan(below=sum_before("copies"), known_count=total("copies"))
        .rows
    )
    quantile_exprs = [
        F.expr(
            f"min({value_col}) FILTER (WHERE 100 * (below + copies) >= {percentile} * known_count) AS {name}"
        )
        for name, percentile in percentiles.items()
    ]
    return cumulative.groupBy(*group_cols, "known_count").agg(*quantile_exprs)
