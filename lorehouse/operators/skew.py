"""Detection of hot keys that are too large for one task, and of the range bounds that split them.

A bounded sample determines only how the work is partitioned. It never affects results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.times import JSON_TIME_OPTIONS

# Inputs with at most this many rows are too small to benefit from splitting keys.
MAX_UNDIVIDED_ROWS = 10_000
ROWS_PER_BUCKET = 2_000_000
BUCKETS_PER_CORE = 4
MAX_BUCKETS = 16_384
SAMPLES_PER_BUCKET = 32


@dataclass(frozen=True)
class HotKeys:
    """The keys that span more than one bucket of an input.

    ``point`` is a row's sort key: its key hash followed by its order columns. ``cuts`` are the sorted range bounds,
    serialized as JSON. ``most_slices`` is the number of buckets for the hottest key.
    """

    is_hot: Column
    point: Column
    point_type: str
    cuts: list[str]
    most_slices: int

    def with_slice_number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a bucket number that is non-decreasing in each hot key's sort order, and null for other keys.

        A binary search counts the range bounds at or before the row. Each search level is a separate projection with
        its bounds as a literal, which keeps the search in generated code.
        """
        rows = rows.withColumns({"_point": self.point, name: F.when(self.is_hot, 0)})
        for level in reversed(range(len(self.cuts).bit_length())):
            bounds_json = ",".join(self.cuts[2**level - 1 :: 2 ** (level + 1)])
            bound = F.get(
                F.from_json(
                    F.lit(f"[{bounds_json}]"),
                    f"array<{self.point_type}>",
                    JSON_TIME_OPTIONS,
                ),
                name,
            )
            rows = rows.withColumn(
                name,
                F.expr(f"2 * {name}")
                + F.when(bound <= F.col("_point"), 1).otherwise(0),
            )
        return rows.drop("_point")


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    row_count: int | None = None,
) -> HotKeys | None:
    """Return the hot keys of ``rows``, or None if there are none. If ``keys`` is empty, all rows form one hot key.

    Pass a known ``row_count`` to avoid a count job.
    """
    total_rows = rows.count() if row_count is None else row_count
    if total_rows <= MAX_UNDIVIDED_ROWS:
        return None
    num_buckets = _compute_bucket_count(rows.sparkSession, total_rows)

    key_hash_sql = f"xxhash64({', '.join(keys)})" if keys else "0L"
    sort_key = F.struct(F.expr(f"{key_hash_sql} AS _key"), *order)
    sort_keys = rows.select(sort_key.alias("point"))
    bound_keys, bounds = _compute_range_bounds(
        sort_keys.sample(
            min(1.0, num_buckets * SAMPLES_PER_BUCKET / total_rows), seed=0
        )
    ).first()
    if not bounds:
        return None
    bounds_per_key = Counter(bound_keys)
    is_hot = F.expr(f"{key_hash_sql} IN ({', '.join(map(str, bounds_per_key))})")
    return HotKeys(
        is_hot,
        sort_key,
        sort_keys.dtypes[0][1],
        bounds,
        max(bounds_per_key.values()) + 1,
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``rows``, based on file sizes, fits the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs have enough splits."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if can_broadcast(rows)
        else rows
    )


def _compute_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return a bucket count that uses all cores and keeps buckets no larger than an average shuffle partition."""
    buckets_for_cores = BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(
            math.ceil(row_count / ROWS_PER_BUCKET),
            buckets_for_cores,
            shuffle_partitions,
        ),
        MAX_BUCKETS,
    )


def _compute_range_bounds(sample: DataFrame) -> DataFrame:
    """Return one row with the key hashes and JSON values of the range bounds.

    The sorted sample is split into fixed-size chunks. Each chunk with a single key yields its last element as a bound.
    """
    sorted_sample = sample.selectExpr(
        "sort_array(collect_list(point)) AS points",
        f"int(least(count(*), {SAMPLES_PER_BUCKET})) AS stretch",
    )
    bounds = sorted_sample.selectExpr(
        "filter(points, (point, i) -> (i + 1) % stretch = 0 AND points[i + 1 - stretch]._key = point._key) AS cuts"
    )
    bounds_json = F.transform("cuts", lambda bound: F.to_json(bound, JSON_TIME_OPTIONS))
    return bounds.select("cuts._key", bounds_json)
