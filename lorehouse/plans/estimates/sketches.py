"""Approximate distinct counts, quantiles and heavy hitters using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.functions.measures import unpivot_measures
from lorehouse.functions.numbers import round_to_two_places
from lorehouse.functions.times import truncate_to_day, truncate_to_month
from lorehouse.schema import TableSpec, fields

DAILY_SKETCHES = TableSpec(
    "staged_record_sketches",
    fields(entity_type="string", day="date", row_count="bigint", sketch="binary"),
    key=("entity_type", "day"),
)

# 2^14 registers: at most 16 kB per sketch and a standard error of 0.8%.
_HLL_LOG2_REGISTERS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Pre-merge frequency sketches into this many groups so that no task reads a sketch from every input partition.
_MERGE_GROUPS = 256


def build_daily_sketches(staged_df: DataFrame) -> DataFrame:
    """Compute the staged row count and a HyperLogLog sketch of ``api_id`` per entity and day."""
    return (
        staged_df.where("loaded_at IS NOT NULL")
        .groupBy("entity_type", truncate_to_day("loaded_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("api_id", _HLL_LOG2_REGISTERS).alias("sketch"),
        )
    )


def estimate_monthly_distinct_records(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct record counts per entity using only the daily sketches."""
    monthly_df = sketches_df.groupBy(
        "entity_type", truncate_to_month("day").alias("month")
    ).agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("entity_type").orderBy("month")
    )
    estimates = {
        "records": F.hll_sketch_estimate("sketch"),
        "records_so_far": F.hll_sketch_estimate(cumulative_sketch),
    }
    return monthly_df.withColumns(estimates).drop("sketch")


def estimate_homeworld_quantiles(people_df: DataFrame) -> DataFrame:
    """Estimate p10, p50, p90 and p99 of height and mass per homeworld. Each estimate is a value from its group."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        round_to_two_places("value"), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    stats_df = (
        unpivot_measures(people_df.where("homeworld_id IS NOT NULL"), "homeworld_id")
        .groupBy("homeworld_id", "measure")
        .agg(F.count("*").alias("known_count"), estimates.alias("estimates"))
    )
    return stats_df.withColumns(
        {name: F.get("estimates", i) for i, name in enumerate(quantiles)}
    ).drop("estimates")


def find_frequent_records(staged_df: DataFrame, support: float = 0.002) -> DataFrame:
    """Find records whose fraction of all rows exceeds ``support``, in one pass with a fixed number of counters.

    Records below ``support / 2`` are never reported. Estimated counts are off by at most ``total_rows * support / 4``.
    """
    # The sketch's error is less than 3.5 / num_counters of the total row count.
    num_counters = math.ceil(20 / support)
    threshold = 0.75 * support
    partial_sketches_df = (
        staged_df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(
                f"approx_top_k_accumulate(concat(api_id, ':', entity_type), {num_counters}) AS sketch"
            ),
        )
    )
    # Group by a constant so that an empty table, which has no sketches to merge, produces no row.
    merged_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.sum("row_count").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
    )
    candidates_df = merged_df.selectExpr(
        "total_rows", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / support)}))"
    )
    return candidates_df.where(
        F.col("count") >= F.col("total_rows") * threshold
    ).selectExpr(
        "split(item, ':', 2)[1] AS entity_type",
        "bigint(split(item, ':', 2)[0]) AS api_id",
        "count AS estimated_rows",
        "total_rows",
    )
