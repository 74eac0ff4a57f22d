"""Backfill month-end snapshots of the gender mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.functions.measures import measure_means, measure_sums, with_measures
from lorehouse.functions.numbers import round_to_two_places
from lorehouse.functions.times import truncate_to_month
from lorehouse.operators.keyed import latest_per_key
from lorehouse.plans.history.staging import STAGING_ORDER
from lorehouse.plans.history.timelines import parse_observations
from lorehouse.schema import GENDER_METRIC_FIELDS, TIMESTAMP_TYPE, TableSpec, fields
from lorehouse.sources.scratch import materialize_measured, scratch_scope
from lorehouse.sources.warehouse import Warehouse

# The null-gender group is stored too, so no month is empty and a rebuild always replaces the existing partition.
GENDER_SNAPSHOTS = TableSpec(
    "dm_gender_stats_by_month",
    fields(month="date", gender="string") + GENDER_METRIC_FIELDS,
    key=("month",),
    partition_by="month",
)


@scratch_scope()
def backfill_gender_stats(
    staged: DataFrame, warehouse: Warehouse, month: date | None = None
) -> None:
    """Upsert a snapshot for every month in which people were staged, or only for the month of the given date."""
    if month is None:
        snapshots_df = compute_monthly_gender_stats(staged)
    else:
        target_month = truncate_to_month(F.lit(month))
        as_of_df = staged.where(
            F.col("loaded_at") < F.add_months(target_month, 1).cast(TIMESTAMP_TYPE)
        )
        snapshots_df = compute_monthly_gender_stats(as_of_df).where(
            F.col("month") == target_month
        )
    warehouse.table(GENDER_SNAPSHOTS).upsert(snapshots_df)


def read_snapshots(warehouse: Warehouse) -> DataFrame:
    """Read the stored metrics per month and gender, excluding the null-gender group."""
    return warehouse.read(GENDER_SNAPSHOTS).where("gender IS NOT NULL")


def compute_monthly_gender_stats(staged: DataFrame) -> DataFrame:
    """Compute month-end gender metrics in a single pass over the staging history.

    People are pre-aggregated by validity interval, so only the partial aggregates are exploded into months.
    """
    observations_df = parse_observations(
        staged, "people", ["gender", "height", "mass"]
    ).withColumn("since", truncate_to_month("loaded_at"))
    month_end_df = latest_per_key(
        with_measures(observations_df), ["api_id", "since"], STAGING_ORDER
    ).drop(*STAGING_ORDER)
    states_df, metrics = materialize_measured(
        month_end_df, last_month=F.max("since").cast("string")
    )

    # Window partitions stay small: each person has at most one row per month, however often they were staged.
    next_state_month = F.lead("since").over(
        Window.partitionBy("api_id").orderBy("since")
    )
    end_month = F.coalesce(
        F.add_months(next_state_month, -1), F.lit(metrics["last_month"]).cast("date")
    )
    intervals_df = (
        states_df.withColumn("until", end_month)
        .groupBy("gender", "since", "until")
        .agg(
            *measure_sums(),
            F.min("height").alias("min_height"),
            F.max("height").alias("max_height"),
        )
    )
    monthly_df = intervals_df.withColumn(
        "month", F.expr("explode(sequence(since, until, INTERVAL 1 MONTH))")
    )
    stats_df = monthly_df.groupBy("month", "gender").agg(
        F.sum("people").alias("total_count"),
        *measure_means(),
        round_to_two_places(F.min("min_height")).alias("min_height"),
        round_to_two_places(F.max("max_height")).alias("max_height"),
    )
    return stats_df.join(
        states_df.selectExpr("since AS month").distinct(), "month", "left_semi"
    )
