"""Distribution statistics for colours, measures and birth years, supplementing the standard marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.functions.columns import with_computed_column
from lorehouse.functions.measures import (
    measure_means,
    unpivot_measures,
    measure_sums,
    with_measures,
)
from lorehouse.functions.numbers import percentage, round_to_two_places
from lorehouse.functions.text import is_known, list_items
from lorehouse.operators.joins import lookup_join
from lorehouse.operators.quantiles import exact_quantiles

COLOR_ATTRIBUTES = ["hair_color", "skin_color", "eye_color"]

# A number of years before (BF) or after (AF) the founding.
_BIRTH_YEAR_PATTERN = r"\A([0-9]{1,6}(?:\.[0-9]{1,6})?)[BA]F\z"


def compute_color_component_stats(people: DataFrame) -> DataFrame:
    """Compute the count and percentage of people per attribute and colour, and the count with only that colour."""
    value_counts = (
        people.unpivot([], COLOR_ATTRIBUTES, "attribute", "text")
        .groupBy("attribute", "text")
        .count()
    )
    # Split after aggregating so each distinct string is parsed once rather than once per person.
    color_lists = with_computed_column(value_counts, "items", list_items("text")).where(
        "size(items) > 0"
    )
    color_counts = (
        color_lists.select(
            "attribute",
            "count",
            F.expr("size(items) = 1 AS is_sole"),
            F.explode("items").alias("color"),
        )
        .groupBy("attribute", "color")
        .agg(
            F.sum("count").alias("total_count"),
            F.expr("sum(if(is_sole, count, 0)) AS sole_count"),
        )
    )
    attribute_totals = color_lists.groupBy("attribute").agg(
        F.sum("count").alias("people")
    )
    counts_with_totals = color_counts.join(F.broadcast(attribute_totals), "attribute")
    return counts_with_totals.withColumn(
        "percentage", percentage("total_count", "people")
    ).drop("people")


def compute_gender_eye_color_cube(people: DataFrame) -> DataFrame:
    """Compute count, percentage and mean measures by gender and eye colour. ``*`` marks subtotals and the total."""
    base_aggregates = (
        with_measures(people.where(F.isnotnull("gender") & is_known("eye_color")))
        .groupBy("gender", "eye_color")
        .agg(*measure_sums())
    )
    # Cube the pre-aggregated rows to avoid expanding every input row once per grouping set.
    cube = base_aggregates.cube("gender", "eye_color").agg(
        F.sum("people").alias("total_count"),
        *measure_means(),
    )
    return cube.select(
        F.expr(
            "nvl2(gender, nvl2(eye_color, 'both', 'gender'), nvl2(eye_color, 'eye_color', 'total')) AS level"
        ),
        F.expr("coalesce(gender, '*') AS gender"),
        F.expr("coalesce(eye_color, '*') AS eye_color"),
        "total_count",
        percentage("total_count", base_aggregates.agg(F.sum("people")).scalar()).alias(
            "percentage"
        ),
        "avg_height",
        "avg_mass",
    )


def compute_measure_percentiles(people: DataFrame) -> DataFrame:
    """Compute the exact 5th, 25th, 50th, 75th and 95th percentiles of height and mass per gender."""
    percentiles = {"p05": 5, "p25": 25, "p50": 50, "p75": 75, "p95": 95}
    measures = unpivot_measures(
        people.where("gender IS NOT NULL"), "gender"
    ).withColumn("value", round_to_two_places("value"))
    return exact_quantiles(measures, ["gender", "measure"], "value", percentiles)


def find_measure_outliers(
    people: DataFrame, min_group_size: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find measures more than ``iqr_multiplier`` interquartile ranges below Q1 or above Q3 for the person's homeworld.

    Groups with fewer than ``min_group_size`` numeric values are skipped because their quartiles are unreliable.
    """
    group_keys = ["homeworld_id", "measure"]
    measures = unpivot_measures(
        people.where("homeworld_id IS NOT NULL"), "api_id", "homeworld_id"
    )
    quartiles = exact_quantiles(
        measures, group_keys, "value", {"q1": 25, "q3": 75}
    ).where(F.col("known_count") >= min_group_size)
    threshold = F.expr("q3 - q1") * iqr_multiplier
    outlier_side = F.when(F.expr("q1 - value") > threshold, "low").when(
        F.expr("value - q3") > threshold, "high"
    )
    outliers = (
        lookup_join(measures, quartiles, group_keys, "inner")
        .withColumn("side", outlier_side)
        .where("side IS NOT NULL")
    )
    rounded_columns = [
        round_to_two_places(name).alias(name) for name in ("value", "q1", "q3")
    ]
    return outliers.select(
        "api_id", "measure", "homeworld_id", *rounded_columns, "side"
    )


def compute_birth_cohorts(people: DataFrame) -> DataFrame:
    """Compute the count, percentage and cumulative percentage of people per birth decade. BF years are negative."""
    unsigned_year = F.regexp_extract("birth_year", _BIRTH_YEAR_PATTERN, 1).try_cast(
        "decimal(12,6)"
    )
    year = unsigned_year * F.expr("if(endswith(birth_year, 'BF'), -1, 1)")
    valid_rows = people.where(F.col("birth_year").rlike(_BIRTH_YEAR_PATTERN))
    decade_counts = valid_rows.groupBy(
        F.floor(year, F.lit(-1)).cast("int").alias("decade")
    ).agg(F.count("*").alias("total_count"))
    # Six-digit years allow at most 200,000 decades, so a single-partition window is safe.
    cumulative_window = Window.orderBy("decade")
    grand_total = F.sum("total_count").over(
        cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return decade_counts.withColumns(
        {
            "percentage": percentage("total_count", grand_total),
            "running_percentage": percentage(
                F.sum("total_count").over(cumulative_window), grand_total
            ),
        }
    )
