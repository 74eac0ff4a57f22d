"""Parsing and aggregation of height and mass, which the warehouse stores as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.numbers import (
    exact_sum,
    exact_divide,
    strip_commas,
    to_measure,
)

MEASURES = ("height", "mass")


def measure_texts() -> dict[str, Column]:
    """Return the string column to parse for each measure. Only mass uses thousands separators."""
    return {"height": F.col("height"), "mass": strip_commas("mass")}


def with_measures(people_df: DataFrame) -> DataFrame:
    """Parse ``height`` and ``mass`` as exact decimals. Non-numeric values become null."""
    return people_df.withColumns(
        {name: to_measure(text) for name, text in measure_texts().items()}
    )


def unpivot_measures(people_df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per person and non-null measure, with ``id_columns``, ``measure`` (its name) and ``value``."""
    measure_structs = [
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"))
        for name in MEASURES
    ]
    return (
        with_measures(people_df)
        .select(*id_columns, F.inline(F.array(*measure_structs)))
        .where("value IS NOT NULL")
    )


def measure_sums() -> list[Column]:
    """Return additive aggregates over :func:`with_measures`: the ``people`` count, plus sums and counts for means."""
    return [
        F.count("*").alias("people"),
        exact_sum("height").alias("height_sum"),
        F.count("height").alias("heights"),
        exact_sum("mass").alias("mass_sum"),
        F.count("mass").alias("masses"),
    ]


def measure_means() -> list[Column]:
    """Return aggregates that roll up :func:`measure_sums` rows into the exact ``avg_height`` and ``avg_mass``."""
    return [
        exact_divide(F.sum("height_sum"), F.sum("heights")).alias("avg_height"),
        exact_divide(F.sum("mass_sum"), F.sum("masses")).alias("avg_mass"),
    ]
