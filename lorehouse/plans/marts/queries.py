"""Mart and statistics queries over a directory of Parquet tables.

With ``strict``, a non-numeric height or mass fails the refresh instead of being treated as missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from lorehouse.plans.marts import distributions, planets, rankings
from lorehouse.plans.marts.incremental import IncrementalMart, upsert_and_update_marts
from lorehouse.plans.marts.summaries import GenderSummary, TopKSummary, MartSummary
from lorehouse.schema import (
    EYE_COLOR_STATS,
    GENDER_STATS,
    PEOPLE,
    PEOPLE_FEED,
    PLANETS,
    TOP_CHARACTERS,
    TableSpec,
)
from lorehouse.sources.dataset import RUN_TIME, Dataset
from lorehouse.sources.warehouse import Warehouse


def list_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each person's name, height, mass and gender from the warehouse table using ad-hoc SQL."""
    Dataset(spark, data_dir).warehouse(PEOPLE).register(PEOPLE)
    return spark.sql("SELECT name, height, mass, gender FROM people")


def rank_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's exact global rank in the tallest, heaviest and shortest categories."""
    return rankings.compute_global_ranks(Dataset(spark, data_dir).read(PEOPLE))


def top_characters_per_homeworld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five tallest, heaviest and shortest people per homeworld."""
    return rankings.get_top_k_per_homeworld(Dataset(spark, data_dir).read(PEOPLE))


def people_with_homeworld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide table of people with their home planet's attributes."""
    return _planet_mart(
        spark, data_dir, planets.PEOPLE_WITH_HOMEWORLD, planets.wide_people
    )


def homeworld_stats_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of resident count, mean measures and most frequent eye colour per planet."""
    return _planet_mart(
        spark, data_dir, planets.HOMEWORLD_STATS, planets.homeworld_stats
    )


def climate_stats_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of planet count, reported population and resident count per individual climate."""
    return _planet_mart(spark, data_dir, planets.CLIMATE_STATS, planets.climate_stats)


def top_planets_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of the top five planets by each of diameter, population and resident count."""
    return _planet_mart(spark, data_dir, planets.TOP_PLANETS, planets.top_planets)


def color_component_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the hair, skin and eye colour lists and count people per individual colour."""
    return distributions.compute_color_component_stats(
        Dataset(spark, data_dir).read(PEOPLE)
    )


def gender_eye_color_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate people by gender and eye colour, with subtotals and a grand total."""
    return distributions.compute_gender_eye_color_cube(
        Dataset(spark, data_dir).read(PEOPLE)
    )


def measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th, 25th, 50th, 75th and 95th percentiles of height and mass per gender."""
    return distributions.compute_measure_percentiles(
        Dataset(spark, data_dir).read(PEOPLE)
    )


def measure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find height and mass outliers within each homeworld."""
    return distributions.find_measure_outliers(Dataset(spark, data_dir).read(PEOPLE))


def birth_cohort_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per birth decade, with cumulative percentages."""
    return distributions.compute_birth_cohorts(Dataset(spark, data_dir).read(PEOPLE))


def _planet_mart(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    build: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return dataset.warehouse().refresh(
        spec, build(dataset.read(PEOPLE), dataset.read(PLANETS))
    )
