"""Entry points that run the staging and history jobs on a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lorehouse.plans.history import backfill, staging, timelines
from lorehouse.schema import LAKE_OBJECTS, PEOPLE, PEOPLE_FEED, RAW_RECORDS
from lorehouse.sources.dataset import RUN_TIME, Dataset

START_OF_SECOND_QUARTER = datetime(2026, 4, 1)


def stage_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lake's records to the staging history and return the new rows with their updated version counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(RAW_RECORDS)
    appended_df = staging.stage_objects(dataset.read(LAKE_OBJECTS), warehouse, RUN_TIME)
    version_counts_df = staging.count_versions(warehouse.read(RAW_RECORDS))
    return appended_df.join(version_counts_df, list(staging.RECORD_KEY), "left").select(
        *appended_df.columns, "versions"
    )


def latest_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payload for each staged record."""
    return staging.get_latest_records(Dataset(spark, data_dir).read(RAW_RECORDS))


def prune_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging history without consecutive duplicates and return each row's metadata and copy count."""
    dataset = Dataset(spark, data_dir)
    pruned_df = dataset.warehouse().refresh(
        staging.PRUNED_RECORDS,
        staging.drop_consecutive_duplicates(dataset.read(RAW_RECORDS)),
    )
    return pruned_df.drop("raw_json")


def rebuild_people_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the people table using only the staging history."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    staging.rebuild_people(dataset.read(RAW_RECORDS), warehouse)
    return warehouse.read(PEOPLE)


def people_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of people, with a validity interval for each version."""
    dataset = Dataset(spark, data_dir)
    return dataset.warehouse().refresh(
        timelines.PEOPLE_HISTORY,
        timelines.build_people_history(dataset.read(RAW_RECORDS)),
    )


def people_as_of(
    spark: SparkSession, data_dir: str, time: datetime = START_OF_SECOND_QUARTER
) -> DataFrame:
    """Return each person's latest staged record as of ``time``."""
    return timelines.get_people_as_of(Dataset(spark, data_dir).read(RAW_RECORDS), time)


def attribute_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each attribute is filled, lost or revised between a person's consecutive payloads."""
    return timelines.count_attribute_changes(Dataset(spark, data_dir).read(RAW_RECORDS))


def feed_homeworld_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each people feed row to its homeworld as of the row's extraction time."""
    dataset = Dataset(spark, data_dir)
    return timelines.join_homeworld_as_of(
        dataset.read(PEOPLE_FEED), dataset.read(RAW_RECORDS)
    )


def gender_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the month-end snapshots of the gender mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    backfill.backfill_gender_stats(dataset.read(RAW_RECORDS), warehouse)
    return backfill.read_snapshots(warehouse)
