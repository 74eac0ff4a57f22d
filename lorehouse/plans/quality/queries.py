"""Data-quality reports and repairs over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lorehouse.operators.joins import prefilter_by_keys
from lorehouse.plans.ingest.audit import find_delisted_records
from lorehouse.plans.ingest.crawls import Crawls
from lorehouse.plans.quality import pending
from lorehouse.plans.quality.repair import repair_people
from lorehouse.schema import (
    API_PAGES,
    EXTRACT_RUNS,
    LAKE_OBJECTS,
    PEOPLE,
    PEOPLE_FEED,
    PERSON_TEXT_FIELDS,
    PLANETS,
    RAW_RECORDS,
    names,
)
from lorehouse.sources.dataset import RUN_TIME, Dataset


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all violations of the people table's constraints in the pending rows."""
    return pending.find_feed_violations(Dataset(spark, data_dir).read(PEOPLE_FEED))


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the feed load and report which people would be inserted, updated or unchanged."""
    dataset = Dataset(spark, data_dir)
    return pending.preview_upsert(dataset.read(PEOPLE_FEED), dataset.read(PEOPLE))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving feed rows that would overwrite newer data in a last-write-wins load."""
    return pending.find_stale_rows(Dataset(spark, data_dir).read(PEOPLE_FEED))


def repair_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore invalid person objects from staging or quarantine them. Return a report with their current contents."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.lake()
    report = repair_people(lake, dataset.read(RAW_RECORDS), RUN_TIME)
    current_objects = prefilter_by_keys(
        lake.entity("people").select(*LAKE_OBJECTS.columns), report, ["object_key"]
    )
    return report.join(current_objects, "object_key", "left")


def vanished_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored people that the API no longer lists. Loads never delete rows, so the marts still count them."""
    dataset = Dataset(spark, data_dir)
    delisted = find_delisted_records(
        Crawls.of_entity("people", dataset.read(EXTRACT_RUNS), dataset.read(API_PAGES))
    )
    return dataset.read(PEOPLE).select("api_id", "name").join(delisted, "api_id")
