"""Loading jobs that run on a directory of Parquet tables.

With ``strict``, invalid data fails the job instead of being quarantined.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.plans.ingest.extract import extract
from lorehouse.plans.loading import backlog, export, from_lake, stories
from lorehouse.plans.loading.etl import run_etl_then_marts, run_people_etl
from lorehouse.plans.loading.inventory import describe_warehouse
from lorehouse.schema import (
    MARTS,
    PEOPLE,
    PEOPLE_FEED,
    PERSON_ATTRIBUTES,
    PLANETS,
    RAW_RECORDS,
    names,
)
from lorehouse.session import run_concurrently
from lorehouse.sources.database import get_or_create_database
from lorehouse.sources.dataset import RUN_TIME, Dataset
from lorehouse.sources.scratch import materialize
from lorehouse.sources.warehouse import Warehouse


def people_etl(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Run the end-to-end ETL from API pages through the lake to the warehouse, and return the people table."""
    dataset = Dataset(spark, data_dir)
    lake, warehouse = run_concurrently(
        spark, dataset.lake, partial(dataset.warehouse, PEOPLE)
    )
    run_people_etl(*dataset.crawl_tables(), lake, warehouse, RUN_TIME, strict)
    return warehouse.read(PEOPLE)


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the warehouse, rerun table creation (which must be idempotent), and return the inventory."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    warehouse.create_tables()
    run_concurrently(
        spark,
        *[
            partial(warehouse.fill, spec, dataset.read(spec))
            for spec in (PEOPLE, PLANETS, RAW_RECORDS)
        ],
    )
    warehouse.create_tables()
    return describe_warehouse(warehouse)


def resume_people_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first half of the backlog, resume from the stored checkpoint alone, and return the ledger."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(PEOPLE)
    feed = dataset.read(PEOPLE_FEED)
    median_batch_id = feed.agg(F.percentile_approx("batch_id", 0.5, 100)).first()[0]
    backlog.load_backlog(feed, warehouse, RUN_TIME, through_batch=median_batch_id)
    backlog.load_backlog(feed, warehouse, RUN_TIME)
    return backlog.read_ledger(warehouse)


def load_planets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lake's planet objects and return the planets table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(PLANETS)
    from_lake.load_planets(
        dataset.objects("planets"), dataset.empty_lake(), warehouse, RUN_TIME
    )
    return warehouse.read(PLANETS)


def planets_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the crawled planets in the lake, upsert all of the lake's planets, and return the planets table."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.lake("planets")
    warehouse = dataset.warehouse(PLANETS)
    extract(*dataset.crawl_tables(), lake, RUN_TIME, "planets")
    from_lake.load_planets(lake.layers("planets"), lake, warehouse, RUN_TIME)
    return warehouse.read(PLANETS)


def incremental_lake_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the person objects written since the last load, and return the inserted or updated rows."""
    dataset = Dataset(spark, data_dir)
    changes = from_lake.load_recent_objects(
        dataset.objects("people"),
        dataset.empty_lake(),
        dataset.warehouse(PEOPLE),
        RUN_TIME,
    )
    return changes.rows.select(
        "api_id", "action", *names(PERSON_ATTRIBUTES), "created_at", "updated_at"
    )


def load_story_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stories and person-to-story links from the lake, and return each link joined to its story."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    stories.load_stories(
        dataset.objects("stories"),
        dataset.objects("people"),
        dataset.empty_lake(),
        warehouse,
    )
    return stories.read_story_links(warehouse)


def export_people_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export people as JSON Lines, and return each document with its parsed fields."""
    dataset = Dataset(spark, data_dir)
    target = dataset.empty_lake()
    export.export_people(dataset.read(PEOPLE), target)
    return export.read_export(target)
