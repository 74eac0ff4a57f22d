"""Streaming job entry points. Each replays one Parquet table from a data directory as several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lorehouse.schema import EXTRACT_RUNS, PEOPLE, PLANETS
from lorehouse.sources.dataset import RUN_TIME, Dataset
from lorehouse.streaming import ingest, marts, monitors
from lorehouse.streaming.job import StreamJob


def stream_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land records in an empty lake as API responses arrive, and return the lake's objects."""
    data = Dataset(spark, data_dir)
    return _replay(
        ingest.LandPages(data.empty_lake(), data.read(EXTRACT_RUNS), RUN_TIME), data
    )


def stream_upsert_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed as it arrives, keeping the latest row per person, and return the people table."""
    data = Dataset(spark, data_dir)
    return _replay(ingest.UpsertPeople(data.warehouse(PEOPLE), RUN_TIME), data)


def stream_validate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged payloads as they arrive, and return the outcome for each."""
    data = Dataset(spark, data_dir)
    return _replay(ingest.ValidateStaging(data.warehouse()), data)


def stream_enrich_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each feed row with its home planet and emit it exactly once."""
    data = Dataset(spark, data_dir)
    enriched_df = _replay(ingest.EnrichFeed(data.warehouse(PLANETS)), data)
    return enriched_df.select(
        "row_id",
        "api_id",
        "extracted_at",
        "name",
        "homeworld_id",
        "planet_name",
        "climate",
    )


def stream_gender_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the gender mart, seeded from the people table."""
    return _replay_live_mart(marts.LiveGenderStats, Dataset(spark, data_dir))


def stream_top_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the three top-five rankings, seeded from the people table."""
    rankings_df = _replay_live_mart(marts.LiveTopCharacters, Dataset(spark, data_dir))
    return rankings_df.select("category", "rank", "api_id", "name", "value", "gender")


def stream_eye_color_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the eye-colour mart from staged JSON, using each person's latest payload."""
    data = Dataset(spark, data_dir)
    return _replay(marts.LiveEyeColorStats(data.warehouse(), RUN_TIME), data)


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows, distinct records and bytes per entity and hour."""
    data = Dataset(spark, data_dir)
    return _replay(monitors.IngestCounts(data.warehouse()), data)


def stream_fetch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed API request with its successful retry."""
    data = Dataset(spark, data_dir)
    return _replay(monitors.FetchRecovery(data.warehouse()), data)


def stream_staging_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which the same record is staged repeatedly."""
    data = Dataset(spark, data_dir)
    return _replay(monitors.StagingBursts(data.warehouse()), data)


def _replay_live_mart(kind: type[marts.LiveMart], data: Dataset) -> DataFrame:
    job = kind(data.warehouse(), RUN_TIME)
    job.seed(data.read(PEOPLE))
    return _replay(job, data)


def _replay(job: StreamJob, data: Dataset) -> DataFrame:
    return job.replay(data.read(job.source))
