"""Entry points that run the ingest jobs on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.functions.json_text import with_parsed_json
from lorehouse.plans.ingest import audit, pages, transform
from lorehouse.plans.ingest.crawls import Crawls
from lorehouse.plans.ingest.extract import extract
from lorehouse.schema import API_PAGES, LAKE_OBJECTS, PERSON_ATTRIBUTES, names
from lorehouse.sources.dataset import RUN_TIME, Dataset


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record of every saved API page, with the record's full JSON."""
    return pages.flatten(Dataset(spark, data_dir).read(API_PAGES))


def follow_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages each crawl reaches through pagination links, numbered in link order."""
    reached_pages = Crawls(
        *Dataset(spark, data_dir).crawl_tables(), keep_records=False
    ).reached_pages()
    return reached_pages.selectExpr(
        "run_id",
        "page_position AS position",
        "url",
        "fetch_id",
        "records",
        "records_before",
    )


def extract_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write crawled people to the lake and return all lake objects, with ``run_id`` and ``name`` for those written."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.lake()
    extract(*dataset.crawl_tables(), lake, RUN_TIME)
    objects = with_parsed_json(
        lake.objects.read(),
        "landed",
        F.expr("if(run_id IS NULL, NULL, body)"),
        "name string",
    )
    return objects.select("object_key", "run_id", "landed.name", "body")


def transform_people(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Flatten the lake's person objects to the warehouse schema, deferring length checks to the load stage."""
    lake = Dataset(spark, data_dir).lake()
    validation = transform.transform_people(
        lake.layers("people"), lake, strict, tolerated=["too_long"]
    )
    return validation.accepted.select("object_key", "api_id", *names(PERSON_ATTRIBUTES))


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact single-record objects into a few large JSON Lines files and read them back."""
    dataset = Dataset(spark, data_dir)
    lake = dataset.empty_lake()
    lake.compact(dataset.read(LAKE_OBJECTS))
    compacted = lake.objects.read().withColumn(
        "body_bytes", F.octet_length("body").cast("bigint")
    )
    return compacted.select("object_key", "folder", "body", "body_bytes", "written_at")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extracted, transformed and loadable person records per crawl."""
    return audit.count_records_by_stage(
        Crawls.of_entity("people", *Dataset(spark, data_dir).crawl_tables())
    )


def extract_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawl completed, what it missed and the URL to resume from."""
    return audit.audit_runs(
        Crawls(*Dataset(spark, data_dir).crawl_tables(), keep_records=False)
    )


def extract_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records added or removed between complete crawls of a listing. Upserts alone cannot detect deletes."""
    return audit.diff_runs(Crawls(*Dataset(spark, data_dir).crawl_tables()))
