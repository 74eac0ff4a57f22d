"""End-to-end ETL jobs that load API pages into the people table and refresh the marts.

A run is identified by its run time and input responses. Each stage commits the run name with its output, so rerunning
a job with the same run time resumes after the last completed stage. If new responses have arrived in the meantime, all
stages run again.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.operators.joins import lookup_join
from lorehouse.operators.upsert import Changes, upsert
from lorehouse.plans.ingest.crawls import Crawls
from lorehouse.plans.ingest.extract import extract, plan_landing, require_complete
from lorehouse.plans.ingest.transform import (
    screen_people,
    quarantine_or_fail,
    transform_people,
)
from lorehouse.plans.loading.from_lake import deduplicate_by_listing_order
from lorehouse.plans.marts.refresh import refresh_marts
from lorehouse.schema import PEOPLE, TableSpec, fields
from lorehouse.session import meanwhile
from lorehouse.sources.dataset import Dataset
from lorehouse.sources.lake import Lake
from lorehouse.sources.scratch import materialize, measure, scratch_scope
from lorehouse.sources.table import CommitMetadata
from lorehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CRAWL_REPORT = TableSpec(
    "reports/crawls",
    fields(run_id="bigint", outcome="string", resume_url="string")
    + fields(
        landed="bigint", loaded="bigint", inserted="bigint", people_after="bigint"
    ),
)

_RUN_KEY = "etl/run"
_COUNTS_KEY = "etl/counts"


@dataclass(frozen=True)
class EtlCounts:
    """Counts of records extracted from crawled pages, valid person objects in the whole lake, and people upserted."""

    extracted: int
    transformed: int
    loaded: int


@scratch_scope()
def run_people_etl(
    runs: DataFrame,
    responses: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    run_time: datetime,
    strict: bool = False,
) -> EtlCounts:
    """Land the crawled people in the lake, flatten all person objects in the lake and upsert them into ``people``.

    Incomplete crawls contribute their available pages, and invalid objects are quarantined. With ``strict``, an
    incomplete crawl fails the job before the lake is modified, and an invalid object fails it before the table is.
    """
    people = warehouse.table(PEOPLE)
    run_name = _build_run_name(responses, run_time, strict)
    if people.carries({_RUN_KEY: run_name}):
        return EtlCounts(**people.mark(_COUNTS_KEY))

    extracted_count = extract(
        runs, responses, lake, run_time, strict=strict, run_name=run_name
    )
    validation = screen_people(lake.layers("people"))
    with meanwhile(
        lake.spark, lambda: quarantine_or_fail(validation, lake, "people", strict)
    ) as quarantine_future:

        def build_commit_metadata(changes: Changes) -> CommitMetadata:
            """Build the metadata after waiting for the quarantine write, so people are never committed without it."""
            transformed_count = quarantine_future.result().accepted_count
            return {
                _RUN_KEY: run_name,
                _COUNTS_KEY: asdict(
                    EtlCounts(extracted_count, transformed_count, changes.count)
                ),
            }

        upsert(
            people,
            deduplicate_by_listing_order(validation.accepted),
            run_time,
            build_commit_metadata,
        )
    counts = EtlCounts(**people.mark(_COUNTS_KEY))
    log.info("people are up to date: %s", counts)
    return counts


@scratch_scope()
def ingest_complete_crawls(
    runs: DataFrame,
    responses: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    run_time: datetime,
    strict: bool = False,
) -> DataFrame:
    """Ingest people like :func:`run_people_etl`, but land data only from complete crawls.

    Rerun with the same run time once the missing pages have arrived. Returns ``CRAWL_REPORT``, which lists the outcome
    of each people crawl, the number of keys it ``landed``, and how many of those were ``loaded`` and ``inserted``.
    """
    crawls = Crawls.of_entity("people", runs, responses)
    people = warehouse.table(PEOPLE)
    reached_pages = materialize(crawls.reached_pages())
    outcomes = materialize(crawls.outcomes(reached_pages))
    if strict:
        require_complete(outcomes)
    if incomplete_count := outcomes.where("outcome != 'complete'").count():
        log.warning(
            "%d crawls failed to reach their end and land nothing; see %s",
            incomplete_count,
            CRAWL_REPORT.name,
        )
    complete_runs = outcomes.where("outcome = 'complete'").select("run_id")
    landing_plan = plan_landing(
        crawls,
        lookup_join(reached_pages, complete_runs, ["run_id"], "left_semi"),
        "people",
    )
    landing_plan.write(lake, run_time)
    incoming = materialize(
        deduplicate_by_listing_order(
            transform_people(lake.layers("people"), lake, strict).accepted
        )
    )
    changes = upsert(people, incoming, run_time)

    actions = incoming.select("object_key", "api_id").join(
        changes.rows.select("api_id", "action"), "api_id"
    )
    counts = (
        landing_plan.chosen.dropna()
        .join(actions, "object_key", "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("landed"),
            F.count("action").alias("loaded"),
            F.expr("count_if(action = 'insert') inserted"),
        )
    )
    report = outcomes.join(counts, "run_id", "left").fillna(0, counts.columns)
    return warehouse.refresh(
        CRAWL_REPORT, report.withColumn("people_after", F.lit(people.read().count()))
    )


def run_etl_then_marts(
    spark: SparkSession,
    source: str,
    lake_root: str,
    warehouse_root: str,
    run_time: datetime,
    strict: bool = False,
) -> EtlCounts:
    """Update ``people`` from the crawls saved under ``source``, then rebuild the marts after the commit."""
    dataset = Dataset(spark, source)
    lake = Lake(spark, lake_root)
    warehouse = Warehouse(spark, warehouse_root)
    counts = run_people_etl(*dataset.crawl_tables(), lake, warehouse, run_time, strict)
    refresh_marts(warehouse, run_time, strict=strict)
    return counts


def _build_run_name(responses: DataFrame, run_time: datetime, strict: bool) -> str:
    """Build the run's idempotency key. Strict runs get their own, so they still fail on data a lenient run allowed."""
    metrics = measure(
        responses.select("fetch_id"), count=F.count("*"), last=F.max("fetch_id")
    )
    return f"{run_time.isoformat()}, {metrics['count']} responses up to {metrics['last']}{', strict' * strict}"
