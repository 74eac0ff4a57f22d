"""Crawl a live API and save every response in the extract stage's input format."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.times import timestamp_literal
from lorehouse.operators.joins import lookup_join
from lorehouse.operators.upsert import assign_ids, highest_id
from lorehouse.schema import API_PAGES, EXTRACT_RUNS, TableSpec, fields
from lorehouse.sources.scratch import materialize_measured, scratch_scope
from lorehouse.sources.table import TableStore, Table
from lorehouse.sources.web_api import CrawlPolicy, Transport, fetch_listings, http_get

log = logging.getLogger(__name__)

SAVED_RESPONSES = TableSpec(
    "responses", API_PAGES.fields + fields(is_page="boolean", next_url="string")
)

_REQUEST_KEY = ["run_id", "url"]
_LAST_FETCH_ID_KEY = "last_fetch_id"


def register_runs(
    store: TableStore,
    start_urls: Sequence[str],
    run_time: datetime,
    entity: str = "people",
) -> DataFrame:
    """Register and return one run per start URL, started at ``run_time``. A retry returns the same runs."""
    table = store.table(EXTRACT_RUNS)
    started_at = timestamp_literal(run_time)
    is_current_run = (F.col("entity_type") == entity) & (
        F.col("started_at") == started_at
    )
    urls = store.spark.createDataFrame(sorted(set(start_urls)), "string").toDF(
        "start_url"
    )
    new_urls = urls.join(table.read().where(is_current_run), "start_url", "left_anti")
    new_runs = assign_ids(
        new_urls,
        ["start_url"],
        after=highest_id(table.read().selectExpr("run_id AS id")),
    )
    table.append(
        new_runs.withColumns(
            {
                "run_id": F.col("id"),
                "entity_type": F.lit(entity),
                "started_at": started_at,
            }
        )
    )
    return table.read().where(is_current_run)


def crawl(
    runs: DataFrame,
    store: TableStore,
    transport: Transport = http_get,
    policy: CrawlPolicy = CrawlPolicy(),
) -> int:
    """Paginate through each run's listing and return the number of responses saved.

    Responses are saved in batches. A crawl stops at the last page, at an already saved page, or at a page that fails
    repeatedly, which is logged. Calling this again resumes interrupted and failed crawls using only the saved responses.
    """
    table = store.table(SAVED_RESPONSES)
    candidate_urls = _get_known_urls(runs, table)
    start_id = last_id = table.mark(_LAST_FETCH_ID_KEY) or 0
    while saved_count := _fetch_and_save_pages(
        candidate_urls, table, last_id, transport, policy
    ):
        batch = table.read().where(F.col("fetch_id") > last_id)
        candidate_urls = _get_next_urls(batch).join(batch, _REQUEST_KEY, "left_anti")
        last_id += saved_count
    pending_urls = _filter_pending_urls(_get_known_urls(runs, table), table)
    incomplete_count, example_url = pending_urls.agg(
        F.count_distinct("run_id"), F.min("url")
    ).first()
    if incomplete_count:
        log.warning(
            "%d crawls broke off, such as at %s; start again with the same run time to resume",
            incomplete_count,
            example_url,
        )
    return last_id - start_id


@scratch_scope()
def _fetch_and_save_pages(
    wanted: DataFrame,
    table: Table,
    last_id: int,
    transport: Transport,
    policy: CrawlPolicy,
) -> int:
    """Crawl from each URL in ``wanted`` that has no saved page, and return the number of responses saved."""
    frontier, frontier_metrics = materialize_measured(
        _filter_pending_urls(wanted, table), listings=F.count("*")
    )
    if not frontier_metrics["listings"]:
        return 0
    responses, fetch_metrics = materialize_measured(
        fetch_listings(frontier, transport, policy), count=F.count("*")
    )
    with_ids = assign_ids(
        responses, ["run_id", "fetched_at", "step"], last_id, fetch_metrics["count"]
    )
    table.append(
        with_ids.withColumnRenamed("id", "fetch_id"),
        {_LAST_FETCH_ID_KEY: last_id + fetch_metrics["count"]},
    )
    table.merge_small_folders()
    log.info(
        "saved %d responses from %d listings",
        fetch_metrics["count"],
        frontier_metrics["listings"],
    )
    return fetch_metrics["count"]


def _get_known_urls(runs: DataFrame, table: Table) -> DataFrame:
    saved_links = lookup_join(
        _get_next_urls(table.read()), runs.select("run_id"), ["run_id"], "left_semi"
    )
    return runs.selectExpr("run_id", "start_url AS url").union(saved_links)


def _filter_pending_urls(wanted: DataFrame, table: Table) -> DataFrame:
    return wanted.distinct().join(
        table.read().where("is_page"), _REQUEST_KEY, "left_anti"
    )


def _get_next_urls(responses: DataFrame) -> DataFrame:
    return responses.where("next_url IS NOT NULL").selectExpr(
        "run_id", "next_url AS url"
    )
