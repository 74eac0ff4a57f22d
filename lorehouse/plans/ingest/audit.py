"""Audit crawl runs and detect changes between consecutive crawls of a listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.urls import url_id
from lorehouse.operators.joins import lookup_join
from lorehouse.operators.keyed import latest_per_key
from lorehouse.operators.sequences import lead_struct, lag_struct, order_within_keys
from lorehouse.plans.ingest.crawls import Crawls
from lorehouse.plans.ingest.records import normalize_people
from lorehouse.sources.scratch import materialize


def audit_runs(crawls: Crawls) -> DataFrame:
    """Report each crawl's outcome (complete, cycle or broken), resume URL, totals, unreached pages and failures."""
    totals_df = (
        crawls.requests()
        .groupBy("run_id")
        .agg(
            F.count("fetch_id").alias("saved_pages"),
            F.sum("failed_fetches").alias("failed_fetches"),
        )
    )
    run_stats_df = crawls.outcomes(crawls.reached_pages()).join(
        totals_df, "run_id", "left"
    )
    return run_stats_df.fillna(
        0, ["pages", "records", "saved_pages", "failed_fetches"]
    ).selectExpr(
        "run_id",
        "outcome",
        "resume_url",
        "pages",
        "records",
        "announced",
        "saved_pages - pages AS unreached_pages",
        "failed_fetches",
    )


def diff_runs(crawls: Crawls) -> DataFrame:
    """Return the ids added or removed between consecutive complete crawls of the same listing."""
    reached_df = materialize(crawls.reached_pages())
    comparable_runs_df = _get_complete_runs(crawls, reached_df).where(
        "run_before IS NOT NULL OR run_after IS NOT NULL"
    )
    records_df = _get_run_records(crawls, reached_df, comparable_runs_df)
    # Emit each record twice: once for the diff against the previous run and once for the diff against the next.
    comparisons_df = records_df.selectExpr(
        "api_id",
        "stack(2, run_id, run_before, 'added', run_after, run_id, 'removed') AS (later, earlier, change)",
    )
    return (
        comparisons_df.dropna()
        .groupBy("later", "earlier", "api_id")
        .agg(
            F.expr("bool_or(change = 'added') AS in_later"),
            F.expr("bool_or(change = 'removed') AS in_earlier"),
        )
        .where("in_later != in_earlier")
        .withColumn("change", F.expr("if(in_later, 'added', 'removed')"))
        .selectExpr("later AS run_id", "api_id", "earlier AS previous_run_id", "change")
    )


def find_delisted_records(crawls: Crawls) -> DataFrame:
    """Find ids from past complete crawls that are in no listing's latest complete crawl, with their last-seen time."""
    reached_df = materialize(crawls.reached_pages())
    runs_df = _get_complete_runs(crawls, reached_df).selectExpr(
        "run_id", "started_at", "run_after IS NULL AS is_latest"
    )
    records_df = (
        _get_run_records(crawls, reached_df, runs_df)
        .select("api_id", *runs_df.columns)
        .where("api_id IS NOT NULL")
    )
    last_seen_df = latest_per_key(
        records_df, ["api_id"], ["is_latest", "started_at", "run_id"]
    )
    return last_seen_df.where("NOT is_latest").selectExpr(
        "api_id", "run_id AS last_run_id", "started_at AS last_seen_at"
    )


def count_records_by_stage(crawls: Crawls) -> DataFrame:
    """Count the extracted, transformed and loadable records, and the distinct loadable people, per people crawl."""
    records_df = normalize_people(crawls.records().select("run_id", "record"), "record")
    counts_df = records_df.groupBy("run_id").agg(
        F.expr("count(*) AS extracted"),
        F.expr("count_if(reason IS NULL OR reason = 'too_long') AS transformed"),
        F.expr("count_if(reason IS NULL) AS loadable"),
        F.expr("count(DISTINCT if(reason IS NULL, api_id, NULL)) AS distinct_people"),
    )
    return crawls.runs.select("run_id").join(counts_df, "run_id", "left").fillna(0)


def _get_complete_runs(crawls: Crawls, reached_df: DataFrame) -> DataFrame:
    """Return each complete run with the ids of the previous and next complete runs of the same listing."""
    complete_df = (
        crawls.outcomes(reached_df)
        .where("outcome = 'complete'")
        .select("run_id", "start_url", "started_at")
    )
    ordered_runs = order_within_keys(
        materialize(complete_df), ["start_url"], ["started_at", "run_id"]
    )
    windowed_df = ordered_runs.scan(
        before=lag_struct("run_id"), after=lead_struct("run_id")
    ).rows
    return windowed_df.selectExpr(
        "run_id",
        "started_at",
        "before.run_id AS run_before",
        "after.run_id AS run_after",
    )


def _get_run_records(
    crawls: Crawls, reached_df: DataFrame, runs_df: DataFrame
) -> DataFrame:
    """Return the records reached by the runs in ``runs_df``, each with its ``api_id`` and its run's columns."""
    pages_df = lookup_join(
        reached_df.select("run_id", "response"), runs_df, ["run_id"], "inner"
    )
    return crawls.records(pages_df).withColumn("api_id", url_id("url"))
