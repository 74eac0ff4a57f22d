"""Tests for streaming crash recovery and for the upsert job, whose generated IDs cannot be reproduced in SQL."""

import uuid
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lorehouse.plans.ingest.extract import RECORDS_WITHOUT_URL
from lorehouse.schema import API_PAGES, EXTRACT_RUNS, PEOPLE, PEOPLE_FEED, RAW_RECORDS
from lorehouse.sources.dataset import RUN_TIME, Dataset
from lorehouse.sources.table import TableStore, Table
from lorehouse.streaming import crosscheck, ingest, marts, monitors, queries
from lorehouse.streaming.job import StreamJob
from tests.catalogue import JUNE, make_crawl_run, feed_row, make_df, make_page, record
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def crashing():
    """Fail each table's first commit in a job's second micro-batch, restarting the stream after each failure."""
    original_publish = Table._publish
    original_start = StreamJob.start
    start_calls, injected_failures = [], set()

    def flaky_publish(table, *args):
        if len(start_calls) == 2 and table.spec.name not in injected_failures:
            injected_failures.add(table.spec.name)
            raise RuntimeError("simulated crash")
        original_publish(table, *args)

    def start_with_retries(job, input_dir):
        start_calls.append(input_dir)
        original_deliver = job._deliver

        def crash_before_checkpoint(*args):
            original_deliver(*args)
            if len(start_calls) == 2 and "checkpoint" not in injected_failures:
                injected_failures.add("checkpoint")
                raise RuntimeError("simulated crash")

        with mock.patch.object(job, "_deliver", crash_before_checkpoint):
            while True:
                query = original_start(job, input_dir)
                try:
                    query.awaitTermination()
                    return query
                except StreamingQueryException as error:
                    assert "simulated crash" in str(error)

    with mock.patch.object(Table, "_publish", flaky_publish), mock.patch.object(
        StreamJob, "start", start_with_retries
    ):
        yield
    assert len(injected_failures) > 1


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.stream_land_pages, crosscheck.LANDED_RECORDS_SQL),
        (queries.stream_validate_staging, crosscheck.STAGING_OUTCOMES_SQL),
        (queries.stream_enrich_feed, crosscheck.ENRICHED_FEED_SQL),
        (queries.stream_gender_stats, crosscheck.LIVE_GENDER_STATS_SQL),
        (queries.stream_top_characters, crosscheck.LIVE_TOP_CHARACTERS_SQL),
        (queries.stream_eye_color_stats, crosscheck.LIVE_EYE_COLOR_STATS_SQL),
        (queries.stream_ingest_counts, crosscheck.HOURLY_COUNTS_SQL),
        (queries.stream_fetch_recovery, crosscheck.FETCH_RECOVERIES_SQL),
        (queries.stream_staging_bursts, crosscheck.STAGING_BURSTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_crash_at_every_write_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, crashing, query, sql
):
    assert_matches_sql(
        query(spark, awkward_dir), awkward_dir, sql, json_columns=["body"]
    )


def assert_upserted(spark, data_dir):
    people_df = queries.stream_upsert_people(spark, data_dir)
    assert_matches_sql(people_df.drop("id"), data_dir, crosscheck.LATEST_PEOPLE_SQL)
    ids_before, ids_after = (
        dict(collect_sorted_rows(df, "api_id", "id"))
        for df in (Dataset(spark, data_dir).read(PEOPLE), people_df)
    )
    assert ids_before.items() <= ids_after.items() and len(
        set(ids_after.values())
    ) == len(ids_after)
    assert all(
        ids_after[api_id] > max(ids_before.values())
        for api_id in ids_after.keys() - ids_before.keys()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_streaming_upserts(spark, request, tables):
    assert_upserted(spark, request.getfixturevalue(tables))


def test_streaming_upserts_recover_from_crashes(spark, awkward_dir, crashing):
    assert_upserted(spark, awkward_dir)


def test_batch_size_is_bounded_and_new_checkpoint_yields_new_commit_markers(
    spark, tmp_path, warehouse
):
    input_dir = str(tmp_path / "inbox")
    for row_id in range(3):
        make_df(spark, PEOPLE_FEED, [feed_row(row_id, 1, 1)]).coalesce(1).write.parquet(
            input_dir, "append"
        )
    with mock.patch.object(ingest.EnrichFeed, "apply") as mock_apply:
        for target in (
            warehouse,
            warehouse,
            TableStore(spark, str(tmp_path / "elsewhere")),
        ):
            ingest.EnrichFeed(target).start(
                input_dir, max_delivery_bytes=1
            ).awaitTermination()
    commit_markers = [str(call.args[1]) for call in mock_apply.call_args_list]
    assert len(commit_markers) == len(set(commit_markers)) == 6


@pytest.mark.parametrize("arrival", [(0, 1, 2, 3), (3, 2, 1, 0)])
def test_fetch_recovery_is_independent_of_single_row_batch_order(
    spark, warehouse, arrival
):
    attempts = [(0, 500), (10, 200), (15, None), (25, 200)]
    rows = [
        make_page(i, 1, "a", [])
        | {
            "fetched_at": JUNE + timedelta(minutes=attempts[i][0]),
            "status": attempts[i][1],
        }
        for i in arrival
    ]
    result_df = monitors.FetchRecovery(warehouse).replay(
        make_df(spark, API_PAGES, rows).coalesce(1), deliveries=4
    )
    assert collect_sorted_rows(result_df, "fetch_id", "recovery_id") == [(0, 1), (2, 3)]


def test_late_arriving_row_merges_two_bursts(spark, warehouse):
    timestamps = [JUNE + timedelta(minutes=minutes) for minutes in (0, 60, 30, 91)]
    rows = [
        {"id": i, "entity_type": "people", "api_id": 1, "loaded_at": ts}
        for i, ts in enumerate(timestamps)
    ]
    result_df = monitors.StagingBursts(warehouse).replay(
        make_df(spark, RAW_RECORDS, rows).coalesce(1)
    )
    assert collect_sorted_rows(result_df, "first_at", "last_at", "row_count") == [
        (timestamps[0], timestamps[1], 3)
    ]


def corrupt_files_without_id(folder, api_id):
    """Corrupt Parquet files with over 1,000 rows whose ID range excludes ``api_id``, leaving statistics intact.

    Return the fraction of all rows stored in the corrupted files.
    """
    corrupted_rows = total_rows = 0
    for path in Path(folder).rglob("part-*.parquet"):
        ids = pq.ParquetFile(path).read(["api_id"]).to_pydict().get("api_id", [])
        total_rows += len(ids)
        if len(ids) > 1_000 and not min(ids) <= api_id <= max(ids):
            corrupted_rows += len(ids)
            with path.open("r+b") as file:
                file.write(bytes(path.stat().st_size // 2))
    return corrupted_rows / total_rows


@pytest.mark.parametrize(
    "kind", [ingest.UpsertPeople, marts.LiveGenderStats, monitors.StagingBursts]
)
def test_small_batch_prunes_state_files_by_key_range(
    spark, warehouse, large_cluster, kind
):
    timestamp_sql = "TIMESTAMP_NTZ '2026-06-01 00:00:00'"
    base_exprs = {
        "api_id": "id",
        "name": "'Aro'",
        "gender": "'n/a'",
        "entity_type": "'people'",
        "loaded_at": timestamp_sql,
    }
    job = kind(warehouse, RUN_TIME)

    def process_batch(batch_id, ids_df):
        column_exprs = {**base_exprs, "row_id": batch_id}
        batch_df = ids_df.selectExpr(
            *[
                f"{column_exprs.get(name, 'NULL')} AS {name}"
                for name in job.source.columns
            ]
        )
        job.apply(
            job.prepare(batch_df.selectExpr(*job.source.casts)), {"delivery": batch_id}
        )

    process_batch(1, spark.range(1_000_000))
    assert corrupt_files_without_id(warehouse.root, 7) > 0.6
    process_batch(2, spark.range(7, 10))


def test_landing_quarantines_invalid_responses_and_records(spark, lake):
    valid_response = make_page(1, 1, "a", [record(1), {"name": "No Url"}])
    overrides = [
        {},
        {"fetch_id": 2, "status": 503},
        {"fetch_id": 3, "run_id": 2},
        {"fetch_id": 4, "body": "{}"},
    ]
    responses = [valid_response | override for override in overrides]
    job = ingest.LandPages(
        lake, make_df(spark, EXTRACT_RUNS, [make_crawl_run(1)]), RUN_TIME
    )
    assert collect_sorted_rows(
        job.replay(make_df(spark, API_PAGES, responses * 2)), "object_key"
    ) == [("people/1.json",)]
    quarantined_rows = collect_sorted_rows(
        lake.read(ingest.QUARANTINED_RESPONSES), "fetch_id", "reason"
    )
    assert quarantined_rows == [(2, "failed"), (3, "unknown_run"), (4, "no_page")]
    assert collect_sorted_rows(
        lake.read(RECORDS_WITHOUT_URL), "fetch_id", "position"
    ) == [(1, 2)]
