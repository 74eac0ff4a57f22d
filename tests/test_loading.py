"""What the loading jobs do besides their result: quarantine, strictness, retries and restarts.

The corrupted objects here are made up for the tests.
"""

from unittest import mock

import pytest

from lorehouse.errors import DataQualityError
from lorehouse.plans.history import staging
from lorehouse.plans.ingest.extract import RECORDS_WITHOUT_URL, extract
from lorehouse.plans.ingest.transform import transform_people
from lorehouse.plans.loading import etl
from lorehouse.plans.loading.backlog import load_backlog, read_ledger
from lorehouse.plans.loading.from_lake import load_new_people
from lorehouse.plans.quality.repair import REMOVED_OBJECTS, repair_people
from lorehouse.schema import (
    API_PAGES,
    EXTRACT_RUNS,
    GENDER_STATS,
    LAKE_OBJECTS,
    PEOPLE,
    PEOPLE_FEED,
    RAW_RECORDS,
)
from tests.catalogue import (
    AUGUST,
    JANUARY,
    JULY,
    make_crawl_run,
    feed_row,
    make_df,
    lake_object,
    make_page,
    person,
    record,
    write_tables,
)
from tests.comparing import crash_before_publishing, collect_sorted_rows

PAGES = [
    make_page(1, 1, "page-1", [record(1, "Early"), {"name": "No Url"}], "page-2"),
    make_page(
        2,
        1,
        "page-2",
        [record(1, "Aro", gender="male"), record(7, "Gil"), record("draft")],
    ),
]
AUDITED_COLUMNS = ("id", "api_id", "name", "mass", "created_at", "updated_at")
EXPECTED_AFTER_ETL = [
    (10, 1, "Aro", None, JANUARY, JULY),
    (20, 2, "Bex", "78", JANUARY, JANUARY),
    (21, 5, "Eli", None, JULY, JULY),
    (22, 7, "Gil", None, JULY, JULY),
]


@pytest.fixture
def people(spark, warehouse):
    table = warehouse.table(PEOPLE)
    table.replace(
        make_df(spark, PEOPLE, [person(1, mass="77"), person(2, "Bex", mass="78")])
    )
    return table


@pytest.fixture
def crawls(spark, lake):
    old = [
        lake_object("people/5.json", record(5, "Eli")),
        lake_object("people/6.json", '{"url": "6", "na'),
    ]
    lake.put(make_df(spark, LAKE_OBJECTS, old))
    return make_df(spark, EXTRACT_RUNS, [make_crawl_run(1)]), make_df(
        spark, API_PAGES, PAGES
    )


def test_strict_etl_aborts_before_the_table_changes(crawls, lake, warehouse, people):
    before = people.version()
    with pytest.raises(DataQualityError, match="'bad_url': 1, 'not_object': 1"):
        etl.run_people_etl(*crawls, lake, warehouse, JULY, strict=True)
    assert people.version() == before


def test_etl_gives_the_same_table_after_a_crash_in_every_stage(
    crawls, lake, warehouse, people
):
    for table in ("quarantine/records", "objects", "quarantine/people", "people"):
        with crash_before_publishing(table):
            etl.run_people_etl(*crawls, lake, warehouse, JULY)
        assert people.read().count() == 2
    counts = etl.run_people_etl(*crawls, lake, warehouse, JULY)
    finished = people.version()
    assert (
        etl.run_people_etl(*crawls, lake, warehouse, JULY)
        == counts
        == etl.EtlCounts(5, 3, 3)
    )
    assert (collect_sorted_rows(people.read(), *AUDITED_COLUMNS), people.version()) == (
        EXPECTED_AFTER_ETL,
        finished,
    )
    assert lake.read(RECORDS_WITHOUT_URL).count() == 1


def test_a_restart_between_the_jobs_runs_only_the_marts(
    spark, tmp_path, lake, warehouse, people
):
    source = write_tables(tmp_path, extract_runs=[make_crawl_run(1)], api_pages=PAGES)
    arguments = (spark, source, lake.root, warehouse.root, JULY)
    with crash_before_publishing(GENDER_STATS.name):
        etl.run_etl_then_marts(*arguments)
    with mock.patch.multiple(etl, extract=None, screen_people=None):
        etl.run_etl_then_marts(*arguments)
    assert collect_sorted_rows(
        warehouse.read(GENDER_STATS), "gender", "total_count"
    ) == [("male", 1)]


def test_landing_the_same_pages_again_changes_nothing(crawls, lake):
    extract(*crawls, lake, JULY)
    landed = collect_sorted_rows(lake.objects.read())
    extract(*crawls, lake, JULY)
    assert collect_sorted_rows(lake.objects.read()) == landed


def test_a_backlog_resumes_with_its_ids_and_never_shows_a_half_written_state(
    spark, warehouse, people
):
    rows = [
        feed_row(1, 1, 9),
        feed_row(2, 2, 8, None),
        feed_row(3, 3, 8),
        feed_row(4, 3, 9, "Renamed"),
    ]
    feed = make_df(spark, PEOPLE_FEED, rows)
    assert load_backlog(feed, warehouse, JULY, through_batch=1) == 1
    with crash_before_publishing("people"):
        load_backlog(feed, warehouse, JULY)
    assert (read_ledger(warehouse).count(), people.read().count()) == (1, 3)

    assert load_backlog(feed, warehouse, JULY) == 2
    finished = people.version()
    assert load_backlog(feed, warehouse, AUGUST) == 0 and people.version() == finished
    assert collect_sorted_rows(
        people.read().where("id > 20"), "id", "api_id", "name"
    ) == [(21, 9, "Renamed"), (22, 8, "Aro")]
    assert collect_sorted_rows(read_ledger(warehouse)) == [
        (1, "committed", 1, 0, 1, 0, 3),
        (2, "refused", 1, 1, 0, 0, 3),
        (3, "committed", 2, 0, 1, 1, 4),
    ]


def test_a_crawl_lands_whole_or_not_at_all_and_a_further_restart_changes_nothing(
    crawls, lake, warehouse, people
):
    runs, responses = crawls

    def attempt(seen):
        return collect_sorted_rows(
            etl.ingest_complete_crawls(runs, seen, lake, warehouse, JULY)
        )

    assert attempt(responses.where("fetch_id = 1")) == [
        (1, "broken", "page-2", 0, 0, 0, 3)
    ]
    assert attempt(responses) == [(1, "complete", None, 3, 2, 1, 4)]
    landed = collect_sorted_rows(lake.objects.read())
    assert attempt(responses) == [(1, "complete", None, 3, 2, 0, 4)]
    assert (
        collect_sorted_rows(people.read(), *AUDITED_COLUMNS),
        collect_sorted_rows(lake.objects.read()),
    ) == (EXPECTED_AFTER_ETL, landed)


def test_a_repaired_lake_passes_a_strict_transform_and_keeps_the_broken_bodies(
    spark, lake
):
    broken = {"people/1.json": "", "people/2.json": "<html>"}
    lake.put(
        make_df(
            spark,
            LAKE_OBJECTS,
            [lake_object(*item) for item in [*broken.items(), ("planets/1.json", "")]],
        )
    )
    payload = {
        "id": 4,
        "entity_type": "people",
        "api_id": 1,
        "raw_json": '{"url": "1", "name": "Aro"}',
    }
    staged = make_df(spark, RAW_RECORDS, [payload])
    before = lake.objects.version()
    with crash_before_publishing(REMOVED_OBJECTS.name):
        repair_people(lake, staged, JULY)
    assert lake.objects.version() == before

    assert collect_sorted_rows(repair_people(lake, staged, JULY), "action") == [
        ("restored",),
        ("set_aside",),
    ]
    assert (
        transform_people(lake.layers("people"), lake, strict=True).accepted_count == 1
    )
    assert collect_sorted_rows(lake.objects.read(), "object_key") == [
        ("people/1.json",),
        ("planets/1.json",),
    ]
    assert (
        dict(collect_sorted_rows(lake.read(REMOVED_OBJECTS), "object_key", "body"))
        == broken
    )
    mended = lake.objects.version()
    assert (
        repair_people(lake, staged, AUGUST).isEmpty()
        and lake.objects.version() == mended
    )


def test_staging_appends_once_per_run_and_lists_what_it_leaves_out(spark, warehouse):
    listed = [
        lake_object("people/01.json", {}),
        lake_object("people/1.json.bak", {}),
        lake_object("people/2.json", []),
    ]
    objects = make_df(spark, LAKE_OBJECTS, listed)
    table = warehouse.table(RAW_RECORDS)
    assert staging.stage_objects(objects, warehouse, JULY).count() == 1
    first_files = set(table.read().inputFiles())
    staging.stage_objects(objects, warehouse, AUGUST)
    assert staging.stage_objects(objects, warehouse, JULY).count() == 0
    assert collect_sorted_rows(table.read(), "id", "api_id", "loaded_at") == [
        (1, 1, JULY),
        (2, 1, AUGUST),
    ]
    assert first_files < set(table.read().inputFiles())
    assert collect_sorted_rows(warehouse.read(staging.REJECTED_OBJECTS), "reason") == [
        ("bad_key",),
        ("not_object",),
    ]


def test_pruning_accounts_for_every_row_and_a_second_time_drops_nothing(
    spark, awkward_dir
):
    staged = spark.read.parquet(f"{awkward_dir}/raw_records.parquet")
    pruned = staging.drop_consecutive_duplicates(staged).collect()
    assert sum(row.copies for row in pruned) == staged.count() > len(pruned)
    assert staging.drop_consecutive_duplicates(
        make_df(spark, RAW_RECORDS, [row.asDict() for row in pruned])
    ).count() == len(pruned)


def test_a_rebuild_quarantines_invalid_payloads(spark, warehouse):
    payloads = [
        '{"name": "Aro"}',
        '"try later"',
        '{"name": "Aro", "homeworld": "unknown"}',
    ]
    rows = [
        {"id": at, "entity_type": "people", "api_id": 1, "raw_json": text}
        for at, text in enumerate(payloads)
    ]
    assert staging.rebuild_people(make_df(spark, RAW_RECORDS, rows), warehouse) == 1
    assert collect_sorted_rows(
        warehouse.read(staging.INVALID_PAYLOADS), "raw_json", "reason"
    ) == [
        (payloads[1], "not_object"),
        (payloads[2], "bad_homeworld"),
    ]
