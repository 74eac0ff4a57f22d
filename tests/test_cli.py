"""End-to-end tests for the CLI, from input files to SQL query results."""

import json
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest

from lorehouse.cli import QUERIES, main
from lorehouse.plans.ingest import live
from lorehouse.schema import EXTRACT_RUNS, PEOPLE, PEOPLE_FEED, PLANETS, RAW_RECORDS
from lorehouse.sources.web_api import CrawlPolicy
from lorehouse.streaming.marts import LiveGenderStats
from tests.catalogue import (
    make_arrow_table,
    make_crawl_run,
    feed_row,
    make_page,
    person,
    record,
    write_tables,
)
from tests.comparing import collect_sorted_rows


def test_saved_crawls_load_into_queryable_marts(tmp_path, lake, warehouse, capsys):
    results = [record(1, height="172"), record(2, "Bex", height="200"), record("draft")]
    crawls_dir = write_tables(
        tmp_path,
        extract_runs=[make_crawl_run(1)],
        api_pages=[make_page(1, 1, "page-1", results)],
    )
    etl_args = [
        "etl",
        "--crawls",
        crawls_dir,
        "--lake",
        lake.root,
        "--warehouse",
        warehouse.root,
        "--run-time",
        "2026-07-01",
    ]
    assert main(["init", "--warehouse", warehouse.root]) == 0
    assert main([*etl_args, "--strict"]) == 1
    assert main(etl_args) == main(["marts", "--warehouse", warehouse.root]) == 0
    tallest_sql = "SELECT rank, name FROM dm_top_characters WHERE category = 'tallest' ORDER BY rank"
    assert main(["sql", tallest_sql, "--warehouse", warehouse.root]) == 0
    assert "|1   |Bex |\n|2   |Aro |" in capsys.readouterr().out


def test_live_etl_is_idempotent_for_same_run_time(lake, warehouse):
    body = json.dumps({"results": [record(1)]})
    etl_args = [
        "etl",
        "--url",
        "listing",
        "--lake",
        lake.root,
        "--warehouse",
        warehouse.root,
        "--run-time",
        "2026-07-01",
    ]
    with mock.patch.object(
        live, "crawl", partial(live.crawl, transport=lambda url, timeout: (200, body))
    ):
        assert main(etl_args) == main(etl_args) == 0
    assert collect_sorted_rows(warehouse.read(PEOPLE), "api_id", "name") == [(1, "Aro")]
    assert (
        lake.read(EXTRACT_RUNS).count(),
        lake.read(live.SAVED_RESPONSES).count(),
    ) == (1, 1)


@pytest.mark.parametrize(
    "option, status, loaded",
    [(["--strict"], 1, 0), (["--complete-only"], 0, 0), ([], 0, 1)],
)
def test_restart_loads_previously_unavailable_pages(
    lake, warehouse, caplog, option, status, loaded
):
    pages = {
        "first": {"results": [record(1)], "next": "second"},
        "second": {"results": [record(2)]},
    }
    etl_args = [
        "etl",
        "--url",
        "first",
        "--lake",
        lake.root,
        "--warehouse",
        warehouse.root,
        "--run-time",
        "2026-07-01",
    ]

    def run_etl(failing_url, options):
        def transport(url, timeout):
            return (503, "") if url == failing_url else (200, json.dumps(pages[url]))

        with mock.patch.object(
            live,
            "crawl",
            partial(live.crawl, transport=transport, policy=CrawlPolicy(tries=1)),
        ):
            return (
                main([*etl_args, *options]),
                warehouse.read(PEOPLE).count(),
                lake.objects.read().count(),
            )

    assert run_etl("second", option) == (status, loaded, loaded)
    assert "1 crawls broke off, such as at second" in caplog.text
    if not option:
        assert run_etl("second", ["--strict"]) == (1, 1, 1)
    assert run_etl(None, option) == (0, 2, 2)


def test_imported_files_are_loaded_and_staged(tmp_path, lake, warehouse):
    bucket = tmp_path / "bucket"
    for entity in ("people", "planets"):
        (bucket / entity).mkdir(parents=True)
        (bucket / entity / "3.json").write_text(json.dumps(record(3, entity), indent=2))
    assert (
        main(["import", str(bucket), "--lake", lake.root])
        == main(["compact", "--lake", lake.root])
        == 0
    )
    for command in ("load-new", "load-planets", "load-stories", "stage", "repair"):
        assert main([command, "--lake", lake.root, "--warehouse", warehouse.root]) == 0
    assert [
        collect_sorted_rows(warehouse.read(spec), "name") for spec in (PEOPLE, PLANETS)
    ] == [[("people",)], [("planets",)]]
    assert collect_sorted_rows(
        warehouse.read(RAW_RECORDS), "entity_type", "api_id"
    ) == [("people", 3), ("planets", 3)]
    assert main(["export", str(tmp_path / "copy"), "--lake", lake.root]) == 0
    assert (tmp_path / "copy/people/3.json").read_text() == (
        bucket / "people/3.json"
    ).read_text()


def test_stream_bootstraps_from_loaded_people(tmp_path, warehouse):
    for folder, api_id in ((tmp_path / "feed", 1), (tmp_path / "inbox", 2)):
        folder.mkdir()
        pq.write_table(
            make_arrow_table(PEOPLE_FEED, [feed_row(1, 1, api_id, gender="n/a")]),
            folder / "rows.parquet",
        )
    assert (
        main(["load-feed", str(tmp_path / "feed"), "--warehouse", warehouse.root]) == 0
    )
    assert (
        main(
            [
                "stream",
                "gender_stats",
                str(tmp_path / "inbox"),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        warehouse.read(LiveGenderStats.mart), "gender", "total_count"
    ) == [("n/a", 2)]


def test_incoming_pages_land_in_lake(tmp_path, lake):
    data_dir = write_tables(
        tmp_path,
        extract_runs=[make_crawl_run(1)],
        api_pages=[make_page(1, 1, "page-1", [record(4)])],
    )
    runs_path = f"{data_dir}/extract_runs.parquet"
    assert (
        main(
            [
                "land-pages",
                f"{data_dir}/api_*.parquet",
                "--runs",
                runs_path,
                "--lake",
                lake.root,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(lake.entity("people"), "object_key") == [
        ("people/4.json",)
    ]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys() and "None" not in descriptions.values()
