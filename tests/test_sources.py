"""Tests for tables, the lake, the database and scratch storage. All corrupted files are synthetic test data."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lorehouse.errors import ConfigurationError, DataQualityError, TableError
from lorehouse.plans.loading.export import export_people, read_export
from lorehouse.schema import LAKE_OBJECTS, PEOPLE, RAW_RECORDS, TableSpec, fields
from lorehouse.sources import scratch
from lorehouse.sources.database import Database, get_or_create_database
from lorehouse.sources.lake import read_json_lines
from lorehouse.sources.table import MAX_PENDING_UPSERTS
from tests.catalogue import make_df, lake_object, person, record
from tests.comparing import crash_before_publishing, collect_sorted_rows

PAIRS = TableSpec("pairs", fields(key="bigint", value="string"), key=("key",))


def make_pairs_df(spark, start, end, value):
    return spark.range(start, end, 1, 1).select(
        F.col("id").alias("key"), F.lit(value).alias("value")
    )


def test_missing_table_reads_as_empty_and_create_is_idempotent(spark, warehouse):
    assert warehouse.read(PAIRS).dtypes == [("key", "bigint"), ("value", "string")]
    assert warehouse.read(PAIRS).isEmpty() and not Path(warehouse.root).exists()
    assert warehouse.table(PAIRS).create().exists()
    assert warehouse.table(PAIRS).replace(make_pairs_df(spark, 0, 3, "a")) == 3
    assert warehouse.table(PAIRS).create().append(make_pairs_df(spark, 3, 4, "b")) == 1
    assert collect_sorted_rows(warehouse.read(PAIRS)) == [
        (0, "a"),
        (1, "a"),
        (2, "a"),
        (3, "b"),
    ]


def test_failed_write_preserves_existing_rows(spark, warehouse):
    table = warehouse.table(PAIRS)
    table.replace(make_pairs_df(spark, 0, 1, "old"), {"run": 1})
    with pytest.raises(Exception, match="lost task"):
        failing_col = F.expr("if(id = 7, raise_error('lost task'), 'new') AS value")
        table.replace(
            spark.range(0, 8, 1, 4).select(F.col("id").alias("key"), failing_col)
        )
    with crash_before_publishing("pairs"):
        table.replace(make_pairs_df(spark, 0, 5, "new"), {"run": 2})
    with pytest.raises(ZeroDivisionError):
        table.replace(
            make_pairs_df(spark, 0, 5, "new"),
            check=lambda written_df: written_df.count() / 0,
        )
    assert (collect_sorted_rows(table.read()), table.mark("run")) == ([(0, "old")], 1)


def test_reader_keeps_snapshot_when_table_is_overwritten_from_it(spark, warehouse):
    table = warehouse.table(PAIRS)
    table.replace(make_pairs_df(spark, 0, 1, "old"))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.lit("new")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(0, "old")],
        [(0, "new")],
    )


def test_concurrent_write_conflict_fails_second_commit(spark, warehouse):
    def commit_concurrent_write(_):
        warehouse.table(PAIRS).replace(make_pairs_df(spark, 0, 1, "first"))

    with pytest.raises(TableError, match="another job"):
        warehouse.table(PAIRS).replace(
            make_pairs_df(spark, 0, 1, "second"), check=commit_concurrent_write
        )
    assert collect_sorted_rows(warehouse.read(PAIRS)) == [(0, "first")]


def test_base_files_are_not_rewritten_until_upserts_reach_half_the_table(
    spark, warehouse
):
    table = warehouse.table(PAIRS)
    table.replace(make_pairs_df(spark, 0, 200, "base"))
    table.upsert(make_pairs_df(spark, 160, 200, "large"))
    initial_folders = table.folders_in_use()
    expected = {key: "base" if key < 160 else "large" for key in range(200)}
    for step in range(MAX_PENDING_UPSERTS + 1):
        value = None if step % 2 else str(step)
        table.upsert(make_pairs_df(spark, 195 + step, 198 + step, value))
        expected |= dict.fromkeys(range(195 + step, 198 + step), value)
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
        assert (
            table.folders_in_use()[:2] == initial_folders
            and len(table.version().upserts) <= MAX_PENDING_UPSERTS
        )

    table.upsert(make_pairs_df(spark, 0, 60, "last"))
    assert collect_sorted_rows(table.read()) == sorted(
        (expected | dict.fromkeys(range(60), "last")).items()
    )
    assert not table.version().upserts and set(table.folders_in_use()).isdisjoint(
        initial_folders
    )


def test_read_filters_by_key_with_and_without_broadcast(
    spark, warehouse, large_cluster
):
    table = warehouse.table(PAIRS)
    table.replace(make_pairs_df(spark, 0, 50_000, "base"))
    table.upsert(make_pairs_df(spark, 1, 2, "changed"))
    keys_df = make_pairs_df(spark, 0, 2, "")
    assert collect_sorted_rows(table.read(wanted=keys_df)) == [
        (0, "base"),
        (1, "changed"),
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    assert collect_sorted_rows(table.read(wanted=keys_df)) == [
        (0, "base"),
        (1, "changed"),
    ]


def test_compaction_merges_small_appended_folders_and_skips_large_ones(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("lorehouse.sources.table.MAX_FOLDERS", 3)
    table = warehouse.table(PAIRS)
    table.replace(make_pairs_df(spark, 0, 100, "a"))
    (large_folder,) = table.folders_in_use()
    for key in range(100, 106):
        table.append(make_pairs_df(spark, key, key + 1, "a"))
        table.merge_small_folders()
        assert (
            large_folder in table.folders_in_use() and len(table.folders_in_use()) <= 3
        )
    assert collect_sorted_rows(table.read()) == [(key, "a") for key in range(106)]


def test_read_rejects_schema_mismatch(warehouse):
    warehouse.table(PAIRS).create()
    with pytest.raises(TableError, match="has the columns"):
        warehouse.read(replace(PAIRS, fields=fields(key="string")))


def test_staging_is_partitioned_by_entity_and_preserves_unusual_partition_values(
    spark, warehouse
):
    entities = ["people", "People", "", "007", "a/b=c", "é"]
    rows = [
        {"id": i, "entity_type": name, "api_id": 1, "raw_json": "{}"}
        for i, name in enumerate(entities)
    ]
    warehouse.fill(RAW_RECORDS, make_df(spark, RAW_RECORDS, rows))
    assert collect_sorted_rows(
        warehouse.read(RAW_RECORDS), "id", "entity_type"
    ) == list(enumerate(entities))
    assert len(
        list(Path(warehouse.root).glob("raw_records/data/*/entity_type=*"))
    ) == len(entities)


def test_fill_validates_constraints_and_tables_are_queryable_with_sql(spark, warehouse):
    warehouse.fill(PEOPLE, make_df(spark, PEOPLE, [person(1), person(2, "Bex")]))
    with pytest.raises(DataQualityError):
        warehouse.fill(PEOPLE, make_df(spark, PEOPLE, [person(3), person(3)]))
    assert collect_sorted_rows(
        warehouse.sql("SELECT api_id FROM people WHERE name = :name", name="Bex")
    ) == [(2,)]
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        warehouse.sql("SELECT * FROM dm_gender_stats")
    warehouse.create_tables()
    assert warehouse.sql("SELECT * FROM dm_gender_stats").isEmpty()


def test_lake_stores_utf8_json_partitioned_by_entity(spark, lake):
    body = json.dumps(record(1, "Céa 🌙"), ensure_ascii=False, indent=2)
    written_at = datetime(2026, 6, 1, 1, 2, 3, 456789)
    objects = [
        lake_object("people/1.json", body, written_at),
        lake_object("planets/1.json", ""),
    ]
    lake.put(make_df(spark, LAKE_OBJECTS, objects))
    (file,) = Path(lake.root).glob("objects/data/*/folder=people/*.json")
    assert "Céa 🌙" in file.read_text("utf-8")
    assert collect_sorted_rows(lake.entity("people"), *LAKE_OBJECTS.columns) == [
        ("people/1.json", body, written_at)
    ]


def test_compaction_merges_files_and_keeps_every_object(spark, lake):
    objects_df = make_df(
        spark,
        LAKE_OBJECTS,
        [lake_object(f"people/{i}.json", record(i)) for i in range(40)],
    )
    lake.put(objects_df.repartition(10))
    lake.put(make_df(spark, LAKE_OBJECTS, [lake_object("people/1.json", "changed")]))
    rows_before = collect_sorted_rows(lake.objects.read())
    assert lake.compact() == 40
    assert (
        collect_sorted_rows(lake.objects.read()),
        len(lake.objects.read().inputFiles()),
    ) == (rows_before, 1)


def test_documents_are_read_one_per_line(spark, tmp_path):
    root = tmp_path / "odd + 100% näme"
    for name, content in {
        "people/1.jsonl": "{}",
        "planets/a b+c.jsonl": "{}\n\n[]\n{}\n",
    }.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content, "utf-8")
    lines_df = read_json_lines(spark, str(root), "planets")
    assert collect_sorted_rows(lines_df, "body") == [("[]",), ("{}",)]
    assert all(
        key.startswith("planets/a b+c.jsonl#")
        for (key,) in collect_sorted_rows(lines_df, "object_key")
    )


def test_export_overwrites_previous_export_and_read_fails_on_malformed_line(
    spark, lake
):
    export_people(make_df(spark, PEOPLE, [person(1), person(2)]), lake)
    export_people(make_df(spark, PEOPLE, [person(3)]), lake)
    assert collect_sorted_rows(read_export(lake), "object_key") == [("people/3.json",)]
    folder = Path(read_export(lake).inputFiles()[0].removeprefix("file://")).parent
    (folder / "cut-off.txt").write_text('{"api_id": 4')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_export(lake).collect()


def test_database_upserts_are_atomic_and_tolerate_duplicate_staged_rows(spark):
    table = get_or_create_database(spark).table(PEOPLE)
    table.upsert(make_df(spark, PEOPLE, [person(1), person(2)]))
    table.upsert(make_df(spark, PEOPLE, [person(2, "Bex"), person(3, "Céa")] * 2))
    for invalid_row in (person(4, None), person(4, gender="g" * 100)):
        with pytest.raises(Exception, match="NULL value|truncation"):
            table.upsert(make_df(spark, PEOPLE, [person(1, "Changed"), invalid_row]))
    assert collect_sorted_rows(table.read(), "api_id", "name") == [
        (1, "Aro"),
        (2, "Bex"),
        (3, "Céa"),
    ]
    assert table.read().rdd.getNumPartitions() > 1
    assert table.database.table(PEOPLE).read().count() == 3
    assert table.database.first_row(
        "SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'"
    ) == [1]


def test_database_is_configured_from_spark_conf(spark):
    with pytest.raises(ConfigurationError):
        Database.from_settings(spark)
    session = spark.newSession()
    session.conf.set(
        "spark.lorehouse.jdbc.url", "jdbc:derby:memory:configured;create=true"
    )
    assert (
        get_or_create_database(session).options["url"]
        == "jdbc:derby:memory:configured;create=true"
    )


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outer_folder = Path(
        scratch.create_scratch_folder(spark, "kept").removeprefix("file:")
    )
    with scratch.scratch_scope():
        inner_folder = Path(
            scratch.create_scratch_folder(spark, "dropped").removeprefix("file:")
        )
        assert inner_folder.parent == outer_folder.parent and inner_folder.exists()
    assert outer_folder.exists() and not inner_folder.exists()


def test_shared_folder_must_be_configured_on_a_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert scratch.get_shared_folder(mock_spark) == "hdfs:///shared"
