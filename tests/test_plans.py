"""Verify the physical plan properties that the jobs rely on for performance at scale."""

import re
from unittest import mock

import pytest
from lorehouse.plans.history import staging, timelines
from lorehouse.plans.ingest import crawls, extract, transform
from lorehouse.schema import API_PAGES, EXTRACT_RUNS, LAKE_OBJECTS, RAW_RECORDS
from lorehouse.sources.dataset import Dataset
from tests.catalogue import JULY, lake_object, person, record


@pytest.fixture
def data(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Dataset(session, sample_dir)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(plan):
    return re.findall(
        r"Exchange (?:hashpartitioning|rangepartitioning|SinglePartition).*", plan
    )


def get_shuffled_columns(df):
    """Disable automatic broadcast joins and return the input column names of each shuffle in the plan."""
    df.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df.select("*")._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def test_get_latest_records_uses_partial_aggregation_and_one_shuffle(data):
    plan = get_physical_plan(staging.get_latest_records(data.read(RAW_RECORDS)))
    assert len(find_shuffles(plan)) == 1 and "partial_max_by" in plan


def test_history_pushes_down_filters_and_parses_payloads_once(data):
    plan = get_physical_plan(timelines.get_people_as_of(data.read(RAW_RECORDS), JULY))
    assert "EqualTo(entity_type,people)" in plan and "LessThanOrEqual(loaded_at" in plan
    assert plan.count("from_json") == 1


def test_hot_key_rows_are_shuffled_only_by_slice(data, large_cluster):
    lines = get_physical_plan(
        staging.drop_consecutive_duplicates(data.read(RAW_RECORDS))
    ).splitlines()
    unsliced_shuffle_inputs = [
        child
        for line, child in zip(lines, lines[1:])
        if find_shuffles(line) and "_slice" not in line
    ]
    assert unsliced_shuffle_inputs and all(
        re.search(r"Aggregate\(keys?=\[.*_slice", child)
        for child in unsliced_shuffle_inputs
    )


def test_entity_read_uses_partition_pruning(data, lake):
    lake.put(data.read(LAKE_OBJECTS))
    assert re.search(
        r"PartitionFilters: \[.*planets", get_physical_plan(lake.entity("planets"))
    )


def test_extract_parses_pages_once_and_shuffles_records_once(data):
    lake = mock.MagicMock()
    with (
        mock.patch.object(
            crawls, "materialize_measured", wraps=crawls.materialize_measured
        ) as crawls_spy,
        mock.patch.object(
            extract, "materialize_measured", wraps=extract.materialize_measured
        ) as extract_spy,
    ):
        people_crawls = crawls.Crawls.of_entity(
            "people", data.read(EXTRACT_RUNS), data.read(API_PAGES)
        )
        extract.plan_landing(people_crawls, people_crawls.chain(), "people").write(
            lake, JULY
        )
    step_dfs = [spy.call_args.args[0] for spy in (crawls_spy, extract_spy, lake.put)]
    assert [
        len(re.findall(r"FileScan .*api_pages", get_physical_plan(df)))
        for df in step_dfs
    ] == [1, 0, 0]
    payload_shuffle_counts = [
        sum(bool(columns & {"body", "record"}) for columns in get_shuffled_columns(df))
        for df in step_dfs
    ]
    assert payload_shuffle_counts == [0, 0, 1]


def test_responses_are_repartitioned_only_when_input_is_small(data):
    assert "RoundRobinPartitioning" in get_physical_plan(data.crawl_tables()[1])
    data.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "Exchange" not in get_physical_plan(data.crawl_tables()[1])
