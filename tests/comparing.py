"""Test helpers for comparing results against DuckDB and simulating large clusters and crashes."""

import json
from collections import Counter
from contextlib import contextmanager
from unittest import mock

import duckdb
import pytest

from lorehouse.operators import skew
from lorehouse.sources.table import Table
from tests.catalogue import INPUT_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        result = connection.execute(sql)
        columns = [
            (name, _SPARK_TYPES.get(str(type_), str(type_).lower()))
            for name, type_, *_ in result.description
        ]
        return columns, result.fetchall()


def assert_matches_sql(df, data_dir, sql, json_columns=()):
    """Assert that the schema and rows match DuckDB's, in any row order. ``json_columns`` may differ in spacing and key order."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert df.dtypes == expected_dtypes

    def to_multiset(rows):
        return Counter(
            tuple(
                _normalize_json(value) if name in json_columns else value
                for name, value in zip(df.columns, row)
            )
            for row in rows
        )

    actual = to_multiset(df.collect())
    expected = to_multiset(expected_rows)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == (
        [],
        [],
    ), "(surplus rows, missing rows)"


def collect_sorted_rows(df, *columns):
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def as_on_a_large_cluster(spark):
    """Force large-table code paths by disabling auto-broadcast joins and splitting hot keys. Also set a non-UTC time zone."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        with mock.patch.object(skew, "MAX_UNDIVIDED_ROWS", 0):
            yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def crash_before_publishing(table_name, after=0):
    """Allow ``after`` commits to a table, then fail the enclosed job between writing the files and committing them."""
    original_publish = Table._publish
    remaining_commits = iter(range(after))

    def publish_or_fail(table, *args):
        if table.spec.name == table_name and next(remaining_commits, None) is None:
            raise RuntimeError("simulated crash")
        original_publish(table, *args)

    with mock.patch.object(Table, "_publish", publish_or_fail), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def _normalize_json(text):
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return text
