"""Tests for column expressions. The malformed JSON is synthetic test data."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lorehouse.functions import json_text, numbers, text, times, urls
from lorehouse.plans.ingest.pages import flatten
from lorehouse.schema import API_PAGES
from tests.catalogue import make_df, make_page


def texts(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def assert_maps(spark, column_fn, cases):
    assert (
        dict(texts(spark, cases).select("text", column_fn("text")).collect()) == cases
    )


def test_url_id(spark):
    with_id = {
        "https://x/people/17/": 17,
        "x/17": 17,
        "x/017///": 17,
        "17": 17,
        "x/" + "9" * 18: 10**18 - 1,
    }
    without_id = [
        None,
        "",
        "/",
        "x/17a/",
        "x/-1/",
        "x/1.0",
        "x/ 1",
        "x/1\n",
        "x/１/",
        "x/" + "1" * 19,
        "x/17/?page=2",
    ]
    assert_maps(spark, urls.url_id, with_id | dict.fromkeys(without_id))


def test_key_folder(spark):
    valid = {
        "people/1.json": "people",
        "people_old/a/b": "people_old",
        "a" * 50 + "/": "a" * 50,
    }
    invalid = ["people", "People/1", "/1", "_x/1", "a" * 51 + "/1", "../x", ""]
    assert_maps(spark, urls.key_folder, valid | dict.fromkeys(invalid, "other"))


def test_to_measure_accepts_only_plain_decimals(spark):
    valid = {
        value: Decimal(value)
        for value in ["172", " 96 ", "+7.125", "-0.5", "9999999.9999999999"]
    }
    invalid = [
        None,
        "unknown",
        "",
        "NaN",
        "1e3",
        "1,000",
        ".5",
        "5.",
        "12345678",
        "0.12345678901",
        "1\n",
        "\t1",
        "１",
    ]
    assert_maps(spark, numbers.to_measure, valid | dict.fromkeys(invalid))


def test_list_items(spark):
    cases = {
        None: None,
        "": [],
        "Red, blue,red ,, Unknown": ["red", "blue"],
        "blue-gray": ["blue-gray"],
    }
    assert_maps(spark, text.list_items, cases)


@pytest.mark.parametrize(
    "total, count, expected",
    [
        ("155.25", 2, Decimal("77.63")),
        ("-155.25", 2, Decimal("-77.63")),
        ("4999999999.9999999999", 10**12, Decimal("0.00")),
        ("9999999000000000000000", 10**15, Decimal("9999999.00")),
        ("1", 0, None),
    ],
)
def test_exact_divide_rounds_once_half_away_from_zero(spark, total, count, expected):
    assert (
        spark.range(1)
        .select(numbers.exact_divide(F.lit(Decimal(total)), F.lit(count)))
        .first()[0]
        == expected
    )


def test_timestamps_ignore_session_time_zone(spark, large_cluster):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 45, 0, 1)
    tz_aware_timestamp = datetime(2026, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    hour = times.truncate_to_hour(times.timestamp_literal(dst_gap_timestamp))
    row = (
        spark.range(1).select(hour, times.timestamp_literal(tz_aware_timestamp)).first()
    )
    assert tuple(row) == (datetime(2026, 3, 8, 2), datetime(2025, 12, 31, 22))


def test_parses_only_single_well_formed_json_object(spark):
    valid = {
        '{"a": "x"}': "x",
        ' {"a": 1, "a": 2.5}\n': "2.5",
        '{"A": "x", "b": {"a": 1}}': None,
        '{"a": [true]}': "[true]",
    }
    non_objects = [None, "null", '"x"', '[{"a": 1}]']
    malformed = [
        "",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"b": "\t"}',
    ]
    trailing_content = ['{"a": 1}}', '{"a": 1} x', '{"a": 1},{"a": 2}', '{"a": 1}]}']
    injections = [
        '{"a": 1}],"closed":true} <html>',
        '{"a": 1}],"values":[{"a": 2}',
        '{"a": 1}],"b":[1',
        "{},null]} x",
    ]
    bad_numbers = [
        "{1.5: 2.5}",
        '{"a": 01.5}',
        '{"a": +1.5}',
        '{"a": 1.5.5}',
        '{"a": .5}',
        '{"a": --1.5}',
    ]
    invalid = non_objects + malformed + trailing_content + injections + bad_numbers
    parsed_df = json_text.with_parsed_json(
        texts(spark, [*valid, *invalid]), "object", "text", "a string"
    )
    assert (
        dict(parsed_df.where("object IS NOT NULL").select("text", "object.a").collect())
        == valid
    )


def test_json_is_parsed_once_despite_multiple_references(spark):
    parsed_df = json_text.with_parsed_json(
        texts(spark, ["{}"]), "object", "text", "a string, b string"
    )
    result_df = parsed_df.where("object.a > object.b OR object IS NULL").select(
        "object.*"
    )
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


@pytest.mark.parametrize("repeats", ["", '"a": 1, "o": {"x": 1, "x": 2}, '])
def test_infer_key_types(spark, repeats):
    payload = (
        "{"
        + repeats
        + r'"s": "3", "q\":": "\\", "n": null, "i": -1e3, "b": false, "o": {"x": 1}, "a": ["{"]}'
    )
    key_types_col = F.transform_values(
        json_text.infer_key_types("text"), lambda _, value: json_text.type_name(value)
    )
    expected = {
        "s": "string",
        'q":': "string",
        "n": "null",
        "i": "number",
        "b": "boolean",
        "o": "object",
        "a": "array",
    }
    assert_maps(
        spark,
        lambda _: key_types_col,
        {payload: expected, "{}": {}, f"[{payload}]": None, '"{}"': None, "null": None},
    )


def test_flatten_preserves_json_and_leaves_non_ascii_unescaped(spark):
    mixed_record = {
        "motto": "sé 🌙",
        "raw": "\\uD83C\\uDF19",
        "mass": 77.0,
        "none": None,
    }
    results = [mixed_record, '{"name": "x"}', "", 3, None, [[]]]
    records_df = flatten(
        make_df(
            spark,
            API_PAGES,
            [make_page(1, 1, "a", results), make_page(2, 1, "b", [results[1]])],
        )
    )
    rows = records_df.orderBy("fetch_id", "position").collect()
    assert [row.record for row in rows] == [
        json.dumps(element, ensure_ascii=False, separators=(",", ":"))
        for element in [*results, results[1]]
    ]
    assert {row.name for row in rows} == {None}
