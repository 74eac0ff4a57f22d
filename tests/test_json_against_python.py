"""Fuzz the JSON expressions against Python's parser. The malformed documents are synthetic test data."""

import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lorehouse.functions import json_text
from lorehouse.plans.ingest import queries as ingest
from lorehouse.plans.ingest.pages import flatten
from lorehouse.plans.loading.queries import load_planets
from lorehouse.schema import API_PAGES
from lorehouse.streaming.queries import stream_land_pages
from tests.catalogue import (
    make_crawl_run,
    make_df,
    lake_object,
    make_page,
    write_tables,
)
from tests.comparing import collect_sorted_rows

JSON_FRAGMENTS = [
    '"',
    "\\",
    ":",
    ",",
    "{",
    "}",
    "[",
    "]",
    " ",
    "\n",
    "\x00",
    "\u2028",
    "a",
    "é",
    "🌙",
    "\\uD83C\\uDF19",
    "null",
]
NUMBERS = [
    *"-7 0 -0 2.5 172.50 0.0005 9999999.9999999999 1e400 -1.0E-2".split(),
    "0." + "123" * 9,
    str(10**30),
]
TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


class JsonGenerator(random.Random):
    """Generate random JSON with special characters, irregular whitespace and duplicate keys."""

    def string(self):
        return json.dumps(
            "".join(self.choices(JSON_FRAGMENTS, k=self.randrange(4))),
            ensure_ascii=self.random() < 0.5,
        )

    def object(self, depth=2):
        keys = [self.choice(['"a"', self.string()]) for _ in range(self.randrange(4))]
        return (
            "{"
            + ",".join(
                key + self.choice([":", " \n: "]) + self.value(depth - 1)
                for key in keys
            )
            + "}"
        )

    def array(self, depth=2):
        return (
            "["
            + ", ".join(self.value(depth - 1) for _ in range(self.randrange(4)))
            + "]"
        )

    def value(self, depth=2):
        if depth > 0 and self.random() < 0.6:
            return self.choice([self.object, self.object, self.array])(depth)
        return self.choice(
            [
                self.string(),
                self.string(),
                "null",
                "true",
                "false",
                self.choice(NUMBERS),
            ]
        )

    def damaged(self):
        text = self.object()
        offset = self.randrange(len(text) + 1)
        return (
            text[:offset]
            + self.choice(["", "1.5", *JSON_FRAGMENTS])
            + text[offset + self.randrange(2) :]
        )


@pytest.fixture
def documents():
    return JsonGenerator(0)


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_object_detection_matches_python(spark, documents):
    payloads = [
        generate()
        for generate in (documents.value, documents.damaged)
        for _ in range(3_000)
    ]
    parsed_df = json_text.with_parsed_json(
        spark.createDataFrame(payloads, "string"), "object", "value", "a string"
    )
    rows = parsed_df.selectExpr("value", "object IS NOT NULL").collect()
    assert [
        text
        for text, is_object in rows
        if is_object != (parse_json_object(text) is not None)
    ] == []


def test_inferred_key_types_match_python(spark, documents):
    key_types_col = F.transform_values(
        json_text.infer_key_types("value"), lambda _, value: json_text.type_name(value)
    )
    payloads_df = spark.createDataFrame(
        [documents.value() for _ in range(3_000)], "string"
    )
    for text, types in payloads_df.select("value", key_types_col).collect():
        parsed = parse_json_object(text)
        assert types == (
            parsed
            and {
                key: TYPE_NAMES.get(type(value), "null")
                for key, value in parsed.items()
            }
        ), text


def test_flatten_preserves_element_values(spark, documents):
    arrays = [documents.array(3) for _ in range(2_000)]
    pages = [
        make_page(fetch_id, 1, "a", []) | {"body": f'{{"results": {text}}}'}
        for fetch_id, text in enumerate(arrays)
    ]
    records = {
        (row.fetch_id, row.position): row.record
        for row in flatten(make_df(spark, API_PAGES, pages)).collect()
    }
    decode_lossless = json.JSONDecoder(
        object_pairs_hook=tuple, parse_float=Decimal, parse_int=Decimal
    ).decode
    assert {key: repr(decode_lossless(record)) for key, record in records.items()} == {
        (fetch_id, position): repr(element)
        for fetch_id, text in enumerate(arrays)
        for position, element in enumerate(decode_lossless(text), start=1)
    }
    escapes = {
        escape
        for record in records.values()
        for escape in re.findall(r"\\u....|\\.", record)
    }
    assert escapes == {r"\"", r"\\", r"\n", r"\u0000"}


def test_numeric_literals_are_preserved_end_to_end(spark, tmp_path):
    records = [
        f'{{"url":"{api_id}","name":"{n}, 1.50]","height":{n},"diameter":{n}}}'
        for api_id, n in enumerate(NUMBERS)
    ]
    data_dir = write_tables(
        tmp_path,
        extract_runs=[make_crawl_run(1)],
        api_pages=[
            make_page(1, 1, "page-1", [])
            | {"body": f'{{"results": [{", ".join(records)}]}}'}
        ],
        lake_objects=[
            lake_object(f"{entity}/{body}", body)
            for entity in ("people", "planets")
            for body in records
        ],
    )
    assert collect_sorted_rows(
        ingest.transform_people(spark, data_dir), "api_id", "height"
    ) == list(enumerate(NUMBERS))
    within_limit = [
        (api_id, number) for api_id, number in enumerate(NUMBERS) if len(number) <= 20
    ]
    assert (
        collect_sorted_rows(load_planets(spark, data_dir), "api_id", "diameter")
        == within_limit
    )
    for landed_df in (
        ingest.extract_people(spark, data_dir).where("run_id = 1"),
        stream_land_pages(spark, data_dir),
    ):
        assert collect_sorted_rows(landed_df, "body") == [
            (body,) for body in sorted(records)
        ]
