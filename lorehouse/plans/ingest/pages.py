"""Parse saved API responses into pages and explode their records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.json_text import (
    array_elements_as_json,
    string_schema,
    unescape_supplementary,
    with_parsed_json,
)
from lorehouse.functions.urls import url_id


def with_parsed_page(responses: DataFrame) -> DataFrame:
    """Add the struct ``page``, null unless the status is 200 and the body is an object with a ``results`` array."""
    body = F.expr("if(status = 200, body, NULL)")
    parsed = with_parsed_json(
        responses, "page", body, "count variant, next string, results array<string>"
    )
    return parsed.withColumn("page", F.expr("if(page.results IS NOT NULL, page, NULL)"))


def explode_page_records(
    pages: DataFrame, *passthrough_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per page result, with ``passthrough_cols``, a 1-based ``position`` and its JSON as ``record``.

    With ``keep_empty``, a response without results produces one row with null ``position`` and ``record``.
    """
    elements = F.when(
        F.isnotnull("page"),
        array_elements_as_json(F.col("body"), "results", F.col("page.results")),
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = pages.select(
        *passthrough_cols, explode(elements).alias("index", "element")
    )
    record = unescape_supplementary(F.col("element"))
    return exploded.select(
        *passthrough_cols, F.expr("index + 1 AS position"), record.alias("record")
    )


def with_record_fields(records: DataFrame, *keys: str) -> DataFrame:
    """Add the top-level ``keys`` of each ``record`` as string columns, null if missing or the record is not an object."""
    return with_parsed_json(records, "_values", "record", string_schema(keys)).select(
        *records.columns, "_values.*"
    )


def flatten(responses: DataFrame) -> DataFrame:
    """Return the records of all saved pages, including unreachable ones. Responses are deduplicated by ``fetch_id``."""
    pages = with_parsed_page(
        responses.where("status = 200").dropDuplicates(["fetch_id"])
    )
    records = with_record_fields(
        explode_page_records(pages, "fetch_id", "run_id"), "url", "name"
    )
    return records.select(
        "fetch_id",
        "position",
        "run_id",
        url_id("url").alias("api_id"),
        "url",
        "name",
        "record",
    )
