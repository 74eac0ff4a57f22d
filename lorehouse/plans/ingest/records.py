"""Flatten JSON records to warehouse columns and tag invalid records with a rejection reason."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.columns import first_matching_condition, with_computed_column
from lorehouse.functions.json_text import string_schema, with_parsed_json
from lorehouse.functions.urls import is_broken_link, url_id
from lorehouse.operators.constraints import is_too_long
from lorehouse.schema import PERSON_TEXT_FIELDS, PLANET_TEXT_FIELDS, Field, names

URL_REJECTION_REASONS = ("no_url", "bad_url")


def with_json_fields(df: DataFrame, json_col: str, keys: Sequence[str]) -> DataFrame:
    """Add ``is_object`` and the top-level ``keys``, matched exactly, as string columns. Missing keys are null."""
    parsed = with_parsed_json(df, "_values", json_col, string_schema(keys))
    return parsed.select(
        *df.columns, F.expr("_values IS NOT NULL AS is_object"), "_values.*"
    )


def with_person_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` and add ``is_object``, the ``url`` and ``homeworld`` links, and the nine person attributes."""
    parsed = with_json_fields(
        df, json_col, ["url", "homeworld", *names(PERSON_TEXT_FIELDS)]
    )
    return parsed.withColumn("homeworld_id", url_id("homeworld"))


def person_rejection_reason(tolerated: Collection[str] = ()) -> Column:
    """Return the first rejection reason not in ``tolerated`` for a :func:`with_person_fields` row, or null."""
    return _rejection_reason(PERSON_TEXT_FIELDS, tolerated)


def normalize_people(
    documents: DataFrame, json_col: str = "body", tolerated: Collection[str] = ()
) -> DataFrame:
    """Add a person's ten warehouse columns, with ``api_id`` from the record's URL, and the rejection ``reason``."""
    people = with_person_fields(documents, json_col).withColumn("api_id", url_id("url"))
    return with_computed_column(people, "reason", person_rejection_reason(tolerated))


def normalize_planets(documents: DataFrame, json_col: str = "body") -> DataFrame:
    """Add a planet's warehouse columns, with ``api_id`` from the record's URL, and the rejection ``reason``."""
    parsed = with_json_fields(documents, json_col, ["url", *names(PLANET_TEXT_FIELDS)])
    return parsed.withColumns(
        {
            "api_id": url_id("url"),
            "reason": _rejection_reason(PLANET_TEXT_FIELDS, ["bad_homeworld"]),
        }
    )


def _rejection_reason(
    text_fields: Sequence[Field], tolerated: Collection[str]
) -> Column:
    checks = {
        "not_object": F.expr("NOT is_object"),
        "no_url": F.isnull("url"),
        "bad_url": url_id("url").isNull(),
        "bad_homeworld": is_broken_link("homeworld"),
        "no_name": F.isnull("name"),
        "too_long": is_too_long(text_fields),
    }
    return first_matching_condition(
        {reason: check for reason, check in checks.items() if reason not in tolerated}
    )
