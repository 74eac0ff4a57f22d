"""Change history and point-in-time queries for people and planets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.text import known_or_null
from lorehouse.functions.times import timestamp_literal
from lorehouse.functions.urls import url_id
from lorehouse.operators.joins import as_of_join
from lorehouse.operators.keyed import latest_per_key
from lorehouse.operators.sequences import (
    lead_struct,
    lag_struct,
    row_number,
    order_within_keys,
)
from lorehouse.plans.history.staging import STAGING_ORDER
from lorehouse.plans.ingest.records import with_json_fields
from lorehouse.schema import (
    PERSON_ATTRIBUTES,
    PERSON_TEXT_FIELDS,
    TIMESTAMP_TYPE,
    TableSpec,
    fields,
    names,
)
from lorehouse.session import run_concurrently
from lorehouse.sources.scratch import materialize

PEOPLE_HISTORY = TableSpec(
    "people_history",
    fields(
        api_id="bigint",
        version="bigint",
        valid_from=TIMESTAMP_TYPE,
        valid_to=TIMESTAMP_TYPE,
    )
    + PERSON_ATTRIBUTES,
)


def parse_observations(
    staged_df: DataFrame, entity_type: str, json_keys: Sequence[str]
) -> DataFrame:
    """Return ``api_id``, ``loaded_at``, ``id`` and ``json_keys`` for an entity's timestamped payloads with a name."""
    timestamped_df = staged_df.where(
        (F.col("entity_type") == entity_type) & F.isnotnull("loaded_at")
    )
    parsed_df = with_json_fields(
        timestamped_df, "raw_json", list(dict.fromkeys(["name", *json_keys]))
    )
    return parsed_df.where("name IS NOT NULL").select(
        "api_id", *STAGING_ORDER, *json_keys
    )


def parse_person_observations(staged_df: DataFrame) -> DataFrame:
    """Extract the nine person attributes from staged people using :func:`parse_observations`."""
    observations_df = parse_observations(
        staged_df, "people", [*names(PERSON_TEXT_FIELDS), "homeworld"]
    )
    return observations_df.withColumn("homeworld_id", url_id("homeworld")).drop(
        "homeworld"
    )


def build_people_history(staged_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each person's attributes. The current version has a null ``valid_to``."""
    attributes = names(PERSON_ATTRIBUTES)
    states_df = materialize(
        latest_per_key(
            parse_person_observations(staged_df), ["api_id", "loaded_at"], ["id"]
        )
    )
    versions = (
        order_within_keys(states_df, ["api_id"], ["loaded_at"])
        .scan(before=lag_struct(*attributes))
        .where(~F.equal_null("before", F.struct(*attributes)))
        .scan(version=row_number(), after=lead_struct("loaded_at"))
    )
    validity_exprs = ["loaded_at AS valid_from", "after.loaded_at AS valid_to"]
    return versions.rows.selectExpr("api_id", "version", *validity_exprs, *attributes)


def get_people_as_of(staged_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return each person's latest payload at or before ``as_of``, without filling nulls from earlier payloads."""
    observations_df = parse_person_observations(
        staged_df.where(F.col("loaded_at") <= timestamp_literal(as_of))
    )
    latest_df = latest_per_key(observations_df, ["api_id"], STAGING_ORDER)
    return latest_df.selectExpr(
        "api_id", "id AS staging_id", "loaded_at", *names(PERSON_ATTRIBUTES)
    )


def count_attribute_changes(staged_df: DataFrame) -> DataFrame:
    """Count how often each attribute was filled, lost, revised or unchanged between a person's consecutive payloads."""
    attributes = names(PERSON_TEXT_FIELDS)
    observations_df = parse_observations(staged_df, "people", attributes).withColumns(
        {name: known_or_null(name) for name in attributes}
    )
    transitions_df = (
        order_within_keys(materialize(observations_df), ["api_id"], STAGING_ORDER)
        .scan(old=lag_struct(*attributes))
        .rows
    )
    conditions = {
        "filled": "old.{0} IS NULL AND {0} IS NOT NULL",
        "lost": "old.{0} IS NOT NULL AND {0} IS NULL",
        "revised": "old.{0} != {0}",
    }
    count_exprs = [
        F.expr(f"count_if({condition.format(name)}) AS {name}_{change}")
        for name in attributes
        for change, condition in conditions.items()
    ]
    per_person_df = (
        transitions_df.where("old IS NOT NULL")
        .groupBy("api_id")
        .agg(F.count("*").alias("steps"), *count_exprs)
    )

    def build_totals_expr(name: str) -> str:
        change_count = " + ".join(f"{name}_{change}" for change in conditions)
        sum_exprs = ", ".join(
            f"sum({name}_{change}) AS {change}" for change in conditions
        )
        return (
            f"struct('{name}' AS attribute, {sum_exprs}, sum(steps - ({change_count})) AS unchanged,"
            f" count_if({change_count} > 0) AS people_changed)"
        )

    totals_df = per_person_df.agg(
        F.array(*[F.expr(build_totals_expr(name)) for name in attributes]).alias(
            "totals"
        )
    )
    return totals_df.select(F.inline("totals")).fillna(0)


def join_homeworld_as_of(feed_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Deduplicate the feed and join each row to the latest homeworld version staged at or before ``extracted_at``."""
    deduped_df, planets_df = run_concurrently(
        feed_df.sparkSession,
        lambda: materialize(
            feed_df.select(
                "row_id", "api_id", "homeworld_id", "extracted_at"
            ).distinct()
        ),
        lambda: materialize(
            parse_observations(staged_df, "planets", ["name", "climate", "population"])
        ),
    )
    versions_df = planets_df.withColumnRenamed("api_id", "homeworld_id")
    joined_df = as_of_join(
        deduped_df,
        versions_df,
        ["homeworld_id"],
        ("extracted_at", "row_id"),
        STAGING_ORDER,
    )
    return joined_df.selectExpr(
        *deduped_df.columns,
        "match.id AS staging_id",
        "match.name AS planet_name",
        "match.climate",
        "match.population",
    )
