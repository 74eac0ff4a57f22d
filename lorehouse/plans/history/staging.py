"""Load, deduplicate and replay the staging table, where a row is appended each time a record is staged."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.columns import first_matching_condition
from lorehouse.functions.times import timestamp_literal
from lorehouse.operators.keyed import latest_per_key
from lorehouse.operators.sequences import (
    lead_struct,
    lag_struct,
    row_number,
    order_within_keys,
)
from lorehouse.operators.upsert import assign_ids, highest_id, ids_from_places
from lorehouse.plans.ingest.quarantine import quarantine_spec, screen
from lorehouse.plans.ingest.records import (
    URL_REJECTION_REASONS,
    person_rejection_reason,
    with_person_fields,
    with_json_fields,
)
from lorehouse.schema import (
    LAKE_OBJECTS,
    PEOPLE,
    PERSON_ATTRIBUTES,
    RAW_RECORDS,
    TIMESTAMP_TYPE,
    TableSpec,
    fields,
    names,
)
from lorehouse.session import run_concurrently
from lorehouse.sources.scratch import materialize, scratch_scope
from lorehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RECORD_KEY = ("entity_type", "api_id")
STAGING_ORDER = ("loaded_at", "id")

REJECTED_OBJECTS = quarantine_spec(
    "unstaged_objects", LAKE_OBJECTS.fields, "object_key"
)
INVALID_PAYLOADS = quarantine_spec("staged_people", RAW_RECORDS.fields, "id")
PRUNED_RECORDS = TableSpec(
    "raw_records_pruned",
    RAW_RECORDS.fields + fields(last_loaded_at=TIMESTAMP_TYPE, copies="bigint"),
    partition_by="entity_type",
)

_RECORD_KEY_PATTERN = r"\A([a-z]{1,50})/([0-9]{1,18})\.json\z"


def stage_objects(
    objects_df: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Append lake records of all entity types as raw JSON and return the new rows with their ``object_key``.

    Objects with an invalid key or a body that is not a JSON object are quarantined in ``REJECTED_OBJECTS``. The run
    time is committed with the rows, so a retry is idempotent: it appends and returns no rows. Payloads are never
    shuffled.
    """
    staging_table = warehouse.table(RAW_RECORDS)
    commit_marker = {f"staged/{run_time.isoformat()}": True}
    if staging_table.carries(commit_marker):
        return (
            staging_table.read()
            .selectExpr("string(NULL) AS object_key", "*")
            .where("false")
        )

    key = F.col("object_key")
    reason = first_matching_condition(
        {"bad_key": ~key.rlike(_RECORD_KEY_PATTERN), "not_object": ~F.col("is_object")}
    )
    checked_df = with_json_fields(objects_df, "body", ["url"]).select(
        *LAKE_OBJECTS.columns, reason.alias("reason")
    )
    validation = screen(checked_df.withColumn("place", F.monotonically_increasing_id()))
    new_rows_df = ids_from_places(
        validation.accepted, "place", after=highest_id(staging_table.read())
    ).select(
        "object_key",
        "id",
        F.substring_index(key, "/", 1).alias("entity_type"),
        F.regexp_extract(key, _RECORD_KEY_PATTERN, 2)
        .try_cast("bigint")
        .alias("api_id"),
        F.col("body").alias("raw_json"),
        timestamp_literal(run_time).alias("loaded_at"),
    )
    warehouse.table(REJECTED_OBJECTS).replace(validation.rejected)
    staging_table.append(new_rows_df, commit_marker)
    log.info(
        "staged %d objects and left out %d",
        validation.accepted_count,
        validation.rejected_count,
    )
    return new_rows_df


def count_versions(staged: DataFrame) -> DataFrame:
    """Count how many times each record was staged."""
    return staged.groupBy(*RECORD_KEY).agg(F.count("*").alias("versions"))


def get_latest_records(staged: DataFrame) -> DataFrame:
    """Return the latest row for each record, with its row count as ``versions``. Payloads are not validated."""
    return latest_per_key(staged, RECORD_KEY, STAGING_ORDER, versions=F.count("*"))


def drop_consecutive_duplicates(staged: DataFrame) -> DataFrame:
    """Drop rows whose payload text is identical to that of the previous row for the same record.

    Each remaining row includes the length of its run of identical payloads (``copies``) and the run's last load time.
    """
    hashed_df = staged.withColumn("digest", F.unhex(F.sha2("raw_json", 256)))
    windowed = order_within_keys(hashed_df, RECORD_KEY, STAGING_ORDER).scan(
        number=row_number(), before=lag_struct("digest"), after=lead_struct("digest")
    )
    is_run_start = ~F.equal_null("digest", "before.digest")
    is_run_end = ~F.equal_null("digest", "after.digest")
    # After filtering to run boundaries, the last row of a multi-row run directly follows its first row.
    boundaries_df = (
        windowed.where(is_run_start | is_run_end)
        .scan(closing=lead_struct("number", "loaded_at"))
        .rows
    )
    return boundaries_df.where(is_run_start).select(
        *staged.columns,
        F.when(is_run_end, F.col("loaded_at"))
        .otherwise(F.col("closing.loaded_at"))
        .alias("last_loaded_at"),
        F.when(is_run_end, 1)
        .otherwise(F.expr("closing.number - number + 1"))
        .alias("copies"),
    )


@scratch_scope()
def rebuild_people(staged: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite ``people`` using only the staging history and return the row count.

    Attributes come from each person's latest valid payload, and audit timestamps from their first and last valid
    payloads. Ids are assigned in order of first appearance.
    """
    parsed_df = with_person_fields(staged.where("entity_type = 'people'"), "raw_json")
    reason = person_rejection_reason(tolerated=URL_REJECTION_REASONS).alias("reason")
    checked_df = parsed_df.select(*staged.columns, *names(PERSON_ATTRIBUTES), reason)
    validation = screen(
        checked_df.withColumn("raw_json", F.expr("if(reason IS NULL, NULL, raw_json)"))
    )
    latest_df = latest_per_key(
        validation.accepted,
        ["api_id"],
        STAGING_ORDER,
        first_id=F.min("id"),
        created_at=F.min("loaded_at"),
    )
    people_df, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(latest_df.withColumnRenamed("loaded_at", "updated_at")),
        lambda: warehouse.table(INVALID_PAYLOADS).replace(validation.rejected),
    )
    return warehouse.table(PEOPLE).replace(assign_ids(people_df, ["first_id"]))
