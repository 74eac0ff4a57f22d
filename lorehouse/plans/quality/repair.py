"""Repair invalid lake objects so that a strict ingest can run."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.times import timestamp_literal
from lorehouse.operators.joins import prefilter_by_keys
from lorehouse.operators.keyed import latest_per_key
from lorehouse.plans.ingest.quarantine import quarantine_spec
from lorehouse.plans.ingest.records import normalize_people
from lorehouse.plans.quality.raw import person_key_id, rejected_people
from lorehouse.schema import LAKE_OBJECTS
from lorehouse.sources.lake import Lake
from lorehouse.sources.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)

# Separate from the ingest quarantine, which each run overwrites, because this is the only copy of these objects.
REMOVED_OBJECTS = quarantine_spec(
    "removed_objects", LAKE_OBJECTS.fields, "object_key", "written_at"
)


def repair_people(
    lake: Lake, staged_records: DataFrame, run_time: datetime
) -> DataFrame:
    """Replace each unloadable person object with its latest valid staged payload, or remove it if there is none.

    Invalid objects are first backed up to ``REMOVED_OBJECTS``. Returns one row for each: ``object_key``, ``reason``,
    ``action`` (``restored`` or ``set_aside``) and the payload's ``staging_id``. A fully valid lake is left unchanged.
    """
    invalid_objects, metrics = materialize_measured(
        rejected_people(lake.entity("people")), count=F.count("*")
    )
    repair_keys = invalid_objects.select(
        "object_key", person_key_id("object_key").alias("api_id")
    ).dropna()
    payloads = prefilter_by_keys(
        staged_records.where("entity_type = 'people'"), repair_keys, ["api_id"]
    )
    normalized = normalize_people(
        payloads.withColumnRenamed("api_id", "filed_under"), "raw_json"
    )
    valid_payloads = normalized.where("reason IS NULL AND api_id = filed_under").select(
        "api_id", "loaded_at", "id", "raw_json"
    )
    restored = latest_per_key(valid_payloads, ["api_id"], ["loaded_at", "id"]).join(
        repair_keys, "api_id"
    )
    restored = materialize(
        restored.selectExpr("object_key", "id AS staging_id", "raw_json AS body")
    )
    if metrics["count"]:
        lake.table(REMOVED_OBJECTS).upsert(invalid_objects)
        lake.exchange(
            invalid_objects,
            restored.withColumn("written_at", timestamp_literal(run_time)),
        )
        log.info(
            "mended the lake: %d objects were restored or set aside", metrics["count"]
        )
    report = invalid_objects.join(restored.drop("body"), "object_key", "left")
    action_sql = "nvl2(staging_id, 'restored', 'set_aside') AS action"
    return report.selectExpr("object_key", "reason", action_sql, "staging_id")
