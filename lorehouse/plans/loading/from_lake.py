"""Full and incremental loads from the lake into the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.times import timestamp_literal
from lorehouse.operators.keyed import latest_per_key
from lorehouse.operators.upsert import Changes, upsert
from lorehouse.plans.ingest.quarantine import rejected_objects
from lorehouse.plans.ingest.transform import screen_people, transform_planets
from lorehouse.schema import PEOPLE, PLANETS
from lorehouse.sources.lake import Lake
from lorehouse.sources.table import CommitMetadata, Table
from lorehouse.sources.warehouse import Warehouse

_WATERMARK_KEY = "lake/loaded_until"
_LOADED_FOLDERS_KEY = "lake/loaded_folders"


def deduplicate_by_listing_order(records: DataFrame) -> DataFrame:
    """Deduplicate flattened objects by ``api_id``, keeping the last one in lake listing (``object_key``) order."""
    return latest_per_key(records, ["api_id"], ["object_key"])


def load_planets(
    objects: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    run_time: datetime,
    strict: bool = False,
) -> Changes:
    """Upsert planet objects into ``planets``. Invalid objects are quarantined in the lake."""
    return upsert(
        warehouse.table(PLANETS),
        deduplicate_by_listing_order(transform_planets(objects, lake, strict).accepted),
        run_time,
    )


def load_new_people(
    lake: Lake, warehouse: Warehouse, run_time: datetime, strict: bool = False
) -> Changes:
    """Run :func:`load_recent_objects` on the lake, skipping files already read by the previous run."""
    version = lake.objects.version()
    unprocessed_objects = lake.layers(
        "people",
        version.without(warehouse.table(PEOPLE).mark(_LOADED_FOLDERS_KEY) or []),
    )
    return load_recent_objects(
        unprocessed_objects,
        lake,
        warehouse,
        run_time,
        strict,
        {_LOADED_FOLDERS_KEY: version.folders},
    )


def load_recent_objects(
    objects: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    run_time: datetime,
    strict: bool = False,
    commit_metadata: CommitMetadata | None = None,
) -> Changes:
    """Upsert the latest object per person among those written after the watermark.

    On the first run, the watermark is the table's latest ``updated_at``. The new watermark is committed atomically with
    the rows, so a failed run never skips data. Invalid objects are quarantined in the lake.
    """
    people = warehouse.table(PEOPLE)
    watermark = _get_watermark(people)
    validation = screen_people(
        objects.where(F.col("written_at") > timestamp_literal(watermark))
        if watermark
        else objects
    )
    if strict:
        validation.require_all("objects under people/")
    if validation.rejected_count:
        lake.table(rejected_objects("people")).upsert(validation.rejected)

    write_times = validation.accepted.select("written_at").union(
        validation.rejected.select("written_at")
    )
    new_watermark = write_times.agg(F.max("written_at")).first()[0] or watermark
    latest = latest_per_key(
        validation.accepted, ["api_id"], ["written_at", "object_key"]
    )
    return upsert(
        people,
        latest,
        run_time,
        {
            **(commit_metadata or {}),
            _WATERMARK_KEY: new_watermark and new_watermark.isoformat(),
        },
    )


def _get_watermark(people: Table) -> datetime | None:
    if stored_watermark := people.mark(_WATERMARK_KEY):
        return datetime.fromisoformat(stored_watermark)
    return people.read().agg(F.max("updated_at")).first()[0]
