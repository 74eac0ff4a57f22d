"""Exactly-once loading of a batch backlog, tracked in a ledger table.

Thousands of batches are applied in one pass, with the same result as loading them sequentially. The last processed
batch id is committed with the people table as a checkpoint. The ledger is written first, but reads exclude batches past
the checkpoint, so changes to both tables become visible atomically.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.errors import DataQualityError
from lorehouse.operators.constraints import violates_constraints
from lorehouse.operators.joins import lookup_join
from lorehouse.operators.sequences import order_within_keys, sum_before
from lorehouse.operators.upsert import upsert
from lorehouse.plans.loading.feed import last_handed_over, part_batches, set_aside
from lorehouse.schema import PEOPLE, PERSON_TEXT_FIELDS, TableSpec, fields
from lorehouse.session import run_concurrently
from lorehouse.sources.scratch import materialize, materialize_measured, scratch_scope
from lorehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LEDGER = TableSpec(
    "load_ledger",
    fields(
        batch_id="bigint",
        status="string",
        row_count="bigint",
        bad_rows="bigint",
        inserted="bigint",
        updated="bigint",
        people_after="bigint",
    ),
    key=("batch_id",),
)
_LAST_BATCH_KEY = "backlog/last_batch"


@scratch_scope()
def load_backlog(
    feed: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    through_batch: int | None = None,
    strict: bool = False,
) -> int:
    """Load the batches after the checkpoint, up to ``through_batch`` if given, and return the number processed.

    A late batch that arrives behind the checkpoint would overwrite newer data. It is quarantined and recorded in the
    ledger as ``late`` or, with ``strict``, fails the job.
    """
    people = warehouse.table(PEOPLE)
    if (last_batch_id := people.mark(_LAST_BATCH_KEY)) is not None:
        _quarantine_late_batches(
            feed.where(F.col("batch_id") <= last_batch_id),
            warehouse,
            last_batch_id,
            strict,
        )
        feed = feed.where(F.col("batch_id") > last_batch_id)
    if through_batch is not None:
        feed = feed.where(F.col("batch_id") <= through_batch)

    batch_stats, metrics = materialize_measured(
        _compute_batch_stats(feed), count=F.count("*"), last=F.max("batch_id")
    )
    if not metrics["count"]:
        return 0
    accepted, rejected = part_batches(feed, batch_stats.where("bad_rows > 0"))
    run_concurrently(
        warehouse.spark,
        lambda: set_aside(rejected, warehouse),
        lambda: warehouse.table(LEDGER).upsert(
            _build_ledger_entries(batch_stats, accepted, people.read())
        ),
    )
    upsert(
        people, last_handed_over(accepted), run_time, {_LAST_BATCH_KEY: metrics["last"]}
    )
    return metrics["count"]


def read_ledger(warehouse: Warehouse) -> DataFrame:
    """Return one ledger row per batch, up to the committed checkpoint."""
    last_batch_id = warehouse.table(PEOPLE).mark(_LAST_BATCH_KEY)
    return warehouse.read(LEDGER).where(F.col("batch_id") <= F.lit(last_batch_id))


def _quarantine_late_batches(
    earlier_rows: DataFrame, warehouse: Warehouse, last_batch_id: int, strict: bool
) -> None:
    unprocessed_batches = (
        earlier_rows.select("batch_id")
        .distinct()
        .join(read_ledger(warehouse), "batch_id", "left_anti")
    )
    late_batches, metrics = materialize_measured(
        unprocessed_batches, count=F.count("*"), first=F.min("batch_id")
    )
    if not metrics["count"]:
        return
    message = f"{metrics['count']} batches, from {metrics['first']} on, arrived after batch {last_batch_id} had been loaded"
    if strict:
        raise DataQualityError(message)
    log.warning("%s; they are set aside", message)
    late_rows = materialize(
        lookup_join(earlier_rows, late_batches, ["batch_id"], "left_semi")
    )
    set_aside(
        late_rows,
        warehouse,
        F.expr(
            f"struct('batch_id' AS column_name, 'late' AS rule, {last_batch_id}L AS observed)"
        ),
    )
    ledger_columns = {
        "status": F.lit("late"),
        "inserted": F.lit(0),
        "updated": F.lit(0),
        "people_after": F.lit(None),
    }
    warehouse.table(LEDGER).upsert(
        _compute_batch_stats(late_rows).withColumns(ledger_columns)
    )


def _compute_batch_stats(feed: DataFrame) -> DataFrame:
    rows = feed.select(
        "batch_id",
        "row_id",
        "api_id",
        violates_constraints(PERSON_TEXT_FIELDS).alias("is_bad"),
    ).distinct()
    return rows.groupBy("batch_id").agg(
        F.count("*").alias("row_count"),
        F.count_if("is_bad").alias("bad_rows"),
        F.count_distinct("api_id").alias("people"),
    )


def _build_ledger_entries(
    batch_stats: DataFrame, accepted: DataFrame, existing_people: DataFrame
) -> DataFrame:
    """Build one ledger row per batch. A new person counts as an insert in the first accepted batch containing them."""
    first_batches = accepted.groupBy("api_id").agg(F.min("batch_id").alias("batch_id"))
    insert_counts = (
        first_batches.join(existing_people, "api_id", "left_anti")
        .groupBy("batch_id")
        .agg(F.count("*").alias("inserted"))
    )
    batch_counts = materialize(
        batch_stats.join(insert_counts, "batch_id", "left").fillna(0, "inserted")
    )
    running_totals = (
        order_within_keys(batch_counts, [], ["batch_id"])
        .scan(inserted_before=sum_before("inserted"))
        .rows
    )
    return running_totals.withColumns(
        {
            "status": F.expr("if(bad_rows > 0, 'refused', 'committed')"),
            "updated": F.expr("if(bad_rows > 0, 0, people - inserted)"),
            "people_after": F.expr("inserted_before + inserted")
            + existing_people.count(),
        }
    )
