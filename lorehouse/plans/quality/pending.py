"""Pre-load checks on feed rows. Nothing here writes to the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.columns import differing_fields
from lorehouse.operators.constraints import violates_constraints, list_violations
from lorehouse.operators.joins import lookup_join
from lorehouse.operators.sequences import lead_struct, max_before, order_within_keys
from lorehouse.plans.loading.feed import HANDOVER_ORDER, last_handed_over, loadable_rows
from lorehouse.schema import PERSON_ATTRIBUTES, PERSON_TEXT_FIELDS, names
from lorehouse.sources.scratch import materialize


def find_feed_violations(feed: DataFrame) -> DataFrame:
    """Return one row per feed row, column and violated constraint. ``api_id`` must be unique within its batch."""
    id_columns = ["row_id", "batch_id", "api_id"]
    field_violations = (
        feed.where(violates_constraints(PERSON_TEXT_FIELDS))
        .select(*id_columns, F.inline(list_violations(PERSON_TEXT_FIELDS)))
        .distinct()
    )

    distinct_rows = materialize(feed.select(*id_columns).distinct())
    duplicate_keys = (
        distinct_rows.groupBy("batch_id", "api_id")
        .agg(F.count("*").alias("observed"))
        .where("observed > 1")
    )
    uniqueness_violations = lookup_join(
        distinct_rows, materialize(duplicate_keys), ["batch_id", "api_id"], "inner"
    ).selectExpr(*id_columns, "'api_id' AS column_name", "'unique' AS rule", "observed")
    return field_violations.unionByName(uniqueness_violations).select(
        "row_id", "column_name", "rule", "batch_id", "api_id", "observed"
    )


def preview_upsert(feed: DataFrame, people: DataFrame) -> DataFrame:
    """Classify each incoming person as insert, update or unchanged, listing changed columns and counting nulled ones."""
    attributes = names(PERSON_ATTRIBUTES)
    incoming = last_handed_over(loadable_rows(feed)).select(
        "api_id", "row_id", F.struct(*attributes).alias("new")
    )
    joined = incoming.join(
        people.select("api_id", F.struct(*attributes).alias("old")), "api_id", "left"
    )
    changed_columns = F.when(F.isnull("old"), "").otherwise(
        differing_fields("old", "new", attributes)
    )
    nulled_count_sql = " + ".join(
        f"int(old.{name} IS NOT NULL AND new.{name} IS NULL)" for name in attributes
    )
    return joined.withColumn("changed_columns", changed_columns).selectExpr(
        "api_id",
        "row_id",
        "CASE WHEN old IS NULL THEN 'insert' WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END AS action",
        "changed_columns",
        f"{nulled_count_sql} AS erased",
    )


def find_stale_rows(feed: DataFrame) -> DataFrame:
    """Find rows that arrived after a newer row for the same person. ``is_last`` means the stale data would persist."""
    distinct_rows = materialize(
        feed.select("api_id", *HANDOVER_ORDER, "extracted_at").distinct()
    )
    ordered = order_within_keys(distinct_rows, ["api_id"], HANDOVER_ORDER)
    with_freshness = ordered.scan(
        freshest_at=max_before("extracted_at"), after=lead_struct("row_id")
    )
    stale = with_freshness.where("freshest_at > extracted_at")
    return stale.rows.selectExpr(
        "row_id", "api_id", "extracted_at", "freshest_at", "after IS NULL AS is_last"
    )
