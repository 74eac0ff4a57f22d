"""Incremental mart maintenance: apply each load's changes instead of running a full rebuild."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from lorehouse.functions.times import timestamp_literal
from lorehouse.operators.upsert import Changes, upsert
from lorehouse.plans.marts.summaries import MartSummary
from lorehouse.schema import PEOPLE, TableSpec
from lorehouse.sources.table import TableVersion
from lorehouse.sources.warehouse import Warehouse

_SOURCE_VERSION_KEY = "people_version"


class IncrementalMart:
    """A mart table backed by a persisted summary that tracks which version of the people table it reflects."""

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, summary: MartSummary
    ) -> None:
        self._people = warehouse.table(PEOPLE)
        self._mart = warehouse.table(spec)
        self._state = warehouse.table(summary.spec)
        self._summary = summary

    def rows(self) -> DataFrame:
        """Derive the mart rows from the current summary, including columns that the mart table omits."""
        return self._summary.mart(self._state.read())

    def catch_up(self, run_time: datetime) -> None:
        """Rebuild the summary if it is missing or stale (e.g. after a crash), then refresh the mart if needed."""
        version = self._people.version()
        if not self._state.carries({_SOURCE_VERSION_KEY: version.number}):
            self._state.replace(
                self._summary.build(self._people.read(version)),
                {_SOURCE_VERSION_KEY: version.number},
            )
        if not self._mart.carries({_SOURCE_VERSION_KEY: version.number}):
            self._mart.replace(
                self.rows().withColumn("updated_at", timestamp_literal(run_time)),
                {_SOURCE_VERSION_KEY: version.number},
            )

    def follow(self, changes: Changes, base_version: TableVersion) -> None:
        """Apply ``changes`` to the summary if it is at ``base_version``, the people table version before the load."""
        if self._state.carries({_SOURCE_VERSION_KEY: base_version.number}):
            after = changes.rows.drop("id")
            before = self._people.read(base_version).join(after, "api_id", "left_semi")
            updated_summary = self._summary.update(
                self._state.read(), before, after, self._people.read()
            )
            self._state.replace(
                updated_summary, {_SOURCE_VERSION_KEY: base_version.number + 1}
            )


def upsert_and_update_marts(
    incoming: DataFrame,
    warehouse: Warehouse,
    marts: Sequence[IncrementalMart],
    run_time: datetime,
) -> Changes:
    """Upsert one row per person and incrementally update ``marts`` from the affected rows' old and new values.

    Rerunning the call leaves the metrics unchanged, because the old values then equal the new ones.
    """
    people_table = warehouse.table(PEOPLE)
    base_version = people_table.version()
    changes = upsert(people_table, incoming, run_time)
    for mart in marts:
        mart.follow(changes, base_version)
        mart.catch_up(run_time)
    return changes
