"""Streaming state that tracks the latest row per key, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.operators.keyed import latest_per_key
from lorehouse.sources.scratch import materialize_measured
from lorehouse.sources.table import Table


@dataclass(frozen=True)
class StateChanges:
    """The batch rows that are now the latest for their key (``after``) and the state rows they replace (``before``)."""

    before: DataFrame
    after: DataFrame
    count: int


@dataclass(frozen=True)
class LatestRowState:
    """A keyed state table holding the row with the greatest ``order`` per key, projected to the table's columns.

    Set the table's ``sorted_by`` to its key so that each batch reads only the files that may contain its keys.
    """

    table: Table
    order: Sequence[str]

    def compare(self, batch_df: DataFrame) -> StateChanges:
        """Return the state changes for a micro-batch, dropping stale and duplicate rows."""
        keys = list(self.table.spec.key)
        state_df = self.table.read(wanted=batch_df)
        previous_df = state_df.select(
            *keys, F.struct(*state_df.drop(*keys).columns).alias("_old")
        )
        joined_df = latest_per_key(batch_df, keys, self.order).join(
            previous_df, keys, "left"
        )
        is_newer = F.isnull("_old") | (
            F.struct(*self.order) > F.struct(*[f"_old.{name}" for name in self.order])
        )
        newer_df, metrics = materialize_measured(
            joined_df.where(is_newer), count=F.count("*")
        )
        return StateChanges(
            newer_df.where("_old IS NOT NULL").select(*keys, "_old.*"),
            newer_df.drop("_old"),
            metrics["count"],
        )

    def remember(self, changes: StateChanges) -> None:
        """Upsert the changes into the state table. Call this last: replaying the batch afterwards yields no changes."""
        self.table.upsert(changes.after)
