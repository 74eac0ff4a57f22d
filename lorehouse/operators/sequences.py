"""Skew-tolerant window functions for keys of any size, including a global ordering of a whole table.

A standard window sorts all rows of a key in one task. Here, hot keys are range-partitioned into buckets. The window
runs within each bucket, and its result is merged with one summary row from each of the other buckets. The rows are
shuffled once; the summaries, at most ``2 * skew.MAX_BUCKETS`` rows, are broadcast::

    order_within_keys(df, ["api_id"], ["loaded_at", "id"]).scan(number=row_number(), before=lag_struct("name")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lorehouse.functions.columns import ColumnOrName, as_column
from lorehouse.operators.skew import HotKeys, find_hot_keys

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowFrames:
    """Window specs partitioned by ``keys``, with frames defined relative to ascending ``order``."""

    keys: Sequence[str]
    order: Sequence[str]

    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def before(self) -> WindowSpec:
        return self.ordered().rowsBetween(Window.unboundedPreceding, -1)

    def after(self) -> WindowSpec:
        """Return the frame of following rows, sorted descending because shrinking frames are quadratic in Spark."""
        descending_window = Window.partitionBy(*self.keys).orderBy(
            *[F.desc(name) for name in self.order]
        )
        return descending_window.rowsBetween(Window.unboundedPreceding, -1)

    def whole(self) -> WindowSpec:
        return self.ordered().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed per bucket and then merged.

    ``along`` applies the window function, first to ``value`` within a bucket and then to the summaries of a key's
    buckets. ``summarize`` aggregates a bucket, given the value and each row's sort key. ``merge`` combines the
    within-bucket result (``near``) with the cross-bucket result (``far``); either may be null.
    """

    value: Column
    along: Callable[[Column, WindowFrames], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Scans and filters can be chained without another shuffle."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: ColumnOrName) -> OrderedRows:
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **scans: WindowScan) -> OrderedRows:
        """Add one column per window scan, named after its keyword argument."""
        bucket_frames = WindowFrames(
            [*self.keys, _SLICE] if self.hot else self.keys, self.order
        )
        df = self.sliced.withColumns(
            {
                name: scan.along(scan.value, bucket_frames)
                for name, scan in scans.items()
            }
        )
        if self.hot:
            df = df.join(
                F.broadcast(self._other_slices(scans)),
                F.struct(*bucket_frames.keys) == F.col("_of"),
                "left",
            )
        merged_cols = {
            name: scan.merge(
                F.col(name), F.col(f"_others.{name}") if self.hot else F.lit(None)
            )
            for name, scan in scans.items()
        }
        return replace(self, sliced=df.withColumns(merged_cols).drop("_of", "_others"))

    def _other_slices(self, scans: dict[str, WindowScan]) -> DataFrame:
        sort_key = F.struct(*self.order)
        summaries = (
            self.sliced.where(self.hot.is_hot)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *[
                    scan.summarize(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        summary_frames = WindowFrames(self.keys, [_SLICE])
        cross_bucket_results = F.struct(
            *[
                scan.along(F.col(name), summary_frames).alias(name)
                for name, scan in scans.items()
            ]
        )
        return summaries.select(
            F.struct(*self.keys, _SLICE).alias("_of"),
            cross_bucket_results.alias("_others"),
        )


def order_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> OrderedRows:
    """Order ``df`` within each key, ascending with nulls first. ``order`` must have no ties within a key.

    The key and order columns are read several times, so materialize the input if it is expensive to compute.
    """
    hot_keys = find_hot_keys(df, keys, order, row_count)
    return OrderedRows(
        hot_keys.with_slice_number(df, _SLICE) if hot_keys else df,
        keys,
        order,
        hot_keys,
    )


def row_number() -> WindowScan:
    """Return the 1-based row number within the key."""
    return replace(
        sum_before(F.lit(1)), merge=lambda near, far: _null_safe_add(near, far) + 1
    )


def sum_before(value: ColumnOrName) -> WindowScan:
    """Return the sum over all preceding rows, or 0 for the first row."""
    return WindowScan(
        as_column(value),
        lambda item, frames: F.sum(item).over(frames.before()),
        _sum,
        _null_safe_add,
    )


def total(value: ColumnOrName) -> WindowScan:
    """Return the sum over all rows of the key."""
    return WindowScan(
        as_column(value),
        lambda item, frames: F.sum(item).over(frames.whole()),
        _sum,
        lambda near, far: F.coalesce(far, near),
    )


def max_before(value: ColumnOrName) -> WindowScan:
    """Return the maximum over all preceding rows."""
    return WindowScan(
        as_column(value),
        lambda item, frames: F.max(item).over(frames.before()),
        lambda item, _: F.max(item),
        F.greatest,
    )


def last_non_null_before(value: ColumnOrName) -> WindowScan:
    """Return the last non-null value among the preceding rows."""
    return WindowScan(
        as_column(value),
        lambda item, frames: F.last(item, True).over(frames.before()),
        _last_non_null,
        F.coalesce,
    )


def first_non_null_after(value: ColumnOrName) -> WindowScan:
    """Return the first non-null value among the following rows."""
    return WindowScan(
        as_column(value),
        lambda item, frames: F.last(item, True).over(frames.after()),
        _first_non_null,
        F.coalesce,
    )


def lag_struct(*columns: ColumnOrName) -> WindowScan:
    """Return a struct of ``columns`` from the previous row, or null for the first row."""
    return WindowScan(
        F.struct(*columns),
        lambda item, frames: F.lag(item).over(frames.ordered()),
        F.max_by,
        F.coalesce,
    )


def lead_struct(*columns: ColumnOrName) -> WindowScan:
    """Return a struct of ``columns`` from the next row, or null for the last row."""
    return WindowScan(
        F.struct(*columns),
        lambda item, frames: F.lead(item).over(frames.ordered()),
        F.min_by,
        F.coalesce,
    )


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.zeroifnull(near) + F.zeroifnull(far)


def _sum(item: Column, _place: Column) -> Column:
    return F.sum(item)


def _first_non_null(item: Column, place: Column) -> Column:
    return F.min_by(item, F.when(item.isNotNull(), place))


def _last_non_null(item: Column, place: Column) -> Column:
    return F.max_by(item, F.when(item.isNotNull(), place))
