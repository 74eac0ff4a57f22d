"""Top-k rankings and percent-of-total calculations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.functions.columns import ColumnOrName, as_column
from lorehouse.functions.numbers import percentage


@dataclass(frozen=True)
class Ranking:
    """A named ranking by one numeric column. Rows with a null value are not ranked."""

    category: str
    column: str
    descending: bool = True

    def entry(self) -> Column:
        """Return a struct of ``category``, ``value`` and ``sort_key``. The lowest sort key ranks first."""
        value = F.col(self.column)
        sort_key = -value if self.descending else value
        return F.struct(
            F.lit(self.category).alias("category"),
            value.alias("value"),
            sort_key.alias("sort_key"),
        )


def ranking_entries(df: DataFrame, rankings: Sequence[Ranking]) -> DataFrame:
    """Unpivot ``df`` to one row per input row and ranking, with the :meth:`Ranking.entry` columns. Skips null values."""
    entries = F.inline(F.array(*[ranking.entry() for ranking in rankings]))
    return (
        df.select("*", entries)
        .where("value IS NOT NULL")
        .drop(*{ranking.column for ranking in rankings})
    )


def top_k(
    df: DataFrame, rankings: Sequence[Ranking], k: int, tie_break_col: str
) -> DataFrame:
    """Return the top ``k`` entries of each ranking with their ``rank``, in a single scan of ``df``."""
    return top_k_per_group(ranking_entries(df, rankings), [], k, tie_break_col)


def top_k_per_group(
    entries: DataFrame, group_cols: Sequence[str], k: int, tie_break_col: str
) -> DataFrame:
    """Return the top ``k`` ranking entries per group and category with their ``rank``.

    Spark applies the limit before and after the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    window = Window.partitionBy(*group_cols, "category").orderBy(
        "sort_key", tie_break_col
    )
    return entries.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate pre-counted values to their mode, ignoring nulls. Ties go to the smallest value in byte order."""
    value = as_column(value)
    return F.min_by(
        value, F.when(value.isNotNull(), F.struct(-as_column(count), value))
    )


def with_share_of_total(df: DataFrame, count_col: str) -> DataFrame:
    """Add each row's ``percentage`` of the column total, using a scalar subquery to avoid shuffling the rows."""
    return df.withColumn(
        "percentage", percentage(count_col, df.agg(F.sum(count_col)).scalar())
    )
