"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def with_computed_column(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Catalyst inlines an ordinary projection into every filter and lambda that references it. It does not inline
    generator output, so the value is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, F.explode_outer(F.array(expression)))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )


def differing_fields(left: str, right: str, fields: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    return F.concat_ws(
        ",",
        *[
            F.when(~F.equal_null(f"{left}.{name}", f"{right}.{name}"), name)
            for name in fields
        ],
    )
