"""Validation of not-null, length and key constraints, which data files cannot enforce by themselves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.errors import DataQualityError
from lorehouse.schema import Field, TableSpec

VIOLATIONS_TYPE = "array<struct<column_name:string,rule:string,observed:bigint>>"


def is_too_long(fields: Sequence[Field]) -> Column:
    """Return whether any value in the row exceeds its maximum length. Never null."""
    return _any([_too_long_sql(field) for field in fields if field.max_length])


def violates_constraints(fields: Sequence[Field]) -> Column:
    """Return whether the row violates a not-null or length constraint. Never null."""
    return _any(
        [f"{field.name} IS NULL" for field in fields if field.required]
    ) | is_too_long(fields)


def list_violations(fields: Sequence[Field]) -> Column:
    """Return the row's constraint violations as an array of ``(column_name, rule, observed)``."""

    def build_violation(
        condition: str, field: Field, rule: str, observed: str
    ) -> Column:
        violation_sql = f"struct('{field.name}' AS column_name, '{rule}' AS rule, bigint({observed}) AS observed)"
        return F.expr(f"if({condition}, {violation_sql}, NULL)")

    null_checks = [
        build_violation(f"{field.name} IS NULL", field, "not_null", "NULL")
        for field in fields
        if field.required
    ]
    length_checks = [
        build_violation(
            _too_long_sql(field), field, "too_long", f"length({field.name})"
        )
        for field in fields
        if field.max_length
    ]
    return F.array_compact(F.array(*null_checks, *length_checks))


def violates_primary_key(spec: TableSpec) -> Column:
    """Return whether the primary key contains a null or is duplicated. Adds no shuffle if already partitioned by it."""
    if not spec.primary_key:
        return F.lit(False)
    is_duplicate = F.count("*").over(Window.partitionBy(*spec.primary_key)) > 1
    return is_duplicate | _any([f"{name} IS NULL" for name in spec.primary_key])


def check_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Validate ``df`` against the table's constraints, raising :class:`DataQualityError` with every violated rule."""
    violations = df.where(violates_constraints(spec.fields)).select(
        F.inline(list_violations(spec.fields).cast(VIOLATIONS_TYPE))
    )
    for key in filter(
        None,
        [spec.primary_key, *((field.name,) for field in spec.fields if field.unique)],
    ):
        duplicates = df.groupBy(*key).count().where("count > 1")
        violations = violations.union(
            duplicates.select(F.lit("+".join(key)), F.lit("unique"), "count")
        )
    # Safe to collect: at most one row per declared rule.
    violation_counts = sorted(
        violations.groupBy("column_name", "rule").count().collect()
    )
    if violation_counts:
        details = ", ".join(
            f"{column} {rule} ({count}x)" for column, rule, count in violation_counts
        )
        raise DataQualityError(f"rows for {spec.name} break its constraints: {details}")


def _too_long_sql(field: Field) -> str:
    return f"length({field.name}) > {field.max_length}"


def _any(conditions: list[str]) -> Column:
    return F.expr(f"({' OR '.join(conditions) or 'false'}) IS TRUE")
