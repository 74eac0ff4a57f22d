"""Column-level schema and statistics for the warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.schema import WAREHOUSE_TABLES
from lorehouse.sources.warehouse import Warehouse


def describe_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each standard table, with its stored data type, row count and null count."""
    return reduce(
        DataFrame.union,
        [_describe_table(spec.name, warehouse.read(spec)) for spec in WAREHOUSE_TABLES],
    )


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.expr(
            f"struct('{table_name}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,"
            f" count(*) AS row_count, count(*) - count({name}) AS null_count)"
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
