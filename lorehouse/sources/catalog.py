"""Spark catalog views over a table's current files, so sessions can query the table by name.

Views are immediately visible to other sessions in the same application, and to applications that share the metastore.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lorehouse.sources.table import Table


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` if it does not exist. Views store no data at its ``location``."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :location",
        {"location": location},
    )


def point_view(table: Table, database: str) -> None:
    """Atomically create or update a view, named after an unpartitioned table, over that table's current version."""
    view_name = f"{_quote_identifier(database)}.{_quote_identifier(table.spec.name)}"
    query = _build_current_rows_sql(table)
    action = "ALTER" if table.spark.catalog.tableExists(view_name) else "CREATE"
    table.spark.sql(f"{action} VIEW {view_name} AS {query}")


def _build_current_rows_sql(table: Table) -> str:
    """Build the SQL equivalent of :meth:`Table.read`: union all folders, anti-joining each against later upserts."""
    spec = table.spec
    base_count = len(table.version().base)
    sources = [
        f"{spec.format}.{_quote_identifier(folder)}"
        for folder in table.folders_in_use()
    ]
    if not sources:
        return f"SELECT {', '.join(f'CAST(NULL AS {field.type}) AS {field.name}' for field in spec.fields)} WHERE false"
    join_keys, selects = ", ".join(spec.key), []
    for i, source in enumerate(sources):
        newer_keys = " UNION ALL ".join(
            f"SELECT {join_keys} FROM {upsert}"
            for upsert in sources[max(i + 1, base_count) :]
        )
        selects.append(
            f"SELECT {', '.join(spec.casts)} FROM {source}"
            + (newer_keys and f" ANTI JOIN ({newer_keys}) USING ({join_keys})")
        )
    return " UNION ALL ".join(selects)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
