"""Warehouse storage for people, planets, the staging history and the marts, under one root folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lorehouse.operators.constraints import check_constraints
from lorehouse.schema import MARTS, PEOPLE, PLANETS, WAREHOUSE_TABLES, TableSpec
from lorehouse.sources.catalog import create_database, point_view
from lorehouse.sources.files import Folder
from lorehouse.sources.table import TableStore, Table

_CATALOG_TABLES = (PEOPLE, PLANETS, *MARTS)


class Warehouse(TableStore):
    """The table store for the warehouse.

    If ``database`` is set, people, planets and the marts are also registered as views in that Spark catalog database.
    The views are refreshed on initialization and after every commit made through this object.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        super().__init__(spark, root)
        self.database = database
        if database:
            create_database(
                spark, database, Folder(spark, self.root).resolve("catalog")
            )
            for table in filter(Table.exists, map(self.table, _CATALOG_TABLES)):
                point_view(table, database)

    def table(self, spec: TableSpec) -> Table:
        has_catalog_view = self.database and any(
            spec.name == catalog_spec.name for catalog_spec in _CATALOG_TABLES
        )
        on_commit = (
            partial(point_view, database=self.database) if has_catalog_view else None
        )
        return Table(self.spark, f"{self.root}/{spec.name}", spec, on_commit)

    def create_tables(self) -> None:
        """Create any missing standard tables. Existing tables are unchanged."""
        for spec in WAREHOUSE_TABLES:
            self.table(spec).create()

    def fill(self, spec: TableSpec, df: DataFrame) -> int:
        """Validate external data against a table's constraints, then overwrite the table with it."""
        check_constraints(df, spec)
        return self.table(spec).replace(df)

    def register(self, *specs: TableSpec) -> None:
        """Register each table's current snapshot as a temporary view. Defaults to the standard tables."""
        for table in map(self.table, specs or WAREHOUSE_TABLES):
            if table.exists():
                table.read().createOrReplaceTempView(table.spec.name)
            else:
                self.spark.catalog.dropTempView(table.spec.name)

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run ad-hoc SQL over the standard tables. Use ``:name`` placeholders for named parameters."""
        self.register()
        return self.spark.sql(statement, args=parameters)
