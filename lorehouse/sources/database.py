"""JDBC access to warehouse tables in a relational database.

Spark can only append to these tables, with one transaction per task. Rows are therefore written to a staging table in
parallel, then applied to the target in a single transaction using standard SQL.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lorehouse.errors import ConfigurationError
from lorehouse.operators.constraints import check_constraints
from lorehouse.schema import TIMESTAMP_TYPE, Field, TableSpec
from lorehouse.sources.files import Folder
from lorehouse.sources.scratch import is_local, create_scratch_folder

# Every session setting under this prefix is passed on as a JDBC option: url, user, password, numPartitions and so on.
SETTINGS_PREFIX = "spark.lorehouse.jdbc."

_DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "batchsize": "10000",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
}


class Database:
    """A database configured through Spark JDBC options. ``numPartitions`` limits the number of connections."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]) -> None:
        if "url" not in options:
            raise ConfigurationError(
                f"set {SETTINGS_PREFIX}url to the database's JDBC URL"
            )
        self.spark = spark
        self.options = {**_DEFAULT_OPTIONS, **options}
        self.is_derby = options["url"].startswith("jdbc:derby:")

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Return the database configured in the session's JDBC settings."""
        return cls(spark, _get_jdbc_settings(spark))

    def table(self, spec: TableSpec) -> DatabaseTable:
        """Return the table for ``spec``, creating it with its constraints if it does not exist."""
        if not self._has_table(spec.name):
            column_defs = [
                f"{field.name} {self.column_type(field)}{' NOT NULL' * field.required}{' UNIQUE' * field.unique}"
                for field in spec.fields
            ]
            self.execute(
                f"CREATE TABLE {spec.name} ({', '.join([*column_defs, *self._primary_key(spec)])})"
            )
        return DatabaseTable(self, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current rows of a table."""
        return self.table(spec).read()

    def column_type(self, field: Field) -> str:
        """Return the SQL column type for ``field``."""
        if field.type != "string":
            return "TIMESTAMP" if field.type == TIMESTAMP_TYPE else field.type.upper()
        if field.max_length is None:
            return "CLOB" if self.is_derby else "TEXT"
        # Derby measures length in UTF-16 code units, and a code point can take two.
        return f"VARCHAR({field.max_length * (2 if self.is_derby else 1)})"

    def execute(self, *statements: str) -> None:
        """Execute ``statements`` in a single transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.execute(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def first_row(self, query: str) -> list[Any]:
        """Run an aggregate query and return the values of its single result row."""
        with self._connect() as connection, closing(
            connection.createStatement().executeQuery(query)
        ) as result_set:
            result_set.next()
            return [
                result_set.getObject(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    def _primary_key(self, spec: TableSpec) -> list[str]:
        """Build the primary key DDL. Derby comparisons ignore trailing spaces, so its keys include string lengths."""
        string_keys = [
            field.name
            for field in spec.fields
            if field.name in spec.primary_key and field.type == "string"
        ]
        lengths = {
            f"{name}_length": f"LENGTH({name})" for name in string_keys if self.is_derby
        }
        column_defs = [
            f"{name} INT NOT NULL GENERATED ALWAYS AS ({expr})"
            for name, expr in lengths.items()
        ]
        return (
            [*column_defs, f"PRIMARY KEY ({', '.join([*spec.primary_key, *lengths])})"]
            if spec.primary_key
            else []
        )

    def _has_table(self, name: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), stored_name, None)
            ) as result_set:
                return result_set.next()

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return closing(
            java.sql.DriverManager.getConnection(self.options["url"], properties)
        )


class DatabaseTable:
    """A database table with atomic, idempotent writes."""

    def __init__(self, database: Database, spec: TableSpec) -> None:
        self.database = database
        self.spec = spec

    def id_range(self) -> tuple[int, int]:
        """Return the minimum and maximum surrogate id, or ``(0, 0)`` if the table is empty."""
        min_id, max_id = (
            self.database.first_row(f"SELECT {agg}(id) FROM {self.spec.name}")[0]
            for agg in ("MIN", "MAX")
        )
        return min_id or 0, max_id or 0

    def read(self) -> DataFrame:
        """Read the table, partitioning the read by surrogate ``id`` range if that column exists."""
        reader = self.database.spark.read.format("jdbc").options(
            **self.database.options
        )
        if "id" in self.spec.columns:
            min_id, max_id = self.id_range()
            reader = reader.options(
                partitionColumn="id", lowerBound=min_id, upperBound=max_id
            )
        return reader.load(dbtable=self.spec.name).selectExpr(*self.spec.casts)

    def replace(self, df: DataFrame) -> None:
        """Validate ``df`` against the table's constraints, then overwrite the table with it."""
        check_constraints(df, self.spec)
        with self._staged(df) as staging_table:
            self.database.execute(
                f"DELETE FROM {self.spec.name}",
                self._copy(staging_table, self.spec.name),
            )

    def upsert(self, df: DataFrame) -> None:
        """Upsert full rows, one per key."""
        (key,) = self.spec.key
        with self._staged(df) as staging_table:
            if self.database.first_row(
                f"SELECT COUNT(*) - COUNT(DISTINCT {key}) FROM {staging_table}"
            ) == [0]:
                self.database.execute(self._merge(staging_table))
                return
            with self._staging_table() as deduped_table:
                self.database.execute(
                    self._copy(staging_table, deduped_table), self._merge(deduped_table)
                )

    def _copy(self, staging_table: str, target_table: str) -> str:
        """Build a deduplicating INSERT. The digest preserves differences a database ignores, e.g. trailing spaces."""
        columns = ", ".join(self.spec.columns)
        values = ", ".join(self._values())
        distinct_subquery = f"(SELECT DISTINCT {values}, row_digest FROM {staging_table} s) d ({columns}, row_digest)"
        return f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {distinct_subquery}"

    def _merge(self, staging_table: str) -> str:
        (key,), columns, values = self.spec.key, self.spec.columns, self._values()
        assignments = [
            f"{name} = {value}"
            for name, value in zip(columns, values)
            if name not in ("id", key)
        ]
        return (
            f"MERGE INTO {self.spec.name} t USING {staging_table} s ON t.{key} = s.{key}"
            f" WHEN MATCHED THEN UPDATE SET {', '.join(assignments)}"
            f" WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({', '.join(values)})"
        )

    def _values(self) -> list[str]:
        """Build source expressions. Casts exceed the length limit so overlong strings are rejected, not truncated."""

        def build_value_expr(field: Field) -> str:
            if field.max_length is None:
                return f"s.{field.name}"
            widened_field = Field(
                field.name, field.type, max_length=field.max_length + 1
            )
            return f"CAST(s.{field.name} AS {self.database.column_type(widened_field)})"

        return [build_value_expr(field) for field in self.spec.fields]

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a staging table and yield its name. A task retried after committing leaves duplicates."""
        with self._staging_table() as name:
            hashed_df = df.selectExpr(*self.spec.casts).selectExpr(
                "*", "xxhash64(*) AS row_digest"
            )
            hashed_df.write.format("jdbc").options(**self.database.options).save(
                mode="append", dbtable=name
            )
            yield name

    @contextmanager
    def _staging_table(self) -> Iterator[str]:
        """Create an unconstrained staging table with the target's columns plus a row digest, and drop it on exit."""
        name = f"{self.spec.name}_staging_{uuid.uuid4().hex}"
        column_defs = [
            f"{field.name} {self.database.column_type(Field(field.name, field.type))}"
            for field in self.spec.fields
        ]
        self.database.execute(
            f"CREATE TABLE {name} ({', '.join(column_defs)}, row_digest BIGINT)"
        )
        try:
            yield name
        finally:
            self.database.execute(f"DROP TABLE {name}")


def get_or_create_database(spark: SparkSession) -> Database:
    """Return the configured database. In local mode, fall back to a new process-private embedded Derby database."""
    if _get_jdbc_settings(spark) or not is_local(spark):
        return Database.from_settings(spark)
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    scheme, _, path = (
        Folder(spark, create_scratch_folder(spark, "database"))
        .resolve("catalogue")
        .partition(":")
    )
    storage = "directory" if scheme == "file" else "memory"
    return Database(spark, {"url": f"jdbc:derby:{storage}:{path};create=true"})


def _get_jdbc_settings(spark: SparkSession) -> dict[str, str]:
    settings = spark.conf.getAll.items()
    return {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in settings
        if name.startswith(SETTINGS_PREFIX)
    }
