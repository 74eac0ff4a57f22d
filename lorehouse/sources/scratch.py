"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lorehouse.errors import ConfigurationError
from lorehouse.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lorehouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder, deleted when the enclosing :func:`scratch_scope` or the application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"lorehouse-{label}")
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a ``with`` block or decorated function when it exits.

    DataFrames backed by these folders must not be used outside the scope.
    """
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating their lineage.

    Unlike ``checkpoint()``, this preserves column pruning and filter pushdown, and gives the optimizer size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute ``aggregates`` over all rows in the same pass."""
    observed_df, observation = _observe(rows, aggregates)
    return materialize(observed_df), observation.get


def measure(rows: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Compute ``aggregates`` over ``rows`` in one job without a shuffle. All columns of ``rows`` are read."""
    observed_df, observation = _observe(rows, aggregates)
    observed_df.write.save(format="noop", mode="append")
    return observation.get


def _observe(
    rows: DataFrame, aggregates: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        observation,
    )
