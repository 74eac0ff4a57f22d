"""Spark session setup and helpers for running independent jobs concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results. Sizing, such as the shuffle partition count, is left to the cluster config.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if doing so adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A stream reuses the same few hundred generated classes for every batch; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("lorehouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` concurrently and return their results in order.

    Every job runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [_submit_job(spark, pool, job) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, job: Callable[[], Any]) -> Iterator[Future]:
    """Run ``job`` in a background thread and yield its future. On exit, wait for it and propagate any failure."""
    with ThreadPoolExecutor(1) as pool:
        yield (future := _submit_job(spark, pool, job))
    future.result()


def _submit_job(
    spark: SparkSession, pool: ThreadPoolExecutor, job: Callable[[], Any]
) -> Future:
    """Submit ``job`` to ``pool``, propagating the caller's scratch scope and Spark local properties."""
    return pool.submit(
        contextvars.copy_context().run, inheritable_thread_target(spark)(job)
    )
