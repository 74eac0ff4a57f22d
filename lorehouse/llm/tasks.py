"""Helpers for running Python functions over bounded-size Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lorehouse.llm.texts import select_id_and_text, null_to_empty
from lorehouse.llm.words import run_starts, split_by_cost
from lorehouse.sources.shipping import distribute_library

# Array operations use about 20 times as much memory as their input text, so batches are limited to this many bytes.
BATCH_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Distribute this library to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame, build_mapper: Callable[[], Callable[[str], tuple]], schema: str
) -> DataFrame:
    """Map each document's text to the columns in ``schema`` and return them with its ``doc_id``.

    ``build_mapper`` is called once per task and returns the mapping function. Null text is treated as empty.
    """
    row_type = pa.struct(arrow_schema(schema))

    def apply_mapper(batches: Batches) -> Batches:
        mapper = build_mapper()
        for batch in split_batches(batches):
            results = pa.array(
                [mapper(text) for text in batch["text"].to_pylist()], row_type
            )
            yield pa.RecordBatch.from_struct_array(results).add_column(
                0, "doc_id", batch["doc_id"]
            )

    return map_batches(select_id_and_text(docs), apply_mapper, f"doc_id long, {schema}")


def filter_texts(
    docs: DataFrame, build_predicate: Callable[[], Callable[[pa.Array], np.ndarray]]
) -> DataFrame:
    """Filter ``docs`` by a text predicate in a single scan, sending only the text column to Python.

    ``build_predicate`` is called once per task and returns the predicate, which maps a small batch of texts to a
    boolean mask. Null text is treated as empty.
    """

    def apply_predicate(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predicate = build_predicate()
        for texts in text_arrays:
            batches = split_batches([pa.record_batch({"text": texts})])
            yield pa.array(
                np.concatenate([predicate(batch["text"]) for batch in batches])
            )

    distribute_library(docs.sparkSession)
    return docs.where(F.arrow_udf(apply_predicate, "boolean")(null_to_empty("text")))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Requires an active session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_batches(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches at row boundaries so each has at most ``BATCH_BYTES`` of ``column``, excluding its first row."""
    for batch in batches:
        for row_slice in split_by_cost(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), BATCH_BYTES
        ):
            yield batch[row_slice]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows already sorted by an integer ``key`` so that no key spans batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(run_starts(combined[key].to_numpy()))[-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def batch_rows(
    rows: Iterable[dict], schema: pa.Schema, get_size: Callable[[dict], int]
) -> Batches:
    """Buffer ``rows`` into batches, flushing whenever their total size per ``get_size`` reaches ``BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += get_size(row)
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
