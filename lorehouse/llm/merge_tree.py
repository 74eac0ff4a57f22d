"""Aggregate values by key across all blocks of a corpus and return each block the results for its own keys.

A corpus has more keys than words, so one row per key would be many times larger than the corpus. Instead, each block
sorts its keys and splits them into a bounded number of packed *segments*, one per *stripe* (key range). If a stripe is
too large for one task, segments from adjacent blocks are first merged and split into narrower stripes, level by level.
Results propagate back along the same path as one delta per key. This keeps segments large and tasks small at any corpus
size, and no task receives a hot key more than a few hundred times, even if every block contains it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.packing import pack, pack_deltas, unpack, unpack_deltas
from lorehouse.llm.words import run_starts

KEYS_PER_STRIPE = 1_000_000
# Each additional level multiplies the tree's key capacity by up to this factor.
MAX_FAN_OUT = 512

SEGMENT_SCHEMA = (
    "stripe long, block long, keys binary, tails binary, values binary, notes binary"
)
_RESULT_SCHEMA = "stripe long, block long, changes binary, notes binary"
_ADDRESS_FIELDS = {"stripe": pa.int64(), "block": pa.int64()}
_SEGMENT_ARROW_SCHEMA = pa.schema(
    _ADDRESS_FIELDS | dict.fromkeys(["keys", "tails", "values", "notes"], pa.binary())
)
_RESULT_ARROW_SCHEMA = pa.schema(
    _ADDRESS_FIELDS | dict.fromkeys(["changes", "notes"], pa.binary())
)
_EMPTY_ARRAY = np.empty(0, np.int64)


@dataclass(frozen=True)
class MergeTree:
    """A tree aggregation defined by a combine function, a value ``ceiling`` and the stripe width at each level."""

    combine: np.ufunc
    ceiling: int
    spans: tuple[int, ...]

    @classmethod
    def of(
        cls, combine: np.ufunc, key_count: int, key_limit: int, ceiling: int = 2**63 - 1
    ) -> MergeTree:
        """Build a tree for about ``key_count`` keys distributed uniformly between 0 and ``key_limit``."""
        num_stripes = max(math.ceil(key_count / KEYS_PER_STRIPE), 2)
        num_levels = math.ceil(math.log(num_stripes, MAX_FAN_OUT))
        fan_out = math.ceil(num_stripes ** (1 / num_levels))
        min_span = key_limit // num_stripes + 1
        return cls(
            combine,
            ceiling,
            tuple(min_span * fan_out**level for level in reversed(range(num_levels))),
        )

    def pieces(
        self,
        block: int,
        keys: np.ndarray,
        values: np.ndarray,
        tails: np.ndarray = _EMPTY_ARRAY,
        notes: np.ndarray = _EMPTY_ARRAY,
    ) -> pa.Table:
        """Split a block into ``SEGMENT_SCHEMA`` rows. Block ids start at 0, and keys must be sorted and distinct.

        ``tails`` extend each key with a 64-bit suffix. ``notes`` are pass-through integers returned with the results:
        one per key, followed by any number of extra values.
        """
        return _split_into_segments(block, self.spans[0], keys, tails, values, notes)

    def answers(self, segments: DataFrame, level: int = 0) -> DataFrame:
        """Return one result per segment. Group by ``block`` and pass each group to :func:`decode_merge_results`."""
        if level + 1 == len(self.spans):
            return segments.groupBy("stripe").applyInArrow(
                lambda stripe: self._answer(stripe), _RESULT_SCHEMA
            )
        next_span = self.spans[level + 1]
        fan_out = self.spans[level] // next_span

        def merge_and_split(stripe: pa.Table) -> pa.Table:
            keys, tails, values, _ = self._combined(stripe.to_pylist())
            return _split_into_segments(
                stripe["relay"][0].as_py(), next_span, keys, tails, values, _EMPTY_ARRAY
            )

        grouped = segments.withColumn("relay", F.expr(f"block div {fan_out}")).groupBy(
            "stripe", "relay"
        )
        child_results = self.answers(
            grouped.applyInArrow(merge_and_split, SEGMENT_SCHEMA), level + 1
        )
        cogrouped = grouped.cogroup(
            child_results.withColumn("whole", F.expr(f"stripe div {fan_out}")).groupBy(
                "whole", "block"
            )
        )
        return cogrouped.applyInArrow(
            lambda stripe, results: self._answer(
                stripe, decode_merge_results(results)[0]
            ),
            _RESULT_SCHEMA,
        )

    def _combined(
        self, segments: list[dict]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Merge ``segments`` into distinct keys and tails, aggregated values and each input entry's output index."""
        keys = np.concatenate([unpack_deltas(segment["keys"]) for segment in segments])
        tails = np.frombuffer(
            b"".join(segment["tails"] for segment in segments), np.int64
        )
        order = (
            argsort_keys(keys, tails) if len(tails) else np.argsort(keys, kind="stable")
        )
        is_new_key = run_starts(keys[order], *[tails[order]] if len(tails) else [])
        values = np.concatenate([unpack(segment["values"]) for segment in segments])[
            order
        ]
        values = np.minimum(
            self.combine.reduceat(values, np.flatnonzero(is_new_key)), self.ceiling
        )
        inverse = np.empty(len(keys), np.int64)
        inverse[order] = np.cumsum(is_new_key) - 1
        return (
            keys[order[is_new_key]],
            tails[order[is_new_key]] if len(tails) else tails,
            values,
            inverse,
        )

    def _answer(self, stripe: pa.Table, child_deltas: np.ndarray | int = 0) -> pa.Table:
        segments = stripe.to_pylist()
        *_, values, inverse = self._combined(segments)
        return pa.Table.from_pylist(
            list(_encode_deltas(segments, (values + child_deltas)[inverse])),
            _RESULT_ARROW_SCHEMA,
        )


def decode_merge_results(results: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return one block's per-key deltas (aggregated minus local value) and its ``notes``, in their original order."""
    rows = results.sort_by("stripe").to_pylist()
    return tuple(
        np.concatenate([_EMPTY_ARRAY, *(unpack(row[name]) for row in rows)])
        for name in ("changes", "notes")
    )


def argsort_keys(keys: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort by key and tail.

    Equal keys almost always have equal tails, so the secondary sort can usually be skipped.
    """
    order = np.argsort(keys, kind="stable")
    key_sort_suffices = not np.any(run_starts(tails[order]) & ~run_starts(keys[order]))
    return order if key_sort_suffices else np.lexsort((tails, keys))


def _split_into_segments(
    block: int,
    span: int,
    keys: np.ndarray,
    tails: np.ndarray,
    values: np.ndarray,
    notes: np.ndarray,
) -> pa.Table:
    starts = np.flatnonzero(run_starts(keys // span)).tolist()
    segments = [
        {
            "stripe": keys[start] // span,
            "block": block,
            "keys": pack_deltas(keys[start:end]),
            "tails": tails[start:end].tobytes(),
            "values": pack(values[start:end]),
            "notes": pack(notes[start:end]),
        }
        for start, end in zip(starts, [*starts[1:], None])
    ]
    return pa.Table.from_pylist(segments, _SEGMENT_ARROW_SCHEMA)


def _encode_deltas(segments: list[dict], merged_values: np.ndarray) -> Iterator[dict]:
    for segment in segments:
        local_values = unpack(segment["values"])
        yield {
            **segment,
            "changes": pack(merged_values[: len(local_values)] - local_values),
        }
        merged_values = merged_values[len(local_values) :]
