"""Substring deduplication: remove passages seen earlier in the corpus, such as licences, boilerplate and quotations.

Documents are shuffled once into blocks of a few megabytes, and each block is then processed in three passes:

1. Count every sliding window of words with a count-min sketch. It never undercounts, so no duplicate is missed.
2. Group the candidate duplicates exactly by a 126-bit fingerprint. Each block emits only its first occurrence of a
   window, so even a window that makes up a third of the corpus causes no skew.
3. Remove the words covered by every occurrence of a window except the first.
"""

from __future__ import annotations

import math
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.count_min import CountMinSketch, Estimator
from lorehouse.llm.merge_tree import (
    SEGMENT_SCHEMA,
    MergeTree,
    decode_merge_results,
    argsort_keys,
)
from lorehouse.llm.tasks import arrow_schema
from lorehouse.llm.texts import select_id_and_text
from lorehouse.llm.words import TokenizedTexts, run_starts, window_hashes

BLOCK_BYTES = 4 << 20
WINDOWS_PER_BUCKET = 2_000_000
# These two estimates are only used to size the blocks and the sketch.
_BYTES_PER_WORD = 6
_BYTES_PER_ROW = 64

_KEY_BITS = 62
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts at an earlier position in the input.

    Positions are ordered by ``doc_id``, then by offset within the document. Returns one row per input row: ``doc_id``,
    the remaining ``text`` with its whitespace preserved, ``n_words`` before removal, ``n_removed``, and the ``removed``
    word ranges (zero-based, end-exclusive).

    Null text is treated as empty. Null ids sort last, and rows with the same id are ordered by text. Other columns are
    ignored. Empty input produces empty output.
    """
    docs = select_id_and_text(docs)
    total_bytes = (
        docs.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 1
    )
    blocks = docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), math.ceil(total_bytes / BLOCK_BYTES))
    )
    n_windows = math.ceil(total_bytes / _BYTES_PER_WORD)

    tree = MergeTree.of(np.maximum, n_windows, 1 << _KEY_BITS)
    emit = partial(_emit_candidate_windows, window, tree)
    segments = CountMinSketch(n_windows, ceiling=2).apply(
        blocks, partial(_hash_windows, window), emit, SEGMENT_SCHEMA
    )
    deduplicate = partial(_deduplicate_block, window, arrow_schema(_RESULT_SCHEMA))
    cogrouped = blocks.groupBy("block").cogroup(tree.answers(segments).groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, answers: deduplicate(block, answers), _RESULT_SCHEMA
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically, so that word positions are stable across passes and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _hash_windows(window: int, block: pa.Table) -> np.ndarray:
    words = TokenizedTexts.of(block["text"])
    return window_hashes(words.hashes(), window)[words.window_starts(window)]


def _emit_candidate_windows(
    window: int, tree: MergeTree, block: pa.Table, estimate: Estimator
) -> pa.Table:
    """Emit the block's first occurrence of each candidate duplicate window, giving smaller ids higher priority.

    The payload holds the positions of these first occurrences, followed by the positions of all later ones.
    """
    block = _sort_block(block)
    words = TokenizedTexts.of(block["text"])
    positions = words.window_starts(window)
    hashes = window_hashes(words.hashes(), window)[positions]
    is_candidate = estimate(hashes) > 1
    positions = positions[is_candidate]
    keys = (hashes[is_candidate] >> 64 - _KEY_BITS).view(np.int64)
    secondary_keys = window_hashes(words.hashes(seed=1), window)[positions].view(
        np.int64
    )

    order = argsort_keys(keys, secondary_keys)
    is_first = run_starts(keys[order], secondary_keys[order])
    first_idx = order[is_first]
    duplicate_idx = np.sort(order[~is_first])
    priorities = (
        ~block["doc_id"]
        .fill_null(np.iinfo(np.int64).max)
        .to_numpy()[words.text_at(positions)[first_idx]]
    )
    payload = positions[np.concatenate([first_idx, duplicate_idx])]
    return tree.pieces(
        block["block"][0].as_py(),
        keys[first_idx],
        priorities,
        secondary_keys[first_idx],
        payload,
    )


def _deduplicate_block(
    window: int, schema: pa.Schema, block: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _sort_block(block)
    priority_gaps, positions = decode_merge_results(answers)
    duplicate_starts = np.sort(np.delete(positions, np.flatnonzero(priority_gaps == 0)))
    results, offset = [], 0
    for doc_id, text in zip(
        block["doc_id"].to_pylist(), block["text"].cast(pa.large_binary()).to_pylist()
    ):
        n_words = len(text.split())
        lo, hi = np.searchsorted(duplicate_starts, [offset, offset + n_words])
        removed = (
            _merge_windows(duplicate_starts[lo:hi] - offset, window) if lo < hi else []
        )
        results.append(
            {
                "doc_id": doc_id,
                "text": _remove_words(text, removed) if removed else text,
                "n_words": n_words,
                "n_removed": sum(end - start for start, end in removed),
                "removed": removed,
            }
        )
        offset += n_words
    return pa.Table.from_pylist(results, schema)


def _merge_windows(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping windows into ``(start, end)`` ranges."""
    gaps = np.flatnonzero(np.diff(starts) > window)
    return list(
        zip(
            starts[np.r_[0, gaps + 1]].tolist(),
            (starts[np.r_[gaps, -1]] + window).tolist(),
        )
    )


def _remove_words(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    """Remove the words in the given ranges along with their trailing whitespace."""
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    for start, end in removed:
        words[start:end] = [b""] * (end - start)
    return text[: len(text) - len(text.lstrip())] + b"".join(words)
