"""Detect benchmark passages in training documents, including passages with substituted words.

Texts are tokenized into lowercase runs of letters and digits, so case, punctuation and spacing are ignored.
In scripts written without spaces, each character and its combining marks form one token.

A document *overlaps* a benchmark item when ``MIN_MATCHES`` aligned tokens match with at most ``MAX_SUBSTITUTIONS``
mismatches among them. Shorter items must match in full. An item with fewer than ``MIN_ITEM_TOKENS`` tokens could match
within a line by chance, so it must equal a whole line, consecutive whole lines or the whole document.

Candidate positions are found with spaced seeds (Ma, Tromp and Li, 2002). Each mask hashes the tokens at its 1 bits and
ignores those at its 0 bits. Benchmark and document hashes are joined map-side during the scan to avoid shuffling the
corpus, and each hit is then verified by comparing the surrounding tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.joining import exclude_documents
from lorehouse.llm.tasks import Batches, filter_texts, map_batches, split_batches
from lorehouse.llm.texts import select_id_and_text
from lorehouse.llm.words import (
    TokenizedTexts,
    concat_ranges,
    run_starts,
    mix64,
    split_by_cost,
)
from lorehouse.sources.scratch import materialize, materialize_measured

MIN_MATCHES = 13
MAX_SUBSTITUTIONS = 4
MIN_ITEM_TOKENS = 8
# For any placement of substitutions in an overlap, at least one of these masks selects only matching tokens.
SEED_MASKS = ("11111", "101111", "110111")
# The benchmark is broadcast in blocks of about this much text, and the corpus is scanned once per block.
BENCHMARK_BLOCK_BYTES = 8 << 20

_SPAN = MIN_MATCHES + MAX_SUBSTITUTIONS
_HASH_MULTIPLIERS = mix64(np.arange(1, _SPAN, dtype=np.uint64)) | np.uint64(1)
_HITS_PER_BATCH = 50_000
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Javanese}\p{Balinese}\p{Yi}]\pM*)"
_OVERLAP_SCHEMA = (
    "doc_id long, item_id long, matched_tokens long, first_token long, last_token long"
)


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlapping pair of a document and an item from ``benchmark (item_id, text)``.

    ``matched_tokens`` counts the document tokens that match the item within overlaps; ``first_token`` and
    ``last_token`` give their zero-based range. Null texts never match, and items with identical text are deduplicated
    to the lowest id. Duplicate documents produce duplicate rows. Other columns are ignored. The result is empty if
    either input is empty.
    """
    return _find_overlaps(docs, _split_benchmark(benchmark))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the number of overlapping items (``n_items``) for each input row.

    ``item_id`` and ``matched_tokens`` describe the largest overlap, with ties broken by lowest id, and are null and 0
    if there is none. Rows with the same id share their overlaps, and rows with a null id have none.
    """
    overlaps = (
        find_benchmark_overlaps(docs, benchmark)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("matched_tokens"), "item_id")).alias(
                "item_id"
            ),
            F.max("matched_tokens").alias("matched_tokens"),
        )
    )
    marked = (
        docs.select("doc_id")
        .join(overlaps, "doc_id", "left")
        .fillna(0, ["n_items", "matched_tokens"])
    )
    return marked.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "matched_tokens"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item, regardless of id, preserving all columns.

    A single-block benchmark is applied as a filter in one scan. With multiple blocks, the rows to drop are found first.
    """
    blocks = _split_benchmark(benchmark)
    if len(blocks) == 1:
        index = _broadcast_index(blocks[0])
        return filter_texts(docs, lambda: partial(_are_clean, index.value))
    keyed_docs = docs.select(
        F.xxhash64("doc_id", "text").alias("doc_id"), F.struct("*").alias("row")
    )
    return exclude_documents(
        keyed_docs, _find_overlaps(keyed_docs.select("doc_id", "row.text"), blocks)
    ).select("row.*")


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    """Deduplicate items and split them into one or more blocks of up to roughly ``BENCHMARK_BLOCK_BYTES`` of text."""
    items = (
        benchmark.where("text != ''")
        .groupBy("text")
        .agg(F.min("item_id").cast("long").alias("item_id"))
    )
    items, metrics = materialize_measured(items, size=F.sum(F.octet_length("text")))
    num_blocks = math.ceil((metrics["size"] or 1) / BENCHMARK_BLOCK_BYTES)
    return [
        items.where(F.pmod(F.xxhash64("text"), num_blocks) == block_id)
        for block_id in range(num_blocks)
    ]


def _broadcast_index(block: DataFrame) -> Broadcast:
    return block.sparkSession.sparkContext.broadcast(_SeedIndex(block.toArrow()))


def _find_overlaps(docs: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """Scan the corpus for one block at a time, so that a worker never holds more than one index."""
    overlaps = []
    for index in map(_broadcast_index, blocks):
        overlaps.append(
            materialize(
                map_batches(
                    select_id_and_text(docs), partial(_scan, index), _OVERLAP_SCHEMA
                )
            )
        )
        index.destroy()
    return reduce(DataFrame.union, overlaps)


class _HashedTokens:
    """Concatenated token hashes for a batch of texts, with line boundary offsets in ``breaks``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        lines = pc.split_pattern(
            pc.replace_substring(texts.fill_null(""), "\r", "\n"), "\n"
        )
        words = TokenizedTexts.of(lines.flatten())
        normalized = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKD"))
        # Case-fold sharp s and final sigma, since uppercasing loses these distinctions.
        normalized = pc.replace_substring(
            pc.replace_substring(normalized, "ß", "ss"), "ς", "σ"
        )
        normalized = pc.replace_substring_regex(normalized, r"[^\pL\pN\pM]+", " ")
        words = words.respelt(
            pc.split_pattern(
                pc.replace_substring_regex(
                    normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 "
                ),
                " ",
            )
        )
        self.hashes = words.hashes()
        self.breaks = words.offsets
        self.offsets = self.breaks[lines.offsets.to_numpy()]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def seeds(self, mask: str) -> np.ndarray:
        """Hash the tokens selected by ``mask`` at every position. Seeds spanning two texts cause no false matches."""
        num_seeds = max(len(self.hashes) - len(mask) + 1, 0)
        return sum(
            self.hashes[i : i + num_seeds] * _HASH_MULTIPLIERS[i]
            for i, bit in enumerate(mask)
            if bit == "1"
        )

    def digests(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Hash the ``length`` tokens starting at each position."""
        return sum(
            self.hashes[positions + i] * _HASH_MULTIPLIERS[i] for i in range(length)
        )

    def whole_lines(self, length: int) -> np.ndarray:
        """Return the start positions of ``length``-token spans that cover one or more whole lines of a single text."""
        positions = np.intersect1d(self.breaks, self.breaks - length)
        return positions[
            self.text_at(positions) == self.text_at(positions + length - 1)
        ]

    def around(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token window an overlap at each position could cover, and a mask of tokens in the same text."""
        windows = positions[:, None] + np.arange(-_SPAN, _SPAN)
        text_idx = self.text_at(positions)[:, None]
        return self.hashes.take(windows, mode="clip"), (
            self.offsets[text_idx] <= windows
        ) & (windows < self.offsets[text_idx + 1])


class _SeedIndex:
    """Lookup index for one benchmark block: sorted seeds, plus sorted digests of short items keyed by length."""

    def __init__(self, items: pa.Table) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.tokens = _HashedTokens(items["text"])
        lengths = np.diff(self.tokens.offsets)
        self.needed = np.clip(lengths, MIN_ITEM_TOKENS, MIN_MATCHES)
        self.short = {}
        for length in np.intersect1d(lengths, range(1, MIN_ITEM_TOKENS)):
            short_items = np.flatnonzero(lengths == length)
            digests = self.tokens.digests(self.tokens.offsets[short_items], length)
            self.short[length] = np.sort(digests), short_items[np.argsort(digests)]
        self.places = {
            mask: np.argsort(self.tokens.seeds(mask)).astype(np.int32)
            for mask in SEED_MASKS
        }
        self.seeds = {
            mask: self.tokens.seeds(mask)[self.places[mask]] for mask in SEED_MASKS
        }
        # Prefilter on the seeds' leading bits so that most lookups skip the binary search.
        prefix_bits = min(len(self.tokens.hashes).bit_length() + 7, 25)
        self.shift = np.uint64(64 - prefix_bits)
        self.has_lead = np.zeros(2**prefix_bits, bool)
        self.has_lead[np.concatenate(list(self.seeds.values())) >> self.shift] = True

    def matches(self, docs: _HashedTokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and document position of each matching token in an overlap, sorted and deduplicated."""
        encoded_pairs = np.empty(0, np.int64)
        stride = max(len(docs.hashes), 1)
        verified = (self._verify(docs, *hits) for hits in self._hits(docs))
        for item_idx, positions in chain(verified, self._short_matches(docs)):
            encoded_pairs = np.union1d(encoded_pairs, item_idx * stride + positions)
        return np.divmod(encoded_pairs, stride)

    def _short_matches(
        self, docs: _HashedTokens
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the :meth:`matches` for short items that equal whole lines."""
        for length, (item_digests, item_idx) in self.short.items():
            positions = docs.whole_lines(length)
            doc_digests = docs.digests(positions, length)
            starts = np.searchsorted(item_digests, doc_digests)
            counts = np.searchsorted(item_digests, doc_digests, side="right") - starts
            matched_positions = np.repeat(positions, counts)[:, None] + np.arange(
                length
            )
            yield np.repeat(
                item_idx[concat_ranges(starts, counts)], length
            ), matched_positions.ravel()

    def _hits(self, docs: _HashedTokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document and benchmark positions with matching seeds, in bounded batches."""
        for mask in SEED_MASKS:
            seeds = docs.seeds(mask)
            positions = np.flatnonzero(
                self.has_lead[(seeds >> self.shift).view(np.int64)]
            )
            starts = np.searchsorted(self.seeds[mask], seeds[positions])
            counts = (
                np.searchsorted(self.seeds[mask], seeds[positions], side="right")
                - starts
            )
            for batch in split_by_cost(counts, _HITS_PER_BATCH):
                yield np.repeat(positions[batch], counts[batch]), self.places[mask][
                    concat_ranges(starts[batch], counts[batch])
                ]

    def _verify(
        self, docs: _HashedTokens, doc_positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`matches` around the given seed hits, without deduplicating."""
        (doc_tokens, within_doc), (item_tokens, within_item) = docs.around(
            doc_positions
        ), self.tokens.around(item_positions)
        is_match = (doc_tokens == item_tokens) & within_doc & within_item
        item_idx = self.tokens.text_at(item_positions)
        starts_overlap = (
            sliding_window_view(is_match, _SPAN, axis=1).sum(axis=2)
            >= self.needed[item_idx][:, None]
        )
        padded = np.pad(starts_overlap, [(0, 0), (_SPAN - 1, _SPAN - 1)])
        in_overlap = sliding_window_view(padded, _SPAN, axis=1).any(axis=2)
        hit_idx, window_offsets = np.nonzero(is_match & in_overlap)
        return item_idx[hit_idx], doc_positions[hit_idx] + window_offsets - _SPAN


def _are_clean(index: _SeedIndex, texts: pa.Array) -> np.ndarray:
    docs = _HashedTokens(texts)
    _, positions = index.matches(docs)
    return np.bincount(docs.text_at(positions), minlength=len(texts)) == 0


def _scan(broadcast: Broadcast, batches: Batches) -> Batches:
    index: _SeedIndex = broadcast.value
    for batch in split_batches(batches):
        docs = _HashedTokens(batch["text"])
        item_idx, positions = index.matches(docs)
        if not len(positions):
            continue
        text_idx = docs.text_at(positions)
        starts = np.flatnonzero(run_starts(item_idx, text_idx))
        ends = np.append(starts[1:], len(positions))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_idx[starts]),
                "item_id": index.item_ids.take(item_idx[starts]),
                "matched_tokens": ends - starts,
                "first_token": positions[starts] - docs.offsets[text_idx[starts]],
                "last_token": positions[ends - 1] - docs.offsets[text_idx[starts]],
            }
        )
