"""Inverted-index join on MinHash signatures to find candidate pairs for exact comparison.

Each document is added to one posting list per (coordinate, value) pair of its signature. Two documents that reach the
match threshold must share one of their shortest lists, the *prefix*. Prefix filtering therefore never scans the long
lists of common phrases; they are only checked, via the signature, for candidates found in other lists (Li, Lu and Lu,
2008). Pairs already in the same connected component are skipped.

Each posting list is split into bounded-size *tiles*, which compare a set of *probe* documents with one slice of the
list. Candidate pairs never leave a task. Instead, similar documents share a bounded-size bucket (the ``shelf`` column),
and a candidate pair only records that its two documents are needed and that their buckets must be compared. ``tasks``
limits the number of files in each intermediate table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.count_min import CountMinSketch, Estimator
from lorehouse.llm.joining import salted_join
from lorehouse.llm.minhash import NUM_PERMUTATIONS, JaccardSimilarity
from lorehouse.llm.tasks import Batches, map_batches, rebatch_by_key
from lorehouse.llm.words import concat_ranges, mix64, split_by_cost
from lorehouse.sources.scratch import materialize

DOCUMENTS_PER_BLOCK = 4_096
DOCUMENTS_PER_SLICE = 512
SHINGLES_PER_BUCKET = 1 << 18
# Approximate maximum number of probes sampled from a multi-slice posting list in the first pass.
INITIAL_PROBES = 32

_PAIRS_PER_BATCH = 100_000
_FINGERPRINT_LOW_BIT_MASK = np.uint64(0x1111_1111_1111_1111)
_INDEX_SCHEMA = "doc_id long, n_shingles long, home long, marks binary, prefix array<struct<list: long, length: long>>"
_CANDIDATE_ARROW_SCHEMA = pa.schema(
    {"shelf": pa.int64(), "doc_id": pa.int64(), "other_shelf": pa.int64()}
)


def build_index(
    signatures: DataFrame, row_count: int, similarity: JaccardSimilarity
) -> DataFrame:
    """Index ``(doc_id, n_shingles, signature)`` rows, keeping documents that may share a list in their ``prefix``.

    Posting list lengths are estimated with a count-min sketch, so single-document lists are dropped without being
    shuffled. ``home`` is a bucketing key: a posting list that near-duplicates usually have in common.
    """
    block = F.pmod(
        F.xxhash64("doc_id"), max(math.ceil(row_count / DOCUMENTS_PER_BLOCK), 1)
    )
    blocks = signatures.select(
        "doc_id", "n_shingles", "signature", block.alias("block")
    )
    sketch = CountMinSketch(row_count * NUM_PERMUTATIONS)
    return sketch.apply(
        blocks, _hash_posting_keys, partial(_index_block, similarity), _INDEX_SCHEMA
    )


def build_initial_tiles(index: DataFrame, tasks: int) -> DataFrame:
    """Build tiles that fully cover single-slice posting lists and probe longer lists with a sample of their members."""
    postings = _assign_buckets(index, F.col("home"), tasks).select(
        "*", F.inline("prefix")
    )
    num_slices = _slice_count(F.col("length") / DOCUMENTS_PER_SLICE)
    is_probed = (num_slices == 1) | (
        _slice_index(num_slices * (DOCUMENTS_PER_SLICE // INITIAL_PROBES)) == 0
    )
    layout = {
        "component": F.col("doc_id"),
        "rows": F.lit(1),
        "columns": num_slices,
        "own_row": F.when(is_probed, 0),
    }
    return _assign_tiles(postings.withColumns(layout))


def filter_long_posting_lists(index: DataFrame) -> DataFrame:
    """Keep only the posting lists that :func:`build_initial_tiles` does not fully cover."""
    long_lists = F.filter(
        "prefix", lambda posting: posting["length"] > DOCUMENTS_PER_SLICE
    )
    return index.withColumn("prefix", long_lists).where(F.size("prefix") > 0)


def find_unresolved_lists(index: DataFrame) -> DataFrame:
    """Return posting lists that span several components; ``strays`` counts members outside the largest, ``main``."""
    component_counts = (
        index.select("component", F.inline("prefix"))
        .groupBy("list", "component")
        .count()
    )
    list_stats = component_counts.groupBy("list").agg(
        F.sum("count").alias("group_size"),
        F.max_by("component", "count").alias("main"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    return list_stats.where("strays > 0")


def build_remaining_tiles(
    index: DataFrame, unresolved_lists: DataFrame, tasks: int
) -> DataFrame:
    """Build tiles that compare each document outside a list's main component with every member of that list.

    ``unresolved_lists`` comes from :func:`find_unresolved_lists`. Documents are bucketed by the main component of their
    longest list and by whether they belong to that component.
    """
    memberships = salted_join(
        index.select("doc_id", F.inline("prefix")),
        unresolved_lists,
        "list",
        spread_by="doc_id",
    )
    nearest = memberships.groupBy("doc_id").agg(
        F.max_by("main", F.struct("group_size", "main")).alias("nearest")
    )
    index = materialize(index.join(nearest, "doc_id").coalesce(tasks))
    group_key = F.xxhash64("nearest", F.col("component") == F.col("nearest"))
    postings = (
        _assign_buckets(index, group_key, tasks)
        .select("*", F.inline("prefix"))
        .drop("prefix")
    )
    num_rows = _slice_count(F.col("strays") / DOCUMENTS_PER_SLICE)
    layout = {
        "rows": num_rows,
        "columns": _slice_count(F.col("group_size") / DOCUMENTS_PER_SLICE),
        "own_row": F.when(F.col("component") != F.col("main"), _slice_index(num_rows)),
    }
    return _assign_tiles(
        salted_join(postings, unresolved_lists, "list", spread_by="doc_id").withColumns(
            layout
        )
    )


def needed_comparisons(
    tiles: DataFrame, similarity: JaccardSimilarity, tasks: int
) -> DataFrame:
    """Count signature collisions in ``tiles`` and return each ``doc_id`` that a bucket-pair ``comparison`` needs."""
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    hits = map_batches(
        sorted_tiles,
        partial(_count_collisions, similarity),
        "shelf long, doc_id long, other_shelf long",
    )
    hits = materialize(hits.distinct().coalesce(tasks))
    candidates = (
        hits.select("shelf", "doc_id")
        .dropna()
        .join(hits.select("shelf", "other_shelf").dropna(), "shelf")
    )
    comparison_id = F.xxhash64(
        F.least("shelf", "other_shelf"), F.greatest("shelf", "other_shelf")
    )
    return candidates.select(comparison_id.alias("comparison"), "doc_id")


def _assign_buckets(index: DataFrame, group_key: Column, tasks: int) -> DataFrame:
    """Assign one bucket (``shelf``) per ``group_key``, splitting groups with too many documents or shingles."""
    index = index.withColumn("family", group_key)
    load_factor = F.greatest(
        F.count("*") / DOCUMENTS_PER_SLICE, F.sum("n_shingles") / SHINGLES_PER_BUCKET
    )
    sizes = index.groupBy("family").agg(
        F.count("*").alias("group_size"), _slice_count(load_factor).alias("shelves")
    )
    oversized_groups = materialize(sizes.where("shelves > 1").coalesce(tasks))
    with_sizes = salted_join(
        index, oversized_groups, "family", spread_by="doc_id", how="left"
    )
    return with_sizes.withColumn(
        "shelf", F.xxhash64("family", _slice_index(F.col("shelves")))
    ).drop("group_size")


def _slice_count(load_factor: Column) -> Column:
    """Round up to a power of two, so that a list's first slice aligns with the first buckets of its groups."""
    return F.pow(2, F.ceil(F.log2(F.greatest(load_factor, F.lit(1))))).cast("long")


def _slice_index(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_slices)


def _assign_tiles(postings: DataFrame) -> DataFrame:
    """Tile each list as ``rows`` by ``columns``, replicating members down their column and probes along ``own_row``."""
    is_probe = F.equal_null("row", "own_row")
    own_column = _slice_index(F.col("columns"))
    columns = F.when(is_probe, F.sequence(F.lit(0), F.col("columns") - 1)).otherwise(
        F.array(own_column)
    )
    exploded = postings.withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))
    )
    return exploded.withColumn("column", F.explode(columns)).select(
        F.xxhash64("list", "row", "column").alias("tile"),
        is_probe.alias("is_probe"),
        (F.col("column") == own_column).alias("is_member"),
        F.isnotnull("own_row").alias("is_probed"),
        *("doc_id", "component", "n_shingles", "shelf", "marks"),
    )


def _posting_keys(block: pa.Table) -> np.ndarray:
    """Pack each signature coordinate and its value into a 64-bit key, with one row per document."""
    values = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint32).reshape(
        -1, NUM_PERMUTATIONS
    )
    return np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << np.uint64(32) | values


def _hash_posting_keys(block: pa.Table) -> np.ndarray:
    return mix64(_posting_keys(block).ravel())


def _index_block(
    similarity: JaccardSimilarity, block: pa.Table, estimate: Estimator
) -> pa.Table:
    keys = _posting_keys(block)
    rows = np.arange(len(block))
    lengths = estimate(mix64(keys.ravel())).reshape(keys.shape)
    shortest = np.argsort(lengths, axis=1, kind="stable")[
        :, : NUM_PERMUTATIONS - similarity.match_threshold + 1
    ]
    prefix = keys[rows[:, None], shortest].view(np.int64)
    prefix_lengths = lengths[rows[:, None], shortest]
    is_shared = prefix_lengths > 1
    postings = pa.StructArray.from_arrays(
        [prefix[is_shared], prefix_lengths[is_shared]], ["list", "length"]
    )
    offsets = np.concatenate(([0], np.cumsum(is_shared.sum(axis=1)))).astype(np.int32)

    # Pick the first list about as long as the document's duplicate cluster. The choice does not affect the matches.
    cluster_size = prefix_lengths[:, -1:]
    bucket_key_idx = np.argmax(
        (2 * lengths > cluster_size) & (lengths < 2 * cluster_size), axis=1
    )
    # Keep four bits per coordinate. Different values may collide, so matches can be overcounted but never undercounted.
    fingerprints = keys.astype(np.uint8) & 15
    index_columns = {
        "doc_id": block["doc_id"],
        "n_shingles": block["n_shingles"],
        "home": keys[rows, bucket_key_idx].view(np.int64),
        "marks": [
            row.tobytes() for row in fingerprints[:, ::2] << 4 | fingerprints[:, 1::2]
        ],
        "prefix": pa.ListArray.from_arrays(offsets, postings),
    }
    return pa.table(index_columns).filter(is_shared.any(axis=1))


def _count_collisions(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    """Yield ``(shelf, doc_id)`` and ``(shelf, other_shelf)`` rows for the pairs that reach the match threshold."""
    threshold = similarity.match_threshold
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = np.frombuffer(
            b"".join(batch["marks"].to_pylist()), np.uint64
        ).reshape(len(batch), -1)
        buckets, bucket_idx = np.unique(batch["shelf"].to_numpy(), return_inverse=True)
        is_candidate = np.zeros(len(batch), bool)
        bucket_pairs = np.empty(0, np.int64)
        for left, right in _iter_candidate_pairs(batch, similarity):
            diff_bits = fingerprints[left] ^ fingerprints[right]
            diff_bits |= diff_bits >> np.uint64(1)
            diff_bits |= diff_bits >> np.uint64(2)
            is_match = (
                NUM_PERMUTATIONS
                - np.bitwise_count(diff_bits & _FINGERPRINT_LOW_BIT_MASK).sum(axis=1)
                >= threshold
            )
            pairs = np.stack([left[is_match], right[is_match]])
            is_candidate[pairs] = True
            bucket_pairs = np.union1d(
                bucket_pairs, bucket_idx[pairs] * len(buckets) + bucket_idx[pairs[::-1]]
            )
        docs, (src, dst) = batch.filter(is_candidate), np.divmod(
            bucket_pairs, len(buckets)
        )
        yield pa.record_batch(
            [docs["shelf"], docs["doc_id"], pa.nulls(len(docs))],
            schema=_CANDIDATE_ARROW_SCHEMA,
        )
        yield pa.record_batch(
            [buckets[src], pa.nulls(len(bucket_pairs)), buckets[dst]],
            schema=_CANDIDATE_ARROW_SCHEMA,
        )


def _iter_candidate_pairs(
    batch: pa.RecordBatch, similarity: JaccardSimilarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of each tile's unique probe-member pairs that are unconnected and pass the length filter."""
    doc_id, component, size, is_probe, is_member, is_probed = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in (
            "doc_id",
            "component",
            "n_shingles",
            "is_probe",
            "is_member",
            "is_probed",
        )
    )
    _, tile_starts, tile_idx, tile_sizes = np.unique_all(batch["tile"].to_numpy())
    probes = np.flatnonzero(is_probe)
    for chunk in split_by_cost(tile_sizes[tile_idx[probes]], _PAIRS_PER_BATCH):
        tiles = tile_idx[probes[chunk]]
        left = np.repeat(probes[chunk], tile_sizes[tiles])
        right = concat_ranges(tile_starts[tiles], tile_sizes[tiles])
        mask = is_member[right] & (component[left] != component[right])
        mask &= ~is_probed[right] | (doc_id[left] < doc_id[right])
        mask &= 100 * np.minimum(
            size[left], size[right]
        ) >= similarity.percent * np.maximum(size[left], size[right])
        yield left[mask], right[mask]
