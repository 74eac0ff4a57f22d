"""Near-duplicate detection: cluster documents with overlapping word shingles into connected components.

Documents with identical shingle sets are reduced to one representative. :mod:`signature_join` generates candidates, and
every match is verified on the full sets. There are two passes. The first resolves all short posting lists and connects
most members of each large duplicate cluster in linear time. The second revisits the long posting lists and compares
only the still-unconnected documents against the rest, so no list is truncated and no match is dropped.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.joining import salted_join, exclude_documents
from lorehouse.llm.minhash import JaccardSimilarity, compute_signatures
from lorehouse.llm.signature_join import (
    build_index,
    build_initial_tiles,
    needed_comparisons,
    filter_long_posting_lists,
    build_remaining_tiles,
    find_unresolved_lists,
)
from lorehouse.llm.tasks import Batches, map_batches, split_batches, rebatch_by_key
from lorehouse.llm.texts import select_id_and_text
from lorehouse.llm.words import run_starts
from lorehouse.operators.components import connected_components
from lorehouse.operators.key_filter import BloomFilter
from lorehouse.sources.scratch import materialize, materialize_measured

# Broadcast up to this many (document, comparison) rows to avoid one shuffle of the candidate texts.
MAX_BROADCAST_ROWS = 1_000_000
# Shuffle partitions are sized for texts. Narrow intermediate tables need fewer partitions to avoid small files.
DOCUMENTS_PER_TASK = 20_000

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"


def mark_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A document with no words,
    a null text or a null id never matches and is always kept. Rows that share an id are treated as one document with
    the union of their matches. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    docs = select_id_and_text(docs)
    signatures, metrics = materialize_measured(
        map_batches(
            docs, partial(_compute_signature_batches, similarity), _SIGNATURE_SCHEMA
        ),
        count=F.count("*"),
    )
    num_partitions = max(
        metrics["count"] // DOCUMENTS_PER_TASK,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    unique_sets = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("group_size"),
        *[F.any_value(name).alias(name) for name in ("n_shingles", "signature")],
    )
    can_match = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    index = materialize(
        build_index(
            unique_sets.where(can_match), metrics["count"], similarity
        ).coalesce(num_partitions)
    )
    components = _find_components(docs, index, similarity, num_partitions)
    digest_components = _with_component(
        unique_sets.select("digest", "doc_id", "group_size"), components
    )
    digest_components = materialize(
        digest_components.select("digest", "group_size", "component").coalesce(
            num_partitions
        )
    )
    joined = salted_join(
        signatures.drop("signature"), digest_components, "digest", spread_by="doc_id"
    )
    component = F.when(can_match, F.col("component")).otherwise(F.col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.equal_null("doc_id", component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` marks as kept, with all columns unchanged."""
    return exclude_documents(
        docs, mark_near_duplicates(docs, similarity).where("NOT kept")
    )


def _find_components(
    docs: DataFrame,
    index: DataFrame,
    similarity: JaccardSimilarity,
    num_partitions: int,
) -> DataFrame:
    """Return the component ``root`` of every ``node`` with at least one edge."""
    edges = _verify_candidate_pairs(
        docs, build_initial_tiles(index, num_partitions), similarity, num_partitions
    )
    components = materialize(
        connected_components(edges, num_partitions).coalesce(num_partitions)
    )
    postings = materialize(
        _with_component(filter_long_posting_lists(index), components).coalesce(
            num_partitions
        )
    )
    unresolved, metrics = materialize_measured(
        find_unresolved_lists(postings).coalesce(num_partitions), count=F.count("*")
    )
    if not metrics["count"]:
        return components
    edges = _verify_candidate_pairs(
        docs,
        build_remaining_tiles(postings, unresolved, num_partitions),
        similarity,
        num_partitions,
    )
    return connected_components(edges.union(components), num_partitions)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _verify_candidate_pairs(
    docs: DataFrame,
    tiles: DataFrame,
    similarity: JaccardSimilarity,
    num_partitions: int,
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the components of verified matches, at most one per document and comparison."""
    candidates = needed_comparisons(tiles, similarity, num_partitions).coalesce(
        num_partitions
    )
    candidates, metrics = materialize_measured(candidates, count=F.count("*"))
    if metrics["count"] <= MAX_BROADCAST_ROWS:
        texts = docs.join(F.broadcast(candidates), "doc_id")
    else:
        texts = (
            BloomFilter.of(candidates, ["doc_id"])
            .possible(docs)
            .join(candidates, "doc_id")
        )
    partitioned = texts.repartition("comparison").sortWithinPartitions(
        "comparison", "doc_id"
    )
    return map_batches(
        partitioned, partial(_compare_candidates, similarity), "a long, b long"
    )


def _compute_signature_batches(
    similarity: JaccardSimilarity, batches: Batches
) -> Batches:
    for batch in split_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "signature": [
                    signature.tobytes()
                    for signature in compute_signatures(shingle_sets)
                ],
            }
        )


def _compare_candidates(similarity: JaccardSimilarity, batches: Batches) -> Batches:
    for batch in rebatch_by_key(split_batches(batches), "comparison"):
        shingle_sets, doc_ids = (
            similarity.shingle_sets(batch["text"]),
            batch["doc_id"].to_numpy(),
        )
        offsets = [
            *np.flatnonzero(run_starts(batch["comparison"].to_numpy())),
            len(batch),
        ]
        root_indices = [
            start + similarity.least_linked(shingle_sets[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        root_ids = doc_ids[np.concatenate(root_indices)]
        yield pa.record_batch({"a": doc_ids, "b": root_ids}).filter(doc_ids != root_ids)
