"""Exact deduplication by progressive candidate filtering, using only DataFrame functions.

Texts are compared after collapsing each whitespace run to one space; null text is treated as empty. Candidates are
narrowed first by length and then by prefix hash, and only the remaining documents are read again and hashed in full.
A document in a singleton group at any stage has no duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.joining import salted_join
from lorehouse.llm.texts import collapse_whitespace
from lorehouse.operators.key_filter import BloomFilter
from lorehouse.sources.scratch import materialize

PREFIX_CHARS = 256


def mark_exact_duplicates(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and any ``extra_cols`` for each input row.

    ``extra_cols`` are expressions over the columns of ``docs``, evaluated during the scan to avoid shuffling text.

    ``keep_id`` is the lowest id with the same text and is null only if all such ids are null. Rows with the same id and
    text each count toward ``group_size`` and get the same result. Other columns are ignored. Empty input produces an
    empty result.
    """
    candidate_filter = _build_candidate_filter(docs)
    projection = [
        "doc_id",
        F.struct(
            "doc_id", *[expr.alias(name) for name, expr in extra_cols.items()]
        ).alias("row"),
    ]
    candidates = materialize(
        candidate_filter.possible(docs).select(
            *projection, _text_digest().alias("digest")
        )
    )
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    grouped_docs = salted_join(
        candidates, materialize(groups), "digest", spread_by="doc_id"
    ).drop("digest")
    unique_docs = candidate_filter.excluded(docs).select(
        *projection, F.col("doc_id").alias("keep_id"), F.expr("1L AS group_size")
    )
    output_cols = [
        "doc_id",
        "keep_id",
        "group_size",
        F.equal_null("doc_id", "keep_id").alias("kept"),
    ]
    return unique_docs.unionByName(grouped_docs).select(
        *output_cols, *[F.col("row")[name].alias(name) for name in extra_cols]
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping one row with the lowest ``doc_id`` (nulls last) and preserving all columns."""
    candidate_filter = _build_candidate_filter(docs)
    first_row = F.min_by(
        F.struct("*"), F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    )
    deduplicated = (
        candidate_filter.possible(docs)
        .groupBy(_text_digest())
        .agg(first_row.alias("row"))
    )
    return candidate_filter.excluded(docs).union(deduplicated.select("row.*"))


def _build_candidate_filter(docs: DataFrame) -> BloomFilter:
    """Build a Bloom filter over the ids of documents that share both length and prefix with another document."""
    normalized = docs.select("doc_id", collapse_whitespace("text").alias("text"))
    length = F.octet_length("text")
    prefix_hash = F.xxhash64(length, F.substring("text", 1, PREFIX_CHARS))
    candidates = materialize(
        normalized.select(
            "doc_id", length.alias("length"), prefix_hash.alias("length_and_opening")
        )
    )
    for key in ("length", "length_and_opening"):
        duplicate_keys = candidates.groupBy(key).count().where("count > 1")
        candidates = BloomFilter.of(duplicate_keys, [key]).stored().possible(candidates)
    return BloomFilter.of(candidates, ["doc_id"]).stored()


def _text_digest() -> Column:
    return F.unhex(F.sha2(collapse_whitespace("text"), 256))
