"""Tests for the shared helpers: tokenization, delta encoding, the count-min sketch and joins."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lorehouse.llm import joining
from lorehouse.llm.count_min import CountMinSketch
from lorehouse.llm.merge_tree import argsort_keys
from lorehouse.llm.packing import pack_deltas, unpack_deltas
from lorehouse.llm.tasks import rebatch_by_key
from lorehouse.llm.words import TokenizedTexts, mix64, window_hashes
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_documents_df, words_of


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab \t\n\v\f\r\x1c é")), st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, window_size):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    word_lists = [words_of(text) for text in texts]
    windows = [
        tuple(words[i : i + window_size])
        for words in word_lists
        for i in range(len(words) - window_size + 1)
    ]
    hashes = window_hashes(tokenized.hashes(), window_size)[
        tokenized.window_starts(window_size)
    ]
    assert tokenized.counts.tolist() == [len(words) for words in word_lists]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_delta_encoding_round_trip(values):
    assert unpack_deltas(pack_deltas(np.array(values, np.int64))).tolist() == values


def test_argsort_keys_breaks_ties_on_key_suffix():
    assert argsort_keys(np.array([5, 5, 1, 5]), np.array([2, 1, 9, 2])).tolist() == [
        2,
        1,
        0,
        3,
    ]


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1], [1, 2, 3], [3, 4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1, 1, 1, 2],
        [3, 3],
        [4],
    ]


def test_count_min_sketch_never_underestimates_and_rarely_overestimates(spark):
    df = spark.range(30_000).selectExpr(
        "id % 7 AS block", "if(id % 3 = 0, -1, id % 27000) AS item"
    )
    true_counts = Counter(item for (item,) in collect_sorted_rows(df, "item"))

    def hash_items(block):
        return mix64(block["item"].to_numpy().view(np.uint64))

    def estimate_counts(block, estimate):
        return pa.table(
            {"item": block["item"], "estimate": estimate(hash_items(block))}
        )

    for expected_items, max_overestimate_rate in (
        (100, 1.0),
        (20_000, 0.02),
        (5_000_000, 0.001),
    ):
        estimates_df = CountMinSketch(expected_items).apply(
            df, hash_items, estimate_counts, "item long, estimate long"
        )
        actual = collect_sorted_rows(estimates_df.distinct())
        assert len(actual) == len(true_counts) and all(
            estimate >= true_counts[item] for item, estimate in actual
        )
        assert (
            np.mean([estimate > true_counts[item] for item, estimate in actual])
            <= max_overestimate_rate
        )


def test_saturated_key_filter_does_not_change_results(
    spark, large_cluster, monkeypatch
):
    docs_df = make_documents_df(spark, ["text"] * 1_001, [*range(1_000), None])
    expected = collect_sorted_rows(docs_df.where("doc_id % 4 != 0 OR doc_id IS NULL"))
    excluded_df = docs_df.where("doc_id % 4 = 0")
    monkeypatch.setattr("lorehouse.operators.key_filter.FILTER_BITS", 2)
    assert (
        collect_sorted_rows(joining.exclude_documents(docs_df, excluded_df)) == expected
    )


def test_salted_join_spreads_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    group_sizes_df = df.groupBy("key").agg(F.count("*").alias("group_size"))
    joined_df = joining.salted_join(
        df, group_sizes_df, "key", spread_by="id"
    ).withColumn("task", F.spark_partition_id())
    hot_rows_per_task = Counter(
        row.task for row in joined_df.collect() if row.group_size == 10_000
    )
    assert (
        joined_df.count() == 30_000
        and hot_rows_per_task.total() == 10_000
        and max(hot_rows_per_task.values()) < 3_000
    )
