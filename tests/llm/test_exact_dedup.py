"""Tests for exact deduplication, checked against grouping by the full whitespace-normalized text."""

import re
from collections import defaultdict

from lorehouse.llm import crosscheck, exact_dedup, queries
from lorehouse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from lorehouse.llm.texts import collapse_whitespace
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_matches_sql, make_documents_df


def test_deduplicates_edge_case_texts_and_hot_key(spark, prose, large_cluster):
    prefix = prose.text(100)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a b",
        "a\t\n b",
        "a b ",
        "A b",
        f"{prefix} x",
        f"{prefix} y",
        *["hot  text"] * 700,
    ]
    texts += [prose.text(3) for _ in range(1_400)]
    prose.shuffle(texts)
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    docs_df = make_documents_df(spark, texts)
    assert collect_sorted_rows(
        mark_exact_duplicates(docs_df, digest=collapse_whitespace("text"))
    ) == sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0], text)
        for text, ids in groups.items()
        for doc_id in ids
    )
    deduped_df = drop_exact_duplicates(docs_df)
    keep_ids = {ids[0] for ids in groups.values()}
    assert deduped_df.columns == docs_df.columns and collect_sorted_rows(
        deduped_df
    ) == [row for row in collect_sorted_rows(docs_df) if row[0] in keep_ids]


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark, prose):
    prefix = prose.text(100)
    docs_df = make_documents_df(
        spark, [f"{prefix} x", f"{prefix}\n\ny", f"{prefix} xy", f"x {prefix}"]
    )
    assert collect_sorted_rows(
        exact_dedup._build_candidate_filter(docs_df).possible(docs_df), "doc_id"
    ) == [(0,), (1,)]


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents_df(spark, ["a", "a", "a", "b"], [5, 5, None, None])
    marked_df = mark_exact_duplicates(docs_df, text=collapse_whitespace("text"))
    assert collect_sorted_rows(
        marked_df, "doc_id", "text", "keep_id", "group_size", "kept"
    ) == [
        (None, "a", 5, 3, False),
        (None, "b", None, 1, True),
        *[(5, "a", 5, 3, True)] * 2,
    ]
    assert collect_sorted_rows(drop_exact_duplicates(docs_df), "doc_id", "text") == [
        (None, "b"),
        (5, "a"),
    ]


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir),
        sample_dir,
        crosscheck.EXACT_DUPLICATES_SQL,
    )
