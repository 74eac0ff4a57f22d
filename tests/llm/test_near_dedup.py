"""Tests for near-duplicate detection, checked against brute-force pairwise comparison."""

from unittest import mock

import pytest

from lorehouse.llm import crosscheck, near_dedup, queries
from lorehouse.llm.minhash import JaccardSimilarity
from lorehouse.llm.near_dedup import mark_near_duplicates
from lorehouse.llm.signature_join import needed_comparisons
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    find_components_brute_force,
    make_documents_df,
    get_shingles,
)


def assert_matches_brute_force(spark, texts, shingle_size):
    expected = [
        (
            doc_id,
            len(get_shingles(text, shingle_size)),
            component_id,
            doc_id == component_id,
        )
        for doc_id, (text, component_id) in enumerate(
            zip(texts, find_components_brute_force(texts, shingle_size))
        )
    ]
    assert (
        collect_sorted_rows(
            mark_near_duplicates(
                make_documents_df(spark, texts), JaccardSimilarity(shingle_size)
            )
        )
        == expected
    )


@pytest.mark.parametrize("size", [2, 5])
def test_handles_transitive_matches_borderline_pairs_and_edge_cases(
    spark, prose, large_cluster, size
):
    base_words = prose.words(300)
    long_doc_words = prose.words(30_000)
    texts = [" ".join(base_words[start : start + 100]) for start in range(0, 200, 8)]
    for num_extra_words in (10, 11) * 20:
        words = prose.words(40 + size - 1 + num_extra_words)
        texts += [" ".join(words), " ".join(words[:-num_extra_words])]
    texts += [
        " ".join(long_doc_words),
        prose.edited(long_doc_words, 100),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += ["One", "É", "é", "a b a b a b", "A B\na b a b a b"]
    prose.shuffle(texts)
    assert_matches_brute_force(spark, texts, size)


def test_large_component_with_outliers_matches_brute_force_without_pair_explosion(
    spark, prose, monkeypatch
):
    original = prose.words(60)
    texts = [
        prose.edited(original, prose.choice([1, 1, 1, 2, 3, 4])) for _ in range(1_500)
    ]
    monkeypatch.setattr(near_dedup, "MAX_BROADCAST_ROWS", 0)
    with mock.patch.object(
        near_dedup, "needed_comparisons", wraps=needed_comparisons
    ) as comparisons_spy:
        assert_matches_brute_force(spark, texts, 2)
    rows_per_pass = [
        needed_comparisons(*call.args).count()
        for call in comparisons_spy.call_args_list
    ]
    assert len(rows_per_pass) == 2 and max(rows_per_pass) < 50 * len(texts)


def test_handles_duplicate_rows_and_null_ids(spark, prose):
    text = prose.text(100)
    docs_df = make_documents_df(
        spark, [text, text, f"{text} more", text, "alone"], [4, 4, 9, None, None]
    )
    assert collect_sorted_rows(
        mark_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == [
        *[(None, None, True)] * 2,
        *[(4, 4, True)] * 2,
        (9, 4, False),
    ]


def test_handles_empty_input(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_rejects_similarity_threshold_too_low_for_minhash():
    assert JaccardSimilarity(percent=100).match_threshold == 128
    with pytest.raises(ValueError, match="cannot find"):
        JaccardSimilarity(percent=5)


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_dedup(spark, sample_dir),
        sample_dir,
        crosscheck.NEAR_DUPLICATES_SQL,
    )
