"""Tests for substring deduplication, checked against a brute-force sliding-window scan."""

import pytest

from lorehouse.llm import crosscheck, merge_tree, queries, substring_dedup
from lorehouse.llm.substring_dedup import remove_repeated_passages
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    words_of,
)


def deduplicate_brute_force(texts, window_size):
    seen = set()
    for words in map(words_of, texts):
        removed_indices = set()
        for i in range(len(words) - window_size + 1):
            if (ngram := tuple(words[i : i + window_size])) in seen:
                removed_indices.update(range(i, i + window_size))
            seen.add(ngram)
        yield [word for i, word in enumerate(words) if i not in removed_indices], len(
            words
        ), len(removed_indices)


@pytest.mark.parametrize("window, fan_out", [(1, 100), (3, 6), (20, 3)])
def test_matches_brute_force_with_many_blocks_and_up_to_three_merge_levels(
    spark, prose, monkeypatch, window, fan_out
):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(merge_tree, "KEYS_PER_STRIPE", 4_000)
    monkeypatch.setattr(merge_tree, "MAX_FAN_OUT", fan_out)
    boilerplate = prose.text(60)
    quote = prose.words(20)
    texts = [f"{prose.text(30)}\n{boilerplate} {prose.text(5)}" for _ in range(60)]
    texts += [" ".join(prose.choices("ab", k=200)) for _ in range(40)]
    texts += [
        " ".join(quote),
        "\n".join(quote),
        " ".join(quote[:19]),
        quote[19],
        "la " * 50_000,
        *EDGE_CASE_TEXTS,
    ]
    prose.shuffle(texts)
    rows = remove_repeated_passages(
        make_documents_df(spark, texts, range(-50, len(texts))), window
    ).collect()
    actual = [(words_of(row.text), row.n_words, row.n_removed) for row in sorted(rows)]
    assert actual == list(deduplicate_brute_force(texts, window))


def test_preserves_whitespace_and_deprioritizes_duplicate_and_null_ids(spark):
    docs_df = make_documents_df(
        spark, ["a b c", "a b c", " x\ta b\nc  y\n a b c", "x a b"], [1, 1, 2, None]
    )
    assert collect_sorted_rows(
        remove_repeated_passages(docs_df, 3), "doc_id", "text", "removed"
    ) == [
        (None, "", [(0, 3)]),
        (1, "", [(0, 3)]),
        (1, "a b c", []),
        (2, " x\ty\n ", [(1, 4), (5, 8)]),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_sample_matches_reference_sql_and_shuffles_texts_once(spark, sample_dir):
    result_df = queries.substring_dedup(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, crosscheck.SUBSTRING_DEDUP_SQL)
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)
