"""Tests for benchmark overlap detection, checked against a brute-force sliding-window search."""

import re
from itertools import combinations, product

import pytest

from lorehouse.llm import decontamination, queries
from lorehouse.llm.decontamination import (
    SEED_MASKS,
    MIN_MATCHES,
    MAX_SUBSTITUTIONS,
    find_benchmark_overlaps,
    mark_contaminated,
)
from lorehouse.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    get_physical_plan,
    read_stored_rows,
)


def make_benchmark_df(spark, texts):
    return make_df(spark, "item_id long, text string", enumerate(texts))


def has_overlap_brute_force(doc, item):
    required_matches = min(max(len(item), decontamination.MIN_ITEM_TOKENS), MIN_MATCHES)
    window_size = MIN_MATCHES + MAX_SUBSTITUTIONS
    for offset in range(-len(item), len(doc)):
        matches = [
            0 <= offset + i < len(doc) and doc[offset + i] == token
            for i, token in enumerate(item)
        ]
        if any(
            sum(matches[i : i + window_size]) >= required_matches
            for i in range(len(item))
        ):
            return True
    return doc == item


def test_seed_masks_cover_all_substitution_positions():
    for count in range(MAX_SUBSTITUTIONS + 1):
        for positions in combinations(range(MIN_MATCHES + count), count):
            overlap = "".join(
                "0" if i in positions else "1" for i in range(MIN_MATCHES + count)
            )
            assert any(
                re.search(mask.replace("0", "."), overlap) for mask in SEED_MASKS
            ), overlap


def test_multi_block_benchmark_matches_brute_force(spark, prose, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 200)
    items = [
        prose.choices("abc", k=length)
        for length in (3, 7, 8, 10, 13, 14, 17, 25, 30, 40, 40)
    ]
    docs = [prose.choices("abc", k=prose.randrange(60)) for _ in range(300)] + items
    pairs = product(range(len(docs)), range(len(items)))
    expected = [
        (doc_id, item_id)
        for doc_id, item_id in pairs
        if has_overlap_brute_force(docs[doc_id], items[item_id])
    ]
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, [*map(" ".join, docs)]),
        make_benchmark_df(spark, map(" ".join, items)),
    )
    assert (
        len(expected) > 50
        and collect_sorted_rows(overlaps_df, "doc_id", "item_id") == expected
    )


def test_detects_obfuscated_passages_and_ignores_short_quotes(spark, prose):
    item = ["straße", *prose.words(29)]
    reworded = [word if i % 5 else "other" for i, word in enumerate(item)]
    contaminated_texts = [
        f"{prose.text(20_000)} {' '.join(item)}",
        "-\n".join(item).upper(),
        " ".join(reworded),
    ]
    clean_texts = [
        " ".join(item[:12]),
        " ".join(item[12:24]),
        " ".join(reversed(item)),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_benchmark_df(
        spark, [None, "", "one", " ".join(item), " ".join(item)]
    )
    docs_df = make_documents_df(
        spark,
        [
            *contaminated_texts,
            contaminated_texts[1],
            contaminated_texts[1],
            *clean_texts,
        ],
        [0, 1, 2, 1, None, *range(3, 99)],
    )
    assert collect_sorted_rows(
        mark_contaminated(docs_df, benchmark_df).where("contaminated")
    ) == [
        (0, True, 1, 3, 30),
        *[(1, True, 1, 3, 30)] * 2,
        (2, True, 1, 3, 24),
        # These two documents consist entirely of the benchmark item "one".
        (10, True, 1, 2, 1),
        (11, True, 1, 2, 1),
    ]
    assert collect_sorted_rows(
        find_benchmark_overlaps(docs_df, benchmark_df).where("doc_id = 0")
    ) == [(0, 3, 30, 20_000, 20_029)]


def test_short_items_match_only_whole_lines(spark):
    # The questions are synthetic test data.
    benchmark_df = make_benchmark_df(
        spark, ["Who built the mill?", "who built the mill", "?!"]
    )
    contaminated_texts = [
        "WHO built the mill",
        "Quiz\r\n\r\n- Who built the mill?\r\nNobody",
        "Quiz\nWho built\nthe mill?",
    ]
    clean_texts = [
        "Ask who built the mill",
        "who built the mill first",
        "who built",
        "the mill",
        "?!",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(spark, [*contaminated_texts, *clean_texts])
    expected = [
        (doc_id, item_id, 4, start, start + 3)
        for doc_id, start in enumerate([0, 1, 1])
        for item_id in (0, 1)
    ]
    assert (
        collect_sorted_rows(find_benchmark_overlaps(docs_df, benchmark_df)) == expected
    )
    assert collect_sorted_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(docs_df.where("doc_id > 2"))


@pytest.mark.parametrize("first", ["一", "ก"], ids=["Han", "Thai"])
def test_scripts_without_spaces_match_at_character_level(spark, first):
    # The texts are synthetic, built from consecutive code points.
    chars = "".join(chr(ord(first) + i) for i in range(30))
    item, filler = chars[:20], chars[20:]
    texts = [
        filler + item + filler,
        filler + item[:9] + filler[0] + item[10:],
        filler + item[:12] + filler,
    ]
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, texts), make_benchmark_df(spark, [item])
    )
    assert collect_sorted_rows(overlaps_df) == [(0, 0, 20, 10, 29), (1, 0, 19, 10, 29)]


@pytest.mark.parametrize(
    "block_bytes", [200, 2_000], ids=["several blocks", "one block"]
)
def test_drop_contaminated_filters_by_text_not_doc_id(
    spark, prose, large_cluster, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    items = [prose.text(20) for _ in range(3)]
    docs_df = materialize(
        make_documents_df(
            spark,
            [*items, prose.text(20), *EDGE_CASE_TEXTS],
            [None, 1, 2, 2, None, *range(3, 99)],
        )
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark, items)
    )
    assert clean_df.dtypes == docs_df.dtypes and collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(docs_df) if row[1] not in items
    ]
    assert ("Exchange" in get_physical_plan(clean_df)) == (block_bytes == 200)


def test_handles_empty_tables(spark):
    marked_df = mark_contaminated(
        make_documents_df(spark, ["a b c d e f"]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(marked_df) == [(0, False, 0, None, 0)]
    assert (
        mark_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, ["a"])
        ).collect()
        == []
    )


def test_sample_data_contamination_matches_substring_search(spark, sample_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    items = [normalize_text(row) for row in read_stored_rows(sample_dir, "benchmark")]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_stored_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id,)
        for doc_id, text in texts.items()
        if any(item in text for item in items)
    ]
    assert (
        expected
        and collect_sorted_rows(
            queries.decontamination(spark, sample_dir).where("contaminated"), "doc_id"
        )
        == expected
    )
