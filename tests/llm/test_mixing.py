"""Tests for source mixing: target sizes, optimality of the sampling rates and bounds on copy counts."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from lorehouse.llm import queries
from lorehouse.llm.mixing import document_sizes, plan_mix, resample_documents
from lorehouse.sources.scratch import materialize
from tests.comparing import as_on_a_large_cluster, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_physical_plan,
    read_stored_rows,
    words_of,
)


def make_corpus_df(spark, rows):
    return make_df(spark, "doc_id long, source string, text string", rows)


def compute_exact_targets(sizes):
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(
            sorted(sizes, key=lambda source: (source is None, source))
        )
    }
    capped = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()),
            sum(weights[source] for source in sizes.keys() - capped),
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes.keys() - capped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {
                source: float(capped.get(source, scale * weights[source]))
                for source in sizes
            }
        capped |= newly_capped


def assert_balanced(rows, plan_rows):
    sizes = Counter()
    plans_by_source = defaultdict(list)
    for (_, source, text), plan in zip(rows, sorted(plan_rows), strict=True):
        assert (
            plan.size == len(words_of(text))
            and math.floor(plan.rate) <= plan.copies <= math.ceil(plan.rate) <= 3
        )
        sizes[source] += plan.size
        plans_by_source[source].append(plan)
    for source, target in compute_exact_targets(sizes).items():
        plans = plans_by_source[source]
        assert all(
            plan.source_size == sizes[source] and plan.target == pytest.approx(target)
            for plan in plans
        )
        assert sum(plan.rate * plan.size for plan in plans) == pytest.approx(
            target, abs=0.51
        )
        assert (
            abs(sum(plan.copies * plan.size for plan in plans) - target)
            <= max(plan.size for plan in plans) / 2 + 1
        )
        tilts = [
            math.log(plan.rate) / plan.size for plan in plans if 1e-300 < plan.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_plan_handles_skewed_sources_capped_sources_and_edge_cases(
    spark, prose, large_cluster
):
    sources = (
        ["hot"] * 900 + ["Zebra", "apple", "é", "🌙", "￿", "", None] * 60 + ["tiny"]
    )
    texts = ["w " * int(prose.lognormvariate(3, 1)) for _ in sources]
    pairs = [
        *zip(sources, texts),
        *(("odd", text) for text in EDGE_CASE_TEXTS),
        ("blank", None),
        ("apple", "w " * 9_000),
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    plan_rows = queries.plan_source_mix(make_corpus_df(spark, rows)).collect()
    assert_balanced(rows, plan_rows)
    assert sorted(
        queries.plan_source_mix(
            make_corpus_df(spark, rows[::-1]).repartition(5)
        ).collect()
    ) == sorted(plan_rows)


def test_sample_mix_is_balanced(spark, sample_dir):
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    ]
    plan_rows = queries.source_mix(spark, sample_dir).collect()
    assert_balanced(rows, plan_rows)
    assert all(plan.taken == plan.copies * plan.size for plan in plan_rows)


def test_small_source_copy_counts_round_towards_target(spark):
    docs_df = make_corpus_df(spark, [(1, "a", "w " * 100), (2, "a", "w " * 60)])
    plan_df = plan_mix(
        document_sizes(docs_df),
        make_df(spark, "source string, weight double", [("a", 1.0)]),
        share=0.53,
    )
    assert collect_sorted_rows(plan_df, "doc_id", "copies") == [(1, 1), (2, 0)]


def test_resampling_matches_plan_with_and_without_shuffle(spark, prose):
    pairs = [("hot", "w w w")] * 700 + [
        (prose.choice(["a", "b", None]), "w " * prose.randrange(9)) for _ in range(900)
    ]
    docs_df = materialize(
        make_corpus_df(spark, [(doc_id, *pair) for doc_id, pair in enumerate(pairs)])
    )
    plan_df = materialize(queries.plan_source_mix(docs_df))
    expected = [
        (doc_id, i + 1)
        for doc_id, copies in collect_sorted_rows(plan_df, "doc_id", "copies")
        for i in range(copies)
    ]
    mixed_df = resample_documents(docs_df, plan_df)
    assert collect_sorted_rows(
        mixed_df, "doc_id", "copy"
    ) == expected and "hashpartitioning" not in get_physical_plan(mixed_df)
    with as_on_a_large_cluster(spark):
        assert (
            collect_sorted_rows(
                resample_documents(docs_df, queries.plan_source_mix(docs_df)),
                "doc_id",
                "copy",
            )
            == expected
        )


def test_handles_custom_weights_duplicate_rows_and_null_ids(spark):
    docs_df = make_corpus_df(
        spark,
        [
            (1, "a", "x y"),
            (1, "a", "x y"),
            (None, "a", "z"),
            (2, "unweighted", "x"),
            (3, "b", "x"),
        ],
    )
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("a", 1.0), ("b", None), ("absent", 5.0)],
    )
    mixed_df = resample_documents(
        docs_df, plan_mix(document_sizes(docs_df), weights_df, share=10, max_repeats=2)
    )
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    assert collect_sorted_rows(mixed_df, "doc_id", "copy") == [
        (None, 1),
        (None, 2),
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
    ]
