"""Learn a toxicity lexicon from labelled documents in any language.

Spark computes the per-class document frequency of each word and stem and selects those associated with the toxic class.
A logistic regression with an elastic-net penalty and non-negative weights then keeps the predictive terms and drops
those that only co-occur with them. Class weights are balanced, however rare toxic labels are, and a text that is
equally likely under both classes scores exactly the threshold.

Exact and near duplicates with the same label form a group that counts as one document, both in the frequencies and in
training. Terms from all group members are included.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.near_dedup import mark_near_duplicates
from lorehouse.llm.tasks import map_texts
from lorehouse.llm.texts import select_id_and_text
from lorehouse.llm.toxicity import (
    EXCEPTIONS,
    THRESHOLD,
    Lexicon,
    TermMatcher,
    normalize_text,
    length_factor,
)
from lorehouse.sources.scratch import materialize

STEM_LENGTHS = range(4, 9)
# A candidate term must be at least this many times as frequent in toxic documents as in clean ones.
MIN_LIFT = 8
# If more candidates than this occur in exactly the same toxic documents, they are treated as a duplicated passage.
MAX_COOCCURRING_TERMS = 4
L1_PENALTY = 0.02
L2_PENALTY = 0.002
_FIT_ITERATIONS = 40


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 20_000,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> Lexicon:
    """Learn a lexicon from ``docs`` and ``labels (doc_id, toxic)``, ignoring ``toxic`` values other than 0 and 1.

    Training uses a deterministic sample of up to ``documents_per_class`` documents per class, and every candidate term
    in that sample. Only the candidates and their counts are collected to the driver. An id with both labels is treated
    as toxic. If either class has no examples, the lexicon is empty and flags nothing as toxic.
    """
    labels = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    clean_sample, toxic_sample = (
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(documents_per_class)
        for label in (0, 1)
    )
    sample = F.broadcast(materialize(clean_sample.union(toxic_sample)))
    normalized = map_texts(
        select_id_and_text(docs).join(sample, "doc_id"),
        lambda: lambda text: (normalize_text(text),),
        "text string",
    )
    examples = materialize(normalized.join(sample, "doc_id"))
    if not all(
        examples.selectExpr("count_if(toxic = 1)", "count_if(toxic = 0)").first()
    ):
        return Lexicon({}, exceptions=exceptions)

    groups = F.broadcast(materialize(_group_duplicates(examples, sample)))
    terms = _select_candidate_terms(examples, groups)
    features = (
        _build_features(examples, terms, exceptions).join(groups, "doc_id").toArrow()
    )
    weights, bias = _fit(features.sort_by("doc_id"), len(terms))
    bias += math.log(THRESHOLD / (1 - THRESHOLD))
    return Lexicon(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        bias,
        exceptions,
    )


def _group_duplicates(examples: DataFrame, sample: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``toxic`` label, duplicate ``group`` and count of same-label ``members``."""
    by_doc_id = mark_near_duplicates(examples).groupBy("doc_id")
    labelled = by_doc_id.agg(
        F.min("component_id").alias("group"), F.count("*").alias("rows")
    ).join(sample, "doc_id")
    group_sizes = labelled.groupBy("group", "toxic").agg(F.sum("rows").alias("members"))
    return labelled.join(F.broadcast(group_sizes), ["group", "toxic"]).drop("rows")


def _select_candidate_terms(examples: DataFrame, groups: DataFrame) -> list[str]:
    """Return words and stems associated with toxic groups, highest score first, excluding duplicated passages.

    A term must occur in multiple toxic groups. It may reach ``MIN_LIFT`` by group count or by text count, so that
    neither duplicates nor their grouping exclude it from training. A stem is dropped if a longer term occurs in exactly
    the same groups, since there is no evidence about other words with that stem.
    """
    by_class = groups.select("group", "toxic", "members").distinct().groupBy("toxic")
    clean_totals, toxic_totals = sorted(
        by_class.agg(
            F.count("*").alias("groups"), F.sum("members").alias("texts")
        ).collect()
    )
    group_lift = (F.col("in_toxic") / toxic_totals.groups) / (
        (F.col("in_clean") + 0.5) / clean_totals.groups
    )
    text_lift = (F.col("toxic_texts") / toxic_totals.texts) / (
        (F.col("clean_texts") + 0.5) / clean_totals.texts
    )
    is_candidate = (F.col("in_toxic") > 1) & (
        F.greatest(group_lift, text_lift) >= MIN_LIFT
    )
    candidates = materialize(_count_terms(examples, groups).where(is_candidate))

    stems_sql = ", ".join(f"left(term, {length}) || '*'" for length in STEM_LENGTHS)
    redundant_stems = candidates.selectExpr(
        f"explode(array_remove(array({stems_sql}), term)) AS term",
        "in_toxic",
        "in_clean",
    )
    pruned_terms = candidates.join(
        redundant_stems, redundant_stems.columns, "left_anti"
    )
    passages = (
        pruned_terms.groupBy("in_toxic", "company")
        .count()
        .where(F.col("count") > MAX_COOCCURRING_TERMS)
    )
    selected_terms = pruned_terms.join(passages, ["in_toxic", "company"], "left_anti")
    return [
        term
        for _, term in sorted(
            selected_terms.select(
                -F.col("in_toxic") * F.log(group_lift), "term"
            ).collect()
        )
    ]


def _count_terms(examples: DataFrame, groups: DataFrame) -> DataFrame:
    """Count the toxic and clean groups and texts containing each word or stem, and hash its set of toxic groups."""
    stems_sql = ", ".join(
        f"if(length(word) >= {length}, left(word, {length}) || '*', word)"
        for length in STEM_LENGTHS
    )
    terms_sql = f"array_distinct(flatten(transform(array_distinct(split(text, ' ')), word -> array(word, {stems_sql}))))"
    texts = examples.where("text != ''").drop("toxic").join(groups, "doc_id")
    # Only duplicates can repeat a term within a group, so terms from singleton groups are pre-aggregated map-side.
    singleton_terms, duplicate_terms = (
        texts.where(size_filter).selectExpr(
            "group", "toxic", f"explode({terms_sql}) AS term", "1L AS texts"
        )
        for size_filter in ("members = 1", "members > 1")
    )
    duplicate_terms = duplicate_terms.groupBy("group", "toxic", "term").agg(
        F.sum("texts")
    )
    return (
        singleton_terms.union(duplicate_terms)
        .groupBy("term")
        .agg(
            F.expr("count_if(toxic = 1) AS in_toxic"),
            F.expr("count_if(toxic = 0) AS in_clean"),
            F.expr("sum(toxic * texts) AS toxic_texts"),
            F.expr("sum((1 - toxic) * texts) AS clean_texts"),
            F.expr("bit_xor(if(toxic = 1, xxhash64(group), 0)) AS company"),
        )
    )


def _build_features(
    examples: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> DataFrame:
    """Build a sparse feature vector per document: indices in ``terms`` and length-normalized counts in ``values``."""

    def make_extractor() -> Callable[[str], tuple[list[int], list[float]]]:
        matcher = TermMatcher(terms, exceptions)
        term_to_index = {term: i for i, term in enumerate(terms)}

        def extract_features(normalized_text: str) -> tuple[list[int], list[float]]:
            term_counts = matcher.count(normalized_text)
            factor = length_factor(normalized_text)
            return [term_to_index[term] for term in term_counts], [
                count * factor for count in term_counts.values()
            ]

        return extract_features

    return map_texts(examples, make_extractor, "terms array<int>, values array<float>")


def _fit(features: pa.Table, num_terms: int) -> tuple[np.ndarray, float]:
    """Fit the logistic regression by coordinate descent with damped Newton steps, highest-ranked candidate first."""
    labels = features["toxic"].to_numpy()
    terms = features["terms"].combine_chunks()
    term_order = np.argsort(terms.flatten().to_numpy(), kind="stable")
    ends = np.cumsum(np.bincount(terms.flatten().to_numpy(), minlength=num_terms))
    docs_by_term = np.split(terms.value_parent_indices().to_numpy()[term_order], ends)
    values_by_term = np.split(
        features["values"].combine_chunks().flatten().to_numpy()[term_order], ends
    )
    log_odds = np.zeros(len(labels))
    weights = np.zeros(num_terms)
    bias = 0.0
    dedup_weights = 1 / features["members"].to_numpy()
    sample_weights = (
        dedup_weights
        * (dedup_weights.sum() / 2 / np.bincount(labels, dedup_weights))[labels]
    )

    def apply_newton_step(
        doc_idx: np.ndarray, values: np.ndarray, penalty: float, min_step: float
    ) -> float:
        probs = (1 + np.tanh(log_odds[doc_idx] / 2)) / 2
        weighted_values = sample_weights[doc_idx] * values
        gradient = (labels[doc_idx] - probs) @ weighted_values - penalty
        hessian = (probs * (1 - probs) * values) @ weighted_values + L2_PENALTY
        step = min(max(gradient / hessian, min_step, -1.0), 1.0)
        log_odds[doc_idx] += step * values
        return float(step)

    for _ in range(_FIT_ITERATIONS):
        bias += apply_newton_step(
            np.arange(len(labels)), np.ones(len(labels)), 0.0, -1.0
        )
        for term, weight in enumerate(weights):
            weights[term] += apply_newton_step(
                docs_by_term[term],
                values_by_term[term],
                L1_PENALTY + L2_PENALTY * weight,
                -weight,
            )
    return weights, bias
