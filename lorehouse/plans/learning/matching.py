"""Probabilistic record linkage to find incoming people who are already stored under another id.

Candidates for a new record are stored people whose name is within edit distance 1, on any homeworld. Each field's
agreement rate among non-matches (u-probability) is computed from its value frequencies. Expectation maximization
estimates, without labels, the agreement rate among matches (m-probability) and the fraction of new records already
stored (Fellegi and Sunter, 1969; Winkler, 1988). Each candidate is then scored with Bayes' rule.

The same blocking strategy applies to every name, regardless of frequency. The fields are grouped into four pairs, and
for each of ``BLOCKING_KEYS`` the lowest-id record per name that agrees on those pairs is a candidate. These candidates
yield an initial model and a lower bound on each new record's best score. An exact search then joins on every subset of
fields whose agreement would reach that bound. The model is refitted with the resulting matches, and a final search
returns the same result as an exhaustive pairwise comparison under that model.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.functions.measures import with_measures
from lorehouse.functions.text import known_or_null, spelling
from lorehouse.operators.joins import lookup_join
from lorehouse.operators.key_filter import BloomFilter
from lorehouse.operators.keyed import latest_per_key
from lorehouse.operators.near_matches import find_one_edit_pairs
from lorehouse.plans.learning.features import log_bin
from lorehouse.sources.scratch import materialize

log = logging.getLogger(__name__)

MATCH_FIELDS = (
    "homeworld_id",
    "height",
    "mass",
    "hair_color",
    "skin_color",
    "eye_color",
    "birth_year",
    "gender",
)
_BLOCKING_FIELD_PAIRS = (
    ("homeworld_id", "gender"),
    ("birth_year", "hair_color"),
    ("height", "eye_color"),
    ("mass", "skin_color"),
)
BLOCKING_KEYS = tuple(
    sum(pairs, ())
    for size in (0, 2, 3, 4)
    for pairs in combinations(_BLOCKING_FIELD_PAIRS, size)
)

# Measurements agree if they fall into the same log-scale bin, about 10% wide.
_MEASURE_BIN_WIDTH = 0.1
# Prior m-probability used to initialize training, and its weight as a pseudo-count of pairs.
_PRIOR_SAME, _PRIOR_PAIRS = 0.8, 5.0
# Score tolerance when pruning field subsets, so that floating-point rounding does not drop ties.
_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter model with per-field agreement probabilities for matches and non-matches.

    ``share_stored`` holds the prior probabilities that a new record is already stored under a name one edit away and
    under the same name, respectively.
    """

    share_stored: tuple[float, float]
    agreement_if_same: tuple[float, ...]
    agreement_by_chance: tuple[float, ...]

    def log_odds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the baseline log odds by name match type (unique name, no agreements) and the per-field weights."""
        m_probs = np.array(self.agreement_if_same)
        u_probs = np.array(self.agreement_by_chance)
        base = (
            _logit(np.array(self.share_stored))
            + np.log((1 - m_probs) / (1 - u_probs)).sum()
        )
        return base, _logit(m_probs) - _logit(u_probs)

    def score(self) -> Column:
        """Return the log odds that a pair from :class:`CandidatePairGenerator` is a match."""
        _, weights = self.log_odds()
        evidence_sql = " + ".join(
            f"agreements[{i}] * {weight!r}D"
            for i, weight in enumerate(weights.tolist())
        )
        return self.name_score() + F.expr(evidence_sql)

    def name_score(self) -> Column:
        """Return the :meth:`score` when no field agrees. Frequent names carry less weight."""
        fuzzy_log_odds, exact_log_odds = self.log_odds()[0].tolist()
        return F.expr(
            f"if(same_name, {exact_log_odds!r}D, {fuzzy_log_odds!r}D) - ln(namesakes)"
        )

    def probability(self) -> Column:
        """Convert the :meth:`score` to a match probability."""
        return 1 / (1 + F.exp(-self.score()))


class CandidatePairGenerator:
    """Generates candidate pairs of new and stored people whose names are within edit distance 1.

    Both inputs come from :func:`build_match_profiles`. Each pair has a binary comparison vector (``agreements``) and
    the number of stored people with that name (``namesakes``).
    """

    def __init__(self, new_profiles: DataFrame, stored_profiles: DataFrame) -> None:
        new_names = new_profiles.select("spelling").distinct()
        name_counts = materialize(
            stored_profiles.groupBy("spelling").agg(F.count("*").alias("namesakes"))
        )
        exact_matches = new_names.join(name_counts, "spelling").selectExpr(
            "spelling AS wanted", "spelling", "namesakes"
        )
        fuzzy_matches = find_one_edit_pairs(
            new_names, name_counts, [], "spelling"
        ).selectExpr("a.spelling AS wanted", "b.*")
        name_matches = materialize(exact_matches.unionByName(fuzzy_matches))

        # The collected list is bounded by the number of possible single-character edits of a name.
        neighbours = name_matches.groupBy("wanted").agg(
            F.collect_list(F.struct("spelling", "namesakes")).alias("neighbours")
        )
        self._new = new_profiles.selectExpr("api_id AS new_id", "struct(*) AS new")
        probes = lookup_join(
            self._new.withColumn("wanted", F.col("new.spelling")),
            neighbours,
            ["wanted"],
            "inner",
        )
        self._probes = materialize(
            probes.select("new_id", "new", F.inline("neighbours"))
        )

        # Deduplicate identical profiles: only the one with the lowest id can be a best match.
        candidates = lookup_join(
            stored_profiles,
            name_matches.select("spelling").distinct(),
            ["spelling"],
            "left_semi",
        )
        deduplicated = latest_per_key(
            candidates, ["spelling", *MATCH_FIELDS], [F.bitwise_not("api_id")]
        )
        self._old = materialize(
            deduplicated.selectExpr("spelling", "api_id", "struct(*) AS old")
        )

    def first_pairs(self) -> DataFrame:
        """Return the lowest-id candidate per new record and name for each of the ``BLOCKING_KEYS``."""
        return self._pairs(
            _explode_blocking_keys(self._probes, "new"),
            _explode_blocking_keys(self._old, "old"),
        )

    def best_pairs(self, model: MatchModel, known_pairs: DataFrame) -> DataFrame:
        """Return the highest-scoring pair for each new record, breaking ties by lowest stored id.

        ``known_pairs`` must include :meth:`first_pairs`. Every agreement raises the score, so the best candidate has
        the lowest id in the block defined by its agreeing fields. Only field subsets that reach the best score in
        ``known_pairs`` need to be searched.
        """
        best_scores = known_pairs.groupBy(F.col("api_id").alias("new_id")).agg(
            F.max(model.score()).alias("so_far")
        )
        probes = self._probes.where("namesakes > 1").join(best_scores, "new_id")
        subset_bits = (
            np.arange(2 ** len(MATCH_FIELDS))[:, None] >> np.arange(len(MATCH_FIELDS))
            & 1
        )
        subsets = F.posexplode(F.lit(subset_bits @ model.log_odds()[1])).alias(
            "subset", "evidence"
        )
        subset_probes = probes.select(
            "*", F.expr("new.spelling = spelling AS same_name"), subsets
        )
        pruned_probes = subset_probes.where(
            model.name_score() + F.col("evidence") >= F.col("so_far") - _EPSILON
        )
        probe_blocks = materialize(
            _with_subset_blocking_key(pruned_probes, "new").select(
                "new_id", "namesakes", "spelling", "subset", "block"
            )
        )

        subsets_by_name = materialize(
            probe_blocks.groupBy("spelling").agg(
                F.collect_set("subset").alias("subsets")
            )
        )
        stored_subsets = lookup_join(
            self._old, subsets_by_name, ["spelling"], "inner"
        ).withColumn("subset", F.explode("subsets"))
        subset_pairs = self._pairs(
            probe_blocks,
            BloomFilter.of(probe_blocks, ["block"]).possible(
                _with_subset_blocking_key(stored_subsets, "old")
            ),
        )
        return latest_per_key(
            known_pairs.unionByName(subset_pairs),
            ["api_id"],
            [model.score(), F.bitwise_not("stored_api_id")],
        )

    def _pairs(self, probe_blocks: DataFrame, stored_blocks: DataFrame) -> DataFrame:
        """Pair each new record with the lowest-id stored record in each ``block`` it probes."""
        join_keys = ["spelling", "block"]
        first_in_block = materialize(
            stored_blocks.groupBy(*join_keys).agg(F.min("api_id").alias("api_id"))
        )
        candidates = lookup_join(
            probe_blocks.select("new_id", "namesakes", *join_keys),
            first_in_block,
            join_keys,
            "inner",
        )
        candidates = materialize(candidates.drop(*join_keys).distinct())
        pairs = lookup_join(candidates, self._old, ["api_id"], "inner").join(
            self._new, "new_id"
        )
        agreements_sql = ", ".join(
            f"int((new.{name} = old.{name}) IS TRUE)" for name in MATCH_FIELDS
        )
        return pairs.selectExpr(
            "new.api_id",
            "old.api_id AS stored_api_id",
            "old.name AS stored_name",
            "namesakes",
            "new.spelling = old.spelling AS same_name",
            f"array({agreements_sql}) AS agreements",
        )


def match_new_people(
    incoming: DataFrame, people: DataFrame
) -> tuple[DataFrame, MatchModel]:
    """Return the best stored match, if any, for each incoming person with a new id, along with the fitted model."""
    new_profiles = materialize(
        build_match_profiles(incoming.join(people, "api_id", "left_anti"))
    )
    stored_profiles = build_match_profiles(people)
    pair_generator = CandidatePairGenerator(new_profiles, stored_profiles)
    by_chance = compute_chance_agreement(stored_profiles)
    pairs = materialize(pair_generator.first_pairs())
    pairs = materialize(
        pairs.unionByName(
            pair_generator.best_pairs(fit_model(pairs, by_chance), pairs)
        ).distinct()
    )
    model = fit_model(pairs, by_chance)
    log.info("learned %s for %s", model, MATCH_FIELDS)

    best_matches = pair_generator.best_pairs(model, pairs).withColumn(
        "match_probability", model.probability()
    )
    agreements = F.expr("array_prepend(agreements, int(same_name))")
    agreeing_columns = F.filter(
        F.lit(["name", *MATCH_FIELDS]), lambda _, i: F.get(agreements, i) == 1
    )
    joined = new_profiles.select("api_id", "name").join(best_matches, "api_id", "left")
    matches = joined.select(
        "api_id",
        "name",
        "stored_api_id",
        "stored_name",
        F.array_join(agreeing_columns, ",").alias("agreeing_columns"),
        "match_probability",
        F.expr("(match_probability >= 0.5) IS TRUE AS is_match"),
    )
    return matches, model


def compute_chance_agreement(stored_profiles: DataFrame) -> tuple[float, ...]:
    """Estimate each field's u-probability (the fraction of stored pairs that agree on it) from value frequencies."""
    field_array = F.array(*[F.col(name).cast("string") for name in MATCH_FIELDS])
    values = stored_profiles.select(F.posexplode(field_array).alias("trait", "value"))
    counts = values.groupBy("trait", "value").agg(
        F.count("*").cast("double").alias("people")
    )
    rate_sql = "(sum(nvl2(value, people * (people - 1), 0)) + 1) / (sum(people) * (sum(people) - 1) + 4)"
    rates = dict(counts.groupBy("trait").agg(F.expr(rate_sql)).collect())
    return tuple(rates.get(i, 1 / 4) for i in range(len(MATCH_FIELDS)))


def fit_model(
    pairs: DataFrame, by_chance: tuple[float, ...], iterations: int = 200
) -> MatchModel:
    """Fit the model with EM on ``pairs``, aggregated by agreement pattern and rounded log2 name frequency.

    At most ``2^9 * 64`` rows are collected to the driver. ``is_first`` flags one candidate per new record and name.
    """
    is_first = (
        F.row_number().over(
            Window.partitionBy("api_id", spelling("stored_name")).orderBy(
                "stored_api_id"
            )
        )
        == 1
    )
    features = F.expr(
        "concat(array(int(same_name), int(round(log2(namesakes)))), agreements)"
    )
    grouped = pairs.select(
        features.alias("features"), is_first.alias("is_first")
    ).groupBy("features")
    rows = sorted(grouped.agg(F.count("*"), F.count_if("is_first")).collect())
    table = np.array([[*counts, *features] for features, *counts in rows], int).reshape(
        -1, 4 + len(MATCH_FIELDS)
    )
    (counts, name_counts, same_name, log2_name_freq), patterns = (
        table[:, :4].T,
        table[:, 4:],
    )
    # Keep m well above u; otherwise the two classes are not identifiable when the data has no true matches.
    min_m_probs = (1 + 2 * np.array(by_chance)) / 3

    model = MatchModel(
        (0.5, 0.5), tuple(np.maximum(_PRIOR_SAME, min_m_probs)), by_chance
    )
    for _ in range(iterations):
        base, weights = model.log_odds()
        expected_matches = counts / (
            1
            + np.exp2(log2_name_freq) * np.exp(-(base[same_name] + patterns @ weights))
        )
        m_estimates = (expected_matches @ patterns + _PRIOR_PAIRS * _PRIOR_SAME) / (
            expected_matches.sum() + _PRIOR_PAIRS
        )
        m_probs = np.maximum(m_estimates, min_m_probs)
        match_totals = np.bincount(same_name, expected_matches, 2)
        name_totals = np.bincount(same_name, name_counts, 2)
        match_priors = (np.minimum(match_totals, name_totals) + 1) / (name_totals + 2)
        model = MatchModel(
            tuple(match_priors.tolist()), tuple(m_probs.tolist()), by_chance
        )
    return model


def build_match_profiles(people: DataFrame) -> DataFrame:
    """Normalize person records for comparison. Missing values never count as an agreement."""
    binned_columns = {
        name: log_bin(name, _MEASURE_BIN_WIDTH) for name in ("height", "mass")
    }
    text_columns = {
        name: known_or_null(name)
        for name in MATCH_FIELDS
        if name not in ("homeworld_id", *binned_columns)
    }
    normalized = with_measures(people).withColumns(
        {"spelling": spelling("name"), **binned_columns, **text_columns}
    )
    return normalized.select("api_id", "name", "spelling", *MATCH_FIELDS)


def _explode_blocking_keys(rows: DataFrame, profile_column: str) -> DataFrame:
    """Explode to one row per blocking key, with ``block`` set to a hash of ``spelling`` and the key's field values."""
    hashes = [
        F.xxhash64(
            "spelling",
            F.lit(i),
            *[F.xxhash64(f"{profile_column}.{name}") for name in key_fields],
        )
        for i, key_fields in enumerate(BLOCKING_KEYS)
    ]
    return rows.withColumn("block", F.explode(F.array(*hashes)))


def _with_subset_blocking_key(rows: DataFrame, profile_column: str) -> DataFrame:
    """Add a ``block`` hash of the fields in the ``subset`` bitmask, dropping rows where any of them is null."""
    null_mask_sql = " + ".join(
        f"if({profile_column}.{name} IS NULL, {1 << i}, 0)"
        for i, name in enumerate(MATCH_FIELDS)
    )
    values_sql = ", ".join(
        f"if(getbit(subset, {i}) = 1, {profile_column}.{name}, NULL)"
        for i, name in enumerate(MATCH_FIELDS)
    )
    block = F.expr(f"xxhash64(spelling, subset, {values_sql})")
    return rows.where(f"(subset & ({null_mask_sql})) = 0").withColumn("block", block)


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
