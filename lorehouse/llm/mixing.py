"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame functions.

Each document gets a sampling rate, its expected number of copies. Among the rates that meet every source's target word
count within the repeat limit, those that minimise KL divergence from one copy per document have the form
``min(limit, exp(tilt * size))``, with one exponential tilt parameter per source. The tilts minimise the convex dual.
Downsampling and upsampling therefore mostly affect long documents, which changes the fewest documents.

Documents with the same source and size share a rate and form a *cell* (a sampling stratum). Rates are rounded to an
integer quota of copies per cell, which is allocated to its documents in hash order. A single threshold per cell then
determines each document's copy count, so texts can be replicated without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.joining import salted_join
from lorehouse.llm.texts import word_count
from lorehouse.operators.joins import lookup_join
from lorehouse.operators.sequences import row_number, order_within_keys, sum_before
from lorehouse.sources.scratch import materialize, materialize_measured

# A source has converged when its expected word count is within this relative error of the target, or half a word.
TOLERANCE = 1e-6
# Rates are summed as fixed-point integers with this many fractional bits, so the sum is order-independent.
_PART_BITS = 20
_PARTS = 1 << _PART_BITS
# Candidate starting offsets for a source's cumulative rate, in fixed-point units.
_OFFSETS = range(0, _PARTS, _PARTS // 32)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text), scanning the texts once."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = materialize(
        sizes.select("source", F.isnull("source").alias("is_null")).distinct()
    )
    ranked = (
        order_within_keys(sources, [], ["is_null", "source"])
        .scan(place=row_number())
        .rows
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        ((F.col("place") - 1) % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and ``copies`` to each row of :func:`document_sizes`.

    The word budget, ``share`` times the total word count, is split across sources by ``weights``. Targets are capped at
    ``max_repeats`` times the source size, and the excess is redistributed by weight. Null is treated as a regular
    source. Sources without a positive weight and documents without words get no copies. Duplicate rows are planned
    individually. Empty input returns an empty DataFrame.

    ``copies`` is the rate, deterministically rounded down or up so that each source deviates from its target by at most
    half its longest document plus ``TOLERANCE``.
    """
    cells = sizes.groupBy(F.struct("source").alias("group"), "size")
    histogram = materialize(cells.agg(F.count("*").alias("documents")))
    totals = histogram.groupBy("group").agg(
        F.sum("documents").alias("group_size"),
        F.sum(F.col("documents") * F.col("size")).alias("source_size"),
    )
    weights = weights.where("weight > 0").withColumn("group", F.struct("source"))
    weights = weights.groupBy("group").agg(F.sum("weight").alias("weight"))
    sources = materialize(
        totals.join(weights, "group", "left").withColumn(
            "weight", F.expr("double(nvl(weight, 0))")
        )
    )
    sources = _with_tilts(
        _with_targets(sources, share, max_repeats), histogram, max_repeats
    )
    cell_rates = histogram.join(sources, "group").withColumn(
        "rate", _sampling_rate(max_repeats)
    )
    return _with_copies(
        sizes,
        _allocate_quotas(
            cell_rates.select(*histogram.columns, "source_size", "target", "rate")
        ),
    )


def resample_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan``, adding a 1-based ``copy`` column.

    An existing ``copy`` column is replaced. Rows with the same id, source and size all get the maximum copy count
    planned for any of them. Texts are not shuffled as long as one row per cell fits the session's broadcast threshold.
    """
    threshold = F.max(F.struct("copies", _sampling_hash().alias("lot")))
    cell_thresholds = materialize(
        plan.where("copies > 0").groupBy(_cell_key()).agg(threshold.alias("last_drawn"))
    )
    rows = docs.drop("copy").select(
        F.struct("*").alias("row"), "doc_id", "source", word_count("text").alias("size")
    )
    joined = lookup_join(
        rows.select("row", "doc_id", _cell_key()), cell_thresholds, ["cell"], "inner"
    )
    copies = F.col("last_drawn.copies") - (
        _sampling_hash() > F.col("last_drawn.lot")
    ).cast("int")
    return joined.where(copies > 0).select(
        "row.*", F.explode(F.sequence(F.lit(1), copies)).alias("copy")
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    capacity = max_repeats * F.col("source_size")
    level = 0.0
    while True:
        is_capped = capacity <= level * F.col("weight")
        total_words, capped_words, free_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not free_weight
            or (next_level := (share * total_words - (capped_words or 0)) / free_weight)
            <= level
        ):
            return sources.withColumn(
                "target", F.least(capacity, level * F.col("weight"))
            ).drop("weight")
        level = next_level


def _with_tilts(
    sources: DataFrame, histogram: DataFrame, max_repeats: int
) -> DataFrame:
    """Solve for all tilts at once. Each Newton iteration is one aggregation over the size histogram.

    The dual's gradient is a source's expected word count minus its target, and its Hessian is diagonal. The step uses
    the log word count, which is nearly linear, and falls back to bisection if it leaves the bracketing interval.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    words = F.col("words")
    max_tilt = math.log(max_repeats)
    state = sources.withColumns(
        {
            "tilt": F.when(
                target >= max_repeats * F.col("source_size"), max_tilt
            ).otherwise(0.0),
            "low": F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0)) - 1,
            "high": F.lit(max_tilt),
        }
    )
    rate = _sampling_rate(max_repeats)
    expected_words = F.col("documents") * F.col("size") * rate
    slope = F.when(rate < max_repeats, expected_words * F.col("size"))
    low = F.when(words < target, tilt).otherwise(F.col("low"))
    high = F.when(words > target, tilt).otherwise(F.col("high"))
    newton = tilt + F.try_divide(F.log(F.try_divide(target, words)) * words, "slope")
    converged = F.abs(words - target) <= F.greatest(TOLERANCE * target, F.lit(0.5))
    next_tilt = (
        F.when(converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    while True:
        sums = histogram.join(state, "group").groupBy(*state.columns)
        sums = sums.agg(
            _exact_sum(expected_words).alias("words"), _exact_sum(slope).alias("slope")
        )
        updated = sums.withColumns({"tilt": next_tilt, "low": low, "high": high})
        updated, metrics = materialize_measured(
            updated, unbalanced=F.count_if(~converged)
        )
        state = updated.drop("words", "slope")
        if not metrics["unbalanced"]:
            return state.drop("low", "high")


def _sampling_rate(max_repeats: int) -> Column:
    capped_rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(max_repeats))
    return F.when((F.col("size") > 0) & (F.col("target") > 0), capped_rate).otherwise(
        0.0
    )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 8)")).cast("double")


def _allocate_quotas(cell_rates: DataFrame) -> DataFrame:
    """Round each source's cumulative rate into cell quotas, longest documents first, so rounding errors cancel out."""
    scaled_copies = F.col("documents") * F.round(F.col("rate") * _PARTS).cast("long")
    cells = materialize(
        cell_rates.withColumns({"shortness": -F.col("size"), "parts": scaled_copies})
    )
    cells = materialize(
        order_within_keys(cells, ["group"], ["shortness"])
        .scan(before=sum_before("parts"))
        .rows
    )
    with_offsets = cells.join(_find_best_offsets(cells), "group").withColumn(
        "source", F.col("group.source")
    )
    quota_columns = [
        F.col("documents").alias("group_size"),
        _quota(F.col("offset")).alias("quota"),
    ]
    return materialize(
        with_offsets.select(
            _cell_key(), "source_size", "target", "rate", *quota_columns
        )
    )


def _find_best_offsets(cells: DataFrame) -> DataFrame:
    """Find the offset that brings each source's word count closest to its target, preferring the smallest on ties."""

    def score_offset(offset: Column) -> Column:
        error = F.abs(F.sum(F.col("size") * _quota(offset)) - F.max("target"))
        return F.struct(error.alias("miss"), offset.alias("offset"))

    best = F.least(*[score_offset(F.lit(offset)) for offset in _OFFSETS])
    return cells.groupBy("group").agg(best["offset"].alias("offset"))


def _quota(offset: Column) -> Column:
    """Count the integer boundaries that the cumulative rate crosses within a cell."""
    start = F.col("before") + offset
    return F.shiftright(start + F.col("parts"), _PART_BITS) - F.shiftright(
        start, _PART_BITS
    )


def _with_copies(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Split each cell's quota evenly, assigning the remainder to the documents with the lowest sampling hashes."""
    ranked = (
        order_within_keys(
            sizes.withColumn("lot", _sampling_hash()), ["source", "size"], ["lot"]
        )
        .scan(place=row_number())
        .rows
    )
    joined = salted_join(
        ranked.select("*", _cell_key()), quotas, "cell", spread_by="place"
    )
    copies_expr = "int((quota - place + group_size) div group_size) AS copies"
    return joined.selectExpr(
        "doc_id", "source", "size", "source_size", "target", "rate", copies_expr
    )


def _cell_key() -> Column:
    """Build the cell's join key as a struct, which makes the join null-safe on ``source``."""
    return F.struct("source", "size").alias("cell")


def _sampling_hash() -> Column:
    return F.xxhash64("doc_id")
