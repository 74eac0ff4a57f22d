"""Fuzzy matching of texts at edit distance 1, using single-character deletion variants.

An edit inserts, deletes or substitutes one code point. Two texts differ by a substitution if deleting the same position
from both gives the same variant, and by an insertion if one is a deletion variant of the other. Using the variant as a
blocking key therefore finds all matches without comparing texts that only share a group, a prefix or a length.

All inputs must have one row per group and text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.operators.joins import lookup_join
from lorehouse.sources.scratch import materialize


def find_one_edit_pairs(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Pair each ``left`` row with the ``right`` rows in its group whose ``text_col`` is exactly one edit away.

    The result has the ``group_cols``, with the remaining columns of the two rows in the structs ``a`` and ``b``.
    """

    def prepare_side(df: DataFrame, alias: str) -> DataFrame:
        payload = F.struct(*df.drop(*group_cols).columns).alias(alias)
        position = F.col("_position").alias(f"{alias}_position")
        return _with_deletions(df, text_col).select(
            *group_cols, F.xxhash64("_rest").alias("rest"), position, payload
        )

    # Force a sort-merge join: the optimizer estimates the exploded variants at their source size and could broadcast them.
    candidates = prepare_side(left, "a").join(
        prepare_side(right, "b").hint("merge"), ["rest", *group_cols]
    )
    aligned_candidates = candidates.where(
        "a_position = b_position OR a_position = 0 OR b_position = 0"
    )
    # Verify the edit distance to rule out hash collisions between variants.
    matches = aligned_candidates.where(
        f"a.{text_col} != b.{text_col} AND levenshtein(a.{text_col}, b.{text_col}, 1) = 1"
    )
    return matches.select(*group_cols, "a", "b").distinct()


def find_one_edit_edges(
    df: DataFrame, group_cols: Sequence[str], text_col: str, node_col: str
) -> DataFrame:
    """Return edges ``(a, b)`` between ``node_col`` ids that give the same connected components as all one-edit pairs.

    Texts that differ only at one position are linked to their minimum node id rather than pairwise, so the number of
    edges is linear in the input size.
    """
    variant_window = Window.partitionBy("_rest", *group_cols)
    position_window = Window.partitionBy("_rest", *group_cols, "_position")
    neighbours = _with_deletions(df, text_col).select(
        F.col(node_col).alias("a"),
        F.min(F.when(F.col("_position") == 0, F.col(node_col)))
        .over(variant_window)
        .alias("shorter"),
        F.min(node_col).over(position_window).alias("replaced"),
    )
    return neighbours.selectExpr("a", "explode(array(shorter, replaced)) AS b").where(
        "a != b"
    )


def drop_isolated(df: DataFrame, group_cols: Sequence[str], text_col: str) -> DataFrame:
    """Drop texts that cannot have a one-edit match in ``df``, using four signatures per text regardless of length.

    One edit leaves either the first or the second half of the shorter text intact. A text therefore has no match if it
    shares neither half with another text, whether treated as the shorter of the pair or as one character longer.
    """
    signature_exprs = [
        f"xxhash64({', '.join([*group_cols, length_sql])}, '{side}', {side}({text_col}, int(({length_sql} + {round_up}) div 2)))"
        for length_sql in (f"length({text_col})", f"length({text_col}) - 1")
        for side, round_up in (("left", 0), ("right", 1))
    ]
    with_signatures = df.withColumn(
        "_half", F.expr(f"explode(array({', '.join(signature_exprs)}))")
    )
    shared_signatures = materialize(
        with_signatures.groupBy("_half").count().where("count > 1").select("_half")
    )
    return (
        lookup_join(with_signatures, shared_signatures, ["_half"], "left_semi")
        .drop("_half")
        .distinct()
    )


def _with_deletions(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each text into one deletion variant (``_rest``) per ``_position``. Position 0 is the original text."""
    exploded = df.withColumn(
        "_position", F.expr(f"explode(sequence(0, length({text_col})))")
    )
    return exploded.withColumn(
        "_rest",
        F.expr(
            f"concat(left({text_col}, _position - 1), substr({text_col}, _position + 1))"
        ),
    )
