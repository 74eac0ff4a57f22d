"""Fuzzy-match people who share a homeworld and whose names are within edit distance 1.

Matching runs on distinct spellings, so repeated names add no comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.text import spelling
from lorehouse.operators.components import connected_components
from lorehouse.operators.joins import lookup_join
from lorehouse.operators.near_matches import (
    drop_isolated,
    find_one_edit_edges,
    find_one_edit_pairs,
)
from lorehouse.sources.scratch import materialize

_SPELLING_KEY = ["homeworld_id", "spelling"]


def find_similar_names(people: DataFrame) -> DataFrame:
    """Return pairs of spellings at edit distance 1 within a homeworld, with the number of people per spelling."""
    candidates = _filter_candidate_spellings(_aggregate_spellings(people))
    pairs = find_one_edit_pairs(candidates, candidates, ["homeworld_id"], "spelling")
    return pairs.where("a.spelling < b.spelling").selectExpr(
        "homeworld_id",
        "a.spelling AS spelling_a",
        "b.spelling AS spelling_b",
        "a.people AS people_a",
        "b.people AS people_b",
    )


def cluster_duplicates(people: DataFrame) -> DataFrame:
    """Cluster people into connected components of matching names. ``cluster_id`` is the cluster's minimum ``api_id``."""
    spellings = _aggregate_spellings(people)
    roots = connected_components(
        find_one_edit_edges(
            _filter_candidate_spellings(spellings), ["homeworld_id"], "spelling", "node"
        )
    )
    # Most people are singleton clusters, which need no row in the lookup table.
    duplicates = spellings.join(roots, "node", "left").where(
        "root IS NOT NULL OR people > 1"
    )
    labelled = materialize(
        duplicates.select(
            *_SPELLING_KEY, "people", F.coalesce("root", "node").alias("root")
        )
    )
    clusters = lookup_join(
        labelled,
        labelled.groupBy("root").agg(F.sum("people").alias("members")),
        ["root"],
    )
    joined = lookup_join(
        people.select("api_id", "homeworld_id", spelling("name").alias("spelling")),
        clusters,
        _SPELLING_KEY,
    )
    return joined.selectExpr(
        "api_id",
        "coalesce(root, api_id) AS cluster_id",
        "coalesce(members, 1) AS cluster_size",
    )


def _aggregate_spellings(people: DataFrame) -> DataFrame:
    return materialize(
        people.where("homeworld_id IS NOT NULL")
        .groupBy("homeworld_id", spelling("name").alias("spelling"))
        .agg(F.count("*").alias("people"), F.min("api_id").alias("node"))
    )


def _filter_candidate_spellings(spellings: DataFrame) -> DataFrame:
    return materialize(drop_isolated(spellings, ["homeworld_id"], "spelling"))
