"""Global and per-homeworld rankings that supplement the overall top five."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.measures import with_measures
from lorehouse.functions.numbers import round_to_two_places
from lorehouse.operators.ranking import ranking_entries, top_k_per_group
from lorehouse.operators.sequences import row_number, order_within_keys
from lorehouse.plans.marts.core import CHARACTER_RANKINGS, LIST_LENGTH
from lorehouse.sources.scratch import materialize


def compute_global_ranks(people: DataFrame) -> DataFrame:
    """Compute each person's exact rank per category (null if the measure is missing), breaking ties by ``api_id``."""
    entries = ranking_entries(with_measures(people), CHARACTER_RANKINGS).select(
        "category", "sort_key", "api_id"
    )
    ranked = (
        order_within_keys(materialize(entries), ["category"], ["sort_key", "api_id"])
        .scan(place=row_number())
        .rows
    )
    categories = [ranking.category for ranking in CHARACTER_RANKINGS]
    ranks_by_person = ranked.groupBy("api_id").agg(
        *[
            F.expr(
                f"max(place) FILTER (WHERE category = '{category}') AS {category}_rank"
            )
            for category in categories
        ]
    )
    return people.select("api_id", "name").join(ranks_by_person, "api_id", "left")


def get_top_k_per_homeworld(people: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the ``k`` tallest, heaviest and shortest people per homeworld."""
    residents = people.where("homeworld_id IS NOT NULL").select(
        "homeworld_id", "api_id", "name", "height", "mass"
    )
    entries = ranking_entries(with_measures(residents), CHARACTER_RANKINGS)
    ranked = top_k_per_group(entries, ["homeworld_id"], k, "api_id")
    return ranked.select(
        "homeworld_id",
        "category",
        "rank",
        "api_id",
        "name",
        round_to_two_places("value").alias("value"),
    )
