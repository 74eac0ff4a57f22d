"""Marts that join people to their home planets.

The planets table grows with the data and the homeworld join key can be heavily skewed, so people are pre-aggregated
by homeworld before the join wherever possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.measures import measure_means, measure_sums, with_measures
from lorehouse.functions.numbers import percentage, to_whole_number
from lorehouse.functions.text import known_or_null, list_items
from lorehouse.operators.joins import lookup_join
from lorehouse.operators.ranking import Ranking, most_frequent, top_k
from lorehouse.plans.marts.core import LIST_LENGTH
from lorehouse.schema import MEASURE_TYPE, PERCENTAGE_TYPE, TableSpec, fields
from lorehouse.sources.scratch import materialize_measured

PEOPLE_WITH_HOMEWORLD = TableSpec(
    "dm_people_with_homeworld",
    fields(
        api_id="bigint",
        name="string",
        gender="string",
        homeworld_id="bigint",
        link="string",
    )
    + fields(
        planet_name="string", climate="string", terrain="string", population="string"
    ),
)
HOMEWORLD_STATS = TableSpec(
    "dm_homeworld_stats",
    fields(
        planet_id="bigint",
        planet_name="string",
        residents="bigint",
        percentage=PERCENTAGE_TYPE,
    )
    + fields(avg_height=MEASURE_TYPE, avg_mass=MEASURE_TYPE, top_eye_color="string"),
)
CLIMATE_STATS = TableSpec(
    "dm_climate_stats",
    fields(
        climate="string",
        planet_count="bigint",
        total_population="decimal(38,0)",
        residents="bigint",
    ),
)
TOP_PLANETS = TableSpec(
    "dm_top_planets",
    fields(
        category="string", rank="int", planet_id="bigint", name="string", value="bigint"
    ),
)


def with_homeworld(df: DataFrame, planets: DataFrame, *attributes: str) -> DataFrame:
    """Add ``planet_name`` and the given ``attributes`` of each row's homeworld, or nulls if no planet matches."""
    homeworlds = planets.selectExpr(
        "api_id AS homeworld_id", "name AS planet_name", *attributes
    )
    return lookup_join(df, homeworlds, ["homeworld_id"])


def wide_people(people: DataFrame, planets: DataFrame) -> DataFrame:
    """Enrich people with homeworld attributes and a ``link`` status of ``none``, ``missing`` or ``found``."""
    projected_people = people.select("api_id", "name", "gender", "homeworld_id")
    link_status = F.expr(
        "CASE WHEN homeworld_id IS NULL THEN 'none' WHEN planet_name IS NULL THEN 'missing' ELSE 'found' END"
    )
    return with_homeworld(
        projected_people, planets, "climate", "terrain", "population"
    ).withColumn("link", link_status)


def homeworld_stats(people: DataFrame, planets: DataFrame) -> DataFrame:
    """Compute each planet's resident count, percentage of all residents, mean measures and most frequent eye colour."""
    color_aggregates = (
        with_measures(people)
        .groupBy(
            F.col("homeworld_id").alias("planet_id"),
            known_or_null("eye_color").alias("color"),
        )
        .agg(*measure_sums())
    )
    planet_aggregates = color_aggregates.groupBy("planet_id").agg(
        F.sum("people").alias("residents"),
        *measure_means(),
        most_frequent("color", "people").alias("top_eye_color"),
    )
    joined = planets.selectExpr("api_id AS planet_id", "name AS planet_name").join(
        planet_aggregates, "planet_id", "left"
    )
    stats, metrics = materialize_measured(
        joined.fillna(0, "residents"), residents=F.sum("residents")
    )
    return stats.withColumn(
        "percentage", percentage("residents", F.lit(metrics["residents"] or 0))
    )


def climate_stats(people: DataFrame, planets: DataFrame) -> DataFrame:
    """Explode climate lists and compute the planet count, reported population and resident count per climate."""
    climates = _with_resident_count(planets, people).select(
        F.explode(list_items("climate")).alias("climate"),
        to_whole_number("population").cast("decimal(28,0)").alias("population"),
        "residents",
    )
    return climates.groupBy("climate").agg(
        F.count("*").alias("planet_count"),
        F.sum("population").alias("total_population"),
        F.sum("residents").alias("residents"),
    )


def top_planets(
    people: DataFrame, planets: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` planets by each of diameter, population and resident count."""
    size_columns = [
        to_whole_number(name).alias(name) for name in ("diameter", "population")
    ]
    planet_sizes = planets.select("api_id", "name", *size_columns)
    top_by_size = top_k(
        planet_sizes,
        [Ranking("largest", "diameter"), Ranking("most_populous", "population")],
        k,
        "api_id",
    )
    resident_counts = _with_resident_count(planets.select("api_id", "name"), people)
    top_by_residents = top_k(
        resident_counts, [Ranking("most_residents", "residents")], k, "api_id"
    )
    return top_by_size.unionByName(top_by_residents).selectExpr(
        "category", "rank", "api_id AS planet_id", "name", "value"
    )


def _with_resident_count(planets: DataFrame, people: DataFrame) -> DataFrame:
    resident_counts = people.groupBy(F.col("homeworld_id").alias("api_id")).agg(
        F.count("*").alias("residents")
    )
    return planets.join(resident_counts, "api_id", "left").fillna(0, "residents")
