"""Cluster people into body types by height and mass, as a grouping dimension alongside gender."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.measures import with_measures
from lorehouse.operators.kmeans import k_means, nearest_centre
from lorehouse.schema import TableSpec, fields

BODY_TYPES = TableSpec(
    "models/body_types",
    fields(cluster="int", center_log_height="double", center_log_mass="double"),
)


def fit_body_types(people: DataFrame, k: int = 5) -> DataFrame:
    """Fit k-means and return ``k`` centroids, numbered by ascending height. The result is deterministic."""
    centroids = k_means(_build_features(people), "log_height", "log_mass", k)
    centroid_array = F.lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    return people.sparkSession.tvf.posexplode(centroid_array).selectExpr(
        "pos + 1 AS cluster", "col[0] AS center_log_height", "col[1] AS center_log_mass"
    )


def assign_body_types(people: DataFrame, body_types: DataFrame) -> DataFrame:
    """Assign each person with a positive height and mass to the nearest centroid in the small ``body_types`` table."""
    centroids = [
        (row.center_log_height, row.center_log_mass)
        for row in sorted(body_types.collect())
    ]
    return (
        _build_features(people)
        .withColumn("nearest", nearest_centre("log_height", "log_mass", centroids))
        .selectExpr(
            "api_id",
            "log_height",
            "log_mass",
            "nearest.index + 1 AS cluster",
            "nearest.x AS center_log_height",
            "nearest.y AS center_log_mass",
        )
    )


def _build_features(people: DataFrame) -> DataFrame:
    valid_people = with_measures(people).where("height > 0 AND mass > 0")
    return valid_people.selectExpr(
        "api_id", "ln(height) AS log_height", "ln(mass) AS log_mass"
    )
