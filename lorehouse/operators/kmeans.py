"""Repeatable k-means in the plane that never leaves a cluster empty."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.sources.scratch import materialize_measured

Point = tuple[float, float]

_POINTS_PER_TASK = 50_000
# Centres are rounded, so that the order in which tasks add up floating-point numbers does not show in the result.
_DECIMALS = 6


def k_means(
    rows: DataFrame, x: str, y: str, k: int, tolerance: float = 0.005
) -> list[Point]:
    """Sorted centres, each within ``tolerance`` of the mean of the rows nearest to it, in both coordinates.

    There are ``k`` of them unless there are fewer distinct points. Equal points are clustered once, with a weight.
    """
    distinct = rows.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(
        F.count("*").alias("weight")
    )
    points, found = materialize_measured(distinct, count=F.count("*"))
    if found["count"] <= k:
        return sorted((point.x, point.y) for point in points.collect())
    # The random start depends on which points share a task and in what order, so both are fixed.
    arranged = points.repartition(
        math.ceil(found["count"] / _POINTS_PER_TASK), "x", "y"
    ).sortWithinPartitions("x", "y")
    trainer = KMeans(k=k, weightCol="weight", seed=0, tol=tolerance / 2, maxIter=100)
    centres = trainer.fit(
        arranged.withColumn("features", array_to_vector(F.array("x", "y")))
    ).clusterCenters()
    return _refine_centres(
        points, [_round_point(*centre) for centre in centres], k, tolerance
    )


def nearest_centre(x: str, y: str, centres: list[Point]) -> Column:
    """A struct of the squared ``distance`` to the nearest centre, its ``index`` and its ``x`` and ``y``."""
    options = [
        f"struct(pow({x} - {cx!r}D, 2) + pow({y} - {cy!r}D, 2), {index}, {cx!r}D, {cy!r}D)"
        for index, (cx, cy) in enumerate(centres)
    ]
    return F.expr(f"array_min(array({', '.join(options)}))").cast(
        "struct<distance:double,index:int,x:double,y:double>"
    )


def _refine_centres(
    points: DataFrame, centres: list[Point], k: int, tolerance: float
) -> list[Point]:
    """Repair what the trainer does not promise. Every step lowers the total squared distance, so the loop ends."""
    while True:
        centres = sorted(centres)
        clusters = (
            points.withColumn("nearest", nearest_centre("x", "y", centres))
            .groupBy(F.col("nearest.index").alias("centre"))
            .agg(
                F.expr(
                    "struct(sum(x * weight) / sum(weight), sum(y * weight) / sum(weight)) AS mean"
                ),
                F.expr("max(struct(nearest.distance, x, y)) AS farthest"),
            )
            .collect()
        )
        means = {centres[cluster.centre]: tuple(cluster.mean) for cluster in clusters}
        distance, *farthest = max(tuple(cluster.farthest) for cluster in clusters)
        if len(means) < k and distance > 0:
            centres = [*means, tuple(farthest)]
            continue
        centres = [
            old if math.dist(old, mean) <= tolerance else _round_point(*mean)
            for old, mean in means.items()
        ]
        if set(centres) == set(means):
            return sorted(centres)


def _round_point(x: float, y: float) -> Point:
    return round(float(x), _DECIMALS), round(float(y), _DECIMALS)
