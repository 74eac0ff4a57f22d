"""Impute missing eye colours.

The model is a lookup table of the most likely colour per context: narrow (skin colour and height bin), broad (skin
colour) and global. Each narrow context is smoothed with its broad context as the prior, so it only deviates given
enough evidence. A lookup table scales to any number of colours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.json_text import encode_object
from lorehouse.functions.measures import with_measures
from lorehouse.functions.text import known_or_null
from lorehouse.operators.joins import lookup_join
from lorehouse.operators.ranking import most_frequent
from lorehouse.plans.learning.features import HEIGHT_BIN_WIDTH, is_holdout, log_bin
from lorehouse.schema import TableSpec, fields
from lorehouse.sources.scratch import materialize

EYE_COLOR_MODEL = TableSpec(
    "models/eye_color", fields(context="string", color="string", confidence="double")
)

_GLOBAL_CONTEXT = "{}"
# Weight of the skin colour prior in a narrow context, as a pseudo-count of people.
_SMOOTHING_WEIGHT = 30


def build_eye_color_examples(people: DataFrame) -> DataFrame:
    """Return each person's ``eye_color`` (null if unknown), ``holdout`` flag, and broad and narrow context keys."""
    binned = with_measures(people).withColumn(
        "height_band", log_bin("height", HEIGHT_BIN_WIDTH)
    )
    cleaned = binned.withColumn("eye_color", known_or_null("eye_color"))
    return cleaned.select(
        "api_id",
        "eye_color",
        is_holdout("eye_color").alias("holdout"),
        encode_object("skin_color").alias("broad"),
        encode_object("skin_color", "height_band").alias("narrow"),
    )


def train_eye_color_model(examples: DataFrame) -> DataFrame:
    """Train the model in one pass over the labelled, non-holdout examples. The model is empty if there are none."""
    training = examples.where("eye_color IS NOT NULL AND NOT holdout")
    counts = materialize(
        training.groupBy("broad", "narrow", "eye_color").agg(
            F.count("*").alias("people")
        )
    )

    def count_colors(context: Column) -> DataFrame:
        return counts.groupBy(context.alias("context"), "eye_color").agg(
            F.sum("people").alias("people")
        )

    def get_most_frequent_color(context: Column) -> DataFrame:
        return (
            count_colors(context)
            .groupBy("context")
            .agg(
                most_frequent("eye_color", "people").alias("color"),
                F.expr("max(people) / sum(people) AS confidence"),
                F.sum("people").alias("everyone"),
            )
        )

    broad_model = materialize(get_most_frequent_color(F.col("broad")))
    broad_counts = count_colors(F.col("broad")).selectExpr(
        "context AS broad", "eye_color", "people AS in_broad"
    )
    joined_counts = materialize(
        lookup_join(counts, broad_counts, ["broad", "eye_color"])
    )
    joined_counts = lookup_join(
        joined_counts, broad_model.withColumnRenamed("context", "broad"), ["broad"]
    )
    smoothed = joined_counts.withColumn(
        "weight", F.expr(f"people + {_SMOOTHING_WEIGHT} * in_broad / everyone")
    )
    # A colour unseen in the narrow context can still be predicted, but only if it is the broad context's top colour.
    prior_weight = F.first("confidence") * _SMOOTHING_WEIGHT
    top_color = F.when(
        F.max("weight") > prior_weight, most_frequent("eye_color", "weight")
    ).otherwise(F.first("color"))
    narrow_model = smoothed.groupBy(F.col("narrow").alias("context")).agg(
        top_color.alias("color"),
        (
            F.greatest(F.max("weight"), prior_weight)
            / (F.sum("people") + _SMOOTHING_WEIGHT)
        ).alias("confidence"),
    )
    return narrow_model.unionByName(
        broad_model.union(get_most_frequent_color(F.lit(_GLOBAL_CONTEXT))).drop(
            "everyone"
        )
    )


def predict_eye_color(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_color`` and ``confidence`` from the most specific matching context in the model."""
    predictions = model.selectExpr(
        "context", "struct(color AS predicted_color, confidence) AS guess"
    )
    # A broad context has at most one narrow context per height bin, so only the join to examples can be skewed.
    contexts = examples.select("narrow", "broad").distinct()
    for context in contexts.columns:
        contexts = contexts.join(
            predictions.toDF(context, f"{context}_guess"), context, "left"
        )
    fallback = (
        predictions.where(F.col("context") == _GLOBAL_CONTEXT).select("guess").scalar()
    )
    lookup = materialize(
        contexts.select(
            "narrow", F.coalesce("narrow_guess", "broad_guess", fallback).alias("guess")
        )
    )
    return lookup_join(examples, lookup, ["narrow"]).select(
        "api_id", "eye_color", "holdout", "guess.*"
    )


def compute_holdout_accuracy(predictions: DataFrame) -> float | None:
    """Return the exact-match accuracy on the holdout set."""
    return (
        predictions.where("holdout")
        .agg(F.expr("avg(int(predicted_color = eye_color))"))
        .first()[0]
    )
