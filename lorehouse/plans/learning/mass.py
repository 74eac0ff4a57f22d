"""Impute missing mass values.

Mass follows a power law in height, so the model is linear in log space. A ridge regression adds an offset for each
height bin, gender and colour to capture differences in build between species.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.measures import MEASURES, with_measures
from lorehouse.plans.learning.features import HEIGHT_BIN_WIDTH, is_holdout, log_bin
from lorehouse.sources.scratch import materialize_measured

_CATEGORICAL_COLUMNS = [
    "height_band",
    "gender",
    "hair_color",
    "skin_color",
    "eye_color",
]
# Feature hashing bounds the model size regardless of the cardinality of the colour columns.
_NUM_HASHED_FEATURES = 512
# L2 penalty as a pseudo-count: each offset shrinks as if there were this many extra examples with a zero offset.
_REGULARIZATION_WEIGHT = 30.0
# Scale up log height so that its coefficient is effectively unregularized.
_HEIGHT_SCALE = 1_000.0
# Predictions are clamped to the range of positive measures that the catalogue can represent.
_LOG_MASS_RANGE = (math.log(1e-10), math.log(1e7))


def build_mass_examples(people: DataFrame) -> DataFrame:
    """Return people with a positive ``height``, with ``mass`` (null unless positive), ``holdout`` and the features."""
    valid_people = with_measures(people).where("height > 0")
    cleaned = valid_people.withColumns(
        {name: F.expr(f"double(if({name} > 0, {name}, NULL))") for name in MEASURES}
    )
    examples = cleaned.withColumns(
        {
            "holdout": is_holdout("mass"),
            "height_band": log_bin("height", HEIGHT_BIN_WIDTH),
        }
    )
    return examples.select("api_id", "height", "mass", "holdout", *_CATEGORICAL_COLUMNS)


def train_mass_model(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit the model on the labelled, non-holdout examples. Return None if there are none.

    Examples with identical features are first averaged into one weighted row, which gives the same least-squares fit.
    """
    training = examples.where("mass IS NOT NULL AND NOT holdout")
    averaged = training.groupBy("height", *_CATEGORICAL_COLUMNS).agg(
        F.avg(F.ln("mass")).alias("label"), F.count("*").alias("people")
    )
    weighted_examples, metrics = materialize_measured(averaged, people=F.sum("people"))
    if not metrics["people"]:
        return None
    ridge = LinearRegression(
        regParam=_REGULARIZATION_WEIGHT / metrics["people"],
        standardization=False,
        solver="normal",
        weightCol="people",
    )
    return ridge.fit(_with_features(weighted_examples))


def predict_mass(examples: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add ``predicted_mass``, which is null if ``model`` is None."""
    passthrough_cols = ["api_id", "height", "mass", "holdout"]
    if model is None:
        return examples.selectExpr(*passthrough_cols, "double(NULL) AS predicted_mass")
    lower_bound, upper_bound = map(F.lit, _LOG_MASS_RANGE)
    predicted_mass = F.exp(F.least(F.greatest("prediction", lower_bound), upper_bound))
    return model.transform(_with_features(examples)).select(
        *passthrough_cols, predicted_mass.alias("predicted_mass")
    )


def compute_holdout_mae(predictions: DataFrame) -> float | None:
    """Return the mean absolute error in log mass on the holdout set."""
    return (
        predictions.where("holdout")
        .agg(F.expr("avg(abs(ln(predicted_mass / mass)))"))
        .first()[0]
    )


def _with_features(examples: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=_CATEGORICAL_COLUMNS,
        categoricalCols=_CATEGORICAL_COLUMNS,
        outputCol="kinds",
    )
    hashed = hasher.transform(
        examples.withColumn("log_height", F.ln("height") * _HEIGHT_SCALE)
    )
    return VectorAssembler(
        inputCols=["log_height", "kinds"], outputCol="features"
    ).transform(hashed)
