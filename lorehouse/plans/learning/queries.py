"""Record matching and machine learning jobs that run on a directory of Parquet tables."""

from __future__ import annotations

import logging

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from lorehouse.plans.learning import body_types, duplicates, eye_color, mass
from lorehouse.plans.learning.matching import match_new_people
from lorehouse.schema import PEOPLE, PEOPLE_FEED
from lorehouse.sources.dataset import Dataset
from lorehouse.sources.scratch import materialize

log = logging.getLogger(__name__)


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings: names on the same homeworld that differ by one character."""
    return duplicates.find_similar_names(Dataset(spark, data_dir).read(PEOPLE))


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate person records that the upsert key cannot detect."""
    return duplicates.cluster_duplicates(Dataset(spark, data_dir).read(PEOPLE))


def impute_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a regression model, then use the saved model to predict mass for everyone with a height."""
    dataset = Dataset(spark, data_dir)
    examples = mass.build_mass_examples(dataset.read(PEOPLE))
    model = mass.train_mass_model(examples)
    if model:
        model_path = f"{dataset.warehouse().root}/models/mass"
        model.save(model_path)
        model = LinearRegressionModel.load(model_path)
    predictions = mass.predict_mass(examples, model)
    log.info(
        "mean absolute error in log mass on the holdout: %s",
        mass.compute_holdout_mae(predictions),
    )
    return predictions


def impute_eye_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, then use the saved model to predict eye colour for everyone."""
    dataset = Dataset(spark, data_dir)
    examples = eye_color.build_eye_color_examples(dataset.read(PEOPLE))
    model = dataset.warehouse().refresh(
        eye_color.EYE_COLOR_MODEL, eye_color.train_eye_color_model(examples)
    )
    predictions = materialize(eye_color.predict_eye_color(examples, model))
    log.info(
        "accuracy on the holdout: %s", eye_color.compute_holdout_accuracy(predictions)
    )
    return predictions


def body_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save five body type clusters, then assign everyone with both height and mass to a cluster."""
    dataset = Dataset(spark, data_dir)
    people = dataset.read(PEOPLE)
    saved_clusters = dataset.warehouse().refresh(
        body_types.BODY_TYPES, body_types.fit_body_types(people)
    )
    return body_types.assign_body_types(people, saved_clusters)
