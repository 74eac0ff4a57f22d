"""Entry points that run the approximate queries on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lorehouse.plans.estimates import sketches
from lorehouse.plans.estimates.sampling import stratified_sample
from lorehouse.schema import PEOPLE, RAW_RECORDS
from lorehouse.sources.dataset import Dataset


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per entity and day, then use the sketches to estimate the distinct records staged each month."""
    dataset = Dataset(spark, data_dir)
    sketches_df = dataset.warehouse().refresh(
        sketches.DAILY_SKETCHES,
        sketches.build_daily_sketches(dataset.read(RAW_RECORDS)),
    )
    return sketches.estimate_monthly_distinct_records(sketches_df)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of height and mass per homeworld in bounded memory."""
    return sketches.estimate_homeworld_quantiles(Dataset(spark, data_dir).read(PEOPLE))


def frequent_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters in the staging table without computing a count for every record."""
    return sketches.find_frequent_records(Dataset(spark, data_dir).read(RAW_RECORDS))


def stratified_people_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 10% sample of people per gender, for spot checks and quick mart estimates."""
    people_df = Dataset(spark, data_dir).read(PEOPLE)
    return stratified_sample(
        people_df.select("api_id", "name", "gender"), "gender", "api_id"
    )
