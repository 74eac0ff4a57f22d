"""Input datasets with one Parquet table per source, plus a temporary lake and warehouse for running jobs on them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lorehouse.operators.skew import repartition_if_small
from lorehouse.schema import API_PAGES, EXTRACT_RUNS, LAKE_OBJECTS, TableSpec
from lorehouse.sources.lake import Lake
from lorehouse.sources.scratch import create_scratch_folder
from lorehouse.sources.warehouse import Warehouse

# The built-in queries use this fixed run timestamp so that their output is deterministic.
RUN_TIME = datetime(2026, 7, 1)


class Dataset:
    """A read-only set of tables stored as ``<folder>/<table name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(spec.ddl).parquet(self._path(spec))

    def crawl_tables(self) -> tuple[DataFrame, DataFrame]:
        """Read the extract runs and API responses. Small response files are repartitioned to parallelize parsing."""
        return self.read(EXTRACT_RUNS), repartition_if_small(self.read(API_PAGES))

    def objects(self, entity: str) -> DataFrame:
        """Read the lake objects whose key starts with ``<entity>/``."""
        objects_df = self.read(LAKE_OBJECTS)
        return objects_df.where(objects_df.object_key.startswith(f"{entity}/"))

    def warehouse(self, *specs: TableSpec) -> Warehouse:
        """Create a scratch warehouse seeded with the given tables. Only partitioned tables are copied."""
        warehouse = Warehouse(
            self.spark, create_scratch_folder(self.spark, "warehouse")
        )
        for spec in specs:
            if spec.partition_by:
                warehouse.table(spec).replace(self.read(spec))
            else:
                warehouse.table(spec).adopt(self._path(spec))
        return warehouse

    def empty_lake(self) -> Lake:
        """Create an empty scratch lake."""
        return Lake(self.spark, create_scratch_folder(self.spark, "lake"))

    def lake(self, entity: str | None = None) -> Lake:
        """Create a scratch lake seeded with the dataset's objects, optionally filtered to one entity."""
        lake = self.empty_lake()
        lake.put(self.objects(entity) if entity else self.read(LAKE_OBJECTS))
        return lake

    def _path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"
