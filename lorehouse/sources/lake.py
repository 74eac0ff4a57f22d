"""The data lake: raw JSON records stored under keys such as ``people/17.json``.

One file per record would cause a small-files problem at scale, so the lake uses UTF-8 JSON Lines files partitioned by
entity, with one line per object. Each body is stored as a string, so malformed JSON is preserved as is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorehouse.errors import TableError
from lorehouse.functions.urls import key_folder
from lorehouse.operators.joins import exclude_keys
from lorehouse.schema import LAKE_OBJECTS, TIMESTAMP_TYPE, Field, TableSpec, fields
from lorehouse.sources.files import Folder
from lorehouse.sources.table import (
    Check,
    CommitMetadata,
    TableStore,
    Table,
    TableVersion,
)

_MIN_BYTES_PER_TASK = 16 * 2**20
_MAX_BYTES_PER_TASK = 512 * 2**20

# Identifies the API response an object came from; null for imported objects.
_LINEAGE_FIELDS = fields(
    run_id="bigint", fetch_id="bigint", position="int", fetched_at=TIMESTAMP_TYPE
)

OBJECTS = TableSpec(
    "objects",
    (*LAKE_OBJECTS.fields, *_LINEAGE_FIELDS, Field("folder", "string")),
    key=("object_key", "folder"),
    partition_by="folder",
    format="json",
)


class Lake(TableStore):
    """Table store for the lake's objects and quarantined records."""

    @property
    def objects(self) -> Table:
        return self.table(OBJECTS)

    def entity(self, name: str, version: TableVersion | None = None) -> DataFrame:
        """Read the objects whose key starts with ``<name>/``. Partition pruning skips other entities' files."""
        return self.objects.read(version).where(F.col("folder") == name)

    def layers(self, name: str, version: TableVersion | None = None) -> DataFrame:
        """Like :meth:`entity`, but include superseded objects, as returned by :meth:`Table.layers`.

        The transform reads these and drops superseded rows after flattening, to avoid shuffling the JSON bodies.
        """
        return self.objects.layers(version).where(F.col("folder") == name)

    def put(
        self,
        objects_df: DataFrame,
        metadata: CommitMetadata | None = None,
        check: Check | None = None,
    ) -> None:
        """Upsert objects by key. Keys must be unique within ``objects_df``."""
        self.objects.upsert(_add_line_columns(objects_df), metadata, check)

    def exchange(self, removed_df: DataFrame, added_df: DataFrame) -> None:
        """Rewrite the lake, deleting the keys in ``removed_df`` and inserting ``added_df`` under a subset of them."""
        remaining_df = exclude_keys(self.objects.read(), removed_df, ["object_key"])
        self.objects.replace(
            remaining_df.unionByName(
                _add_line_columns(added_df).selectExpr(*OBJECTS.casts)
            )
        )

    def compact(self, objects_df: DataFrame | None = None) -> int:
        """Overwrite the lake with ``objects_df`` (default: its current objects), coalesced according to data size.

        No shuffle is needed. The new files are read back to validate the row count before they replace the old ones.
        """
        objects_df = self.objects.read() if objects_df is None else objects_df
        expected_count, size_bytes = objects_df.selectExpr(
            "count(*)", "sum(octet_length(object_key) + octet_length(body))"
        ).first()
        num_tasks = _compute_write_task_count(
            size_bytes or 0, self.spark.sparkContext.defaultParallelism
        )

        def check_row_count(written_df: DataFrame) -> None:
            actual_count = written_df.where("object_key IS NOT NULL").count()
            if actual_count != expected_count:
                raise TableError(
                    f"compaction wrote {actual_count} of {expected_count} objects; the lake is unchanged"
                )

        return self.objects.replace(
            _add_line_columns(objects_df).coalesce(num_tasks), check=check_row_count
        )


def read_json_lines(spark: SparkSession, root: str, entity: str = "") -> DataFrame:
    """Read externally produced JSON Lines files under ``root`` or ``root/entity`` as lake objects.

    Each non-blank line becomes an object, keyed by its file path relative to ``root`` and a hash of the line. By
    convention, files starting with a dot or an underscore, such as ``_SUCCESS``, are ignored. For one document per
    file, see :mod:`lorehouse.sources.bucket`.
    """
    folder = Folder(spark, root)
    lines_df = spark.read.text(
        folder.resolve(entity or "."), recursiveFileLookup=True
    ).where("trim(value) != ''")
    # The path is percent-encoded. Escape plus signs so they are not decoded as spaces.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    key = F.concat_ws(
        "#",
        F.substr(path, F.lit(len(folder.resolve(".").rstrip("/")) + 2)),
        F.sha2("value", 256),
    )
    written_at = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros("_metadata.file_modification_time"),
        F.lit("1970-01-01").cast(TIMESTAMP_TYPE),
    )
    objects_df = lines_df.select(
        key.alias("object_key"),
        F.col("value").alias("body"),
        written_at.alias("written_at"),
    )
    return objects_df.dropDuplicates(["object_key"])


def _compute_write_task_count(size_bytes: int, num_cores: int) -> int:
    """Return a task count that uses all cores, subject to the minimum and maximum bytes per task."""
    return max(
        math.ceil(size_bytes / _MAX_BYTES_PER_TASK),
        min(num_cores, size_bytes // _MIN_BYTES_PER_TASK),
        1,
    )


def _add_line_columns(objects_df: DataFrame) -> DataFrame:
    missing_columns = {
        field.name: F.lit(None)
        for field in _LINEAGE_FIELDS
        if field.name not in objects_df.columns
    }
    return objects_df.withColumns(
        {**missing_columns, "folder": key_folder("object_key")}
    )
