"""Atomic commits for tables of plain Parquet or JSON files.

Spark's overwrite mode deletes the old files before the new ones exist. Here every write goes to a new folder under
``data/`` and is committed only when a numbered manifest under ``_versions/`` lists it. Readers therefore see either the
old or the new version, a failed job leaves the old one intact, and nothing is deleted. Each table has a single writer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from lorehouse.errors import DataQualityError, TableError
from lorehouse.functions.times import JSON_TIME_OPTIONS
from lorehouse.operators.constraints import violates_primary_key
from lorehouse.operators.joins import prefilter_by_keys, prune_files
from lorehouse.schema import TableSpec
from lorehouse.sources.files import Folder
from lorehouse.sources.scratch import measure

CommitMetadata = Mapping[str, Any]
Check = Callable[[DataFrame], None]

LAYER_COLUMN = "_layer"

# Pending upserts are compacted into the base files once they exceed this fraction of the base row count.
MAX_PENDING_RATIO = 0.5
# Number of pending upserts at which the most recent ones are compacted together.
MAX_PENDING_UPSERTS = 8
# Number of appended folders above which the small ones are worth compacting.
MAX_FOLDERS = 64

_READ_OPTIONS = {"json": {**JSON_TIME_OPTIONS, "mode": "FAILFAST"}}
_WRITE_OPTIONS = {"json": JSON_TIME_OPTIONS}


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table.

    ``base`` and ``upserts`` map data folders to their row counts, oldest first. ``marks`` holds metadata that jobs
    commit atomically with their rows, such as their progress.
    """

    number: int
    schema: str
    base: dict[str, int] = field(default_factory=dict)
    upserts: dict[str, int] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    @property
    def folders(self) -> list[str]:
        return [*self.base, *self.upserts]

    def without(self, previous_folders: Collection[str]) -> TableVersion:
        """Exclude an earlier version's folders. The remaining folders contain every row written since that version."""

        def exclude_previous(folders: dict[str, int]) -> dict[str, int]:
            return {
                folder: row_count
                for folder, row_count in folders.items()
                if folder not in previous_folders
            }

        return replace(
            self,
            base=exclude_previous(self.base),
            upserts=exclude_previous(self.upserts),
        )


class Table:
    """A versioned table. A missing table reads as empty and is created by the first write.

    ``on_commit`` is called after each commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        on_commit: Callable[[Table], None] | None = None,
    ) -> None:
        self._announce = on_commit
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._seen = TableVersion(0, spec.ddl)

    def exists(self) -> bool:
        return self.version().number > 0

    def create(self) -> Table:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._publish(self.version(), None)
        return self

    def version(self) -> TableVersion:
        """Return the current version, which is numbered 0 if the table does not exist."""
        number = self._newest_number()
        if self._seen.number != number:
            self._seen = TableVersion(
                **json.loads(self._folder.read_text(_get_version_path(number)))
            )
        if self._seen.schema != self.spec.ddl:
            raise TableError(
                f"{self._folder.path} has the columns ({self._seen.schema}), not ({self.spec.ddl})"
            )
        return self._seen

    def mark(self, name: str) -> Any:
        """Return the latest commit metadata value for ``name``, or None."""
        return self.version().marks.get(name)

    def carries(self, marks: CommitMetadata) -> bool:
        """Return whether all of ``marks`` are committed, so a restarted job can tell if its write succeeded."""
        return marks.items() <= self.version().marks.items()

    def read(
        self, version: TableVersion | None = None, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read the current or the given version. Later writes do not affect the returned DataFrame.

        ``wanted`` is a best-effort key filter: rows with other keys may be dropped to avoid shuffling them.
        """
        version = version or self.version()
        if wanted is not None:
            df = self.layers(version)
            if self.spec.sorted_by:
                df = prune_files(df, wanted, self.spec.sorted_by)
            return get_current_rows(
                prefilter_by_keys(df, wanted, self.spec.key), self.spec.key
            )
        base_df = self._scan(*version.base)
        if not version.upserts:
            return base_df
        upserts_df = get_current_rows(
            self._stack([[folder] for folder in version.upserts]), self.spec.key
        )
        return upserts_df.unionByName(self._not_replaced(base_df, version.upserts))

    def layers(self, version: TableVersion | None = None) -> DataFrame:
        """Read all stored rows without a shuffle, including those superseded by an upsert.

        Select the columns you need first, keeping ``LAYER_COLUMN`` if present, then call :func:`get_current_rows`.
        """
        version = version or self.version()
        return self._stack(
            [list(version.base), *([folder] for folder in version.upserts)]
        )

    def replace(
        self,
        df: DataFrame,
        marks: CommitMetadata | None = None,
        check: Check | None = None,
    ) -> int:
        """Overwrite the table and return the new row count.

        ``check`` validates the written files and can raise to abort the commit. A null or duplicate primary key also
        aborts it.
        """
        version = self.version()
        written = self._write(df, check)
        self._publish(replace(version, base=written, upserts={}), marks)
        return sum(written.values())

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> int:
        """Append rows and return their count. If the table has a key, the appended keys must be new."""
        version = self.version()
        written = self._write(df)
        self._publish(replace(version, base=version.base | written), marks)
        return sum(written.values())

    def upsert(
        self,
        df: DataFrame,
        marks: CommitMetadata | None = None,
        check: Check | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows with a matching key. ``check`` validates the new rows as written.

        Uses merge-on-read, so only the new rows are written. Existing rows are rewritten once pending upserts make up
        a large fraction of the table, which keeps the write cost proportional to the size of the changes.
        """
        version = self.version()
        written = self._write(df, check)
        if not version.base:
            updated_version = replace(version, base=written)
        elif sum((version.upserts | written).values()) > MAX_PENDING_RATIO * sum(
            version.base.values()
        ):
            remaining = self._write(self._not_replaced(self.read(version), written))
            updated_version = replace(version, base=remaining | written, upserts={})
        else:
            updated_version = replace(
                version, upserts=self._with_room(version.upserts) | written
            )
        self._publish(updated_version, marks)

    def merge_small_folders(self) -> None:
        """Compact the smaller half of the base folders into one if there are more than ``MAX_FOLDERS``."""
        version = self.version()
        if len(version.base) > MAX_FOLDERS:
            small_folders = sorted(version.base, key=version.base.get)[
                : len(version.base) // 2 + 1
            ]
            retained = {
                folder: row_count
                for folder, row_count in version.base.items()
                if folder not in small_folders
            }
            self._publish(
                replace(
                    version, base=retained | self._write(self._scan(*small_folders))
                ),
                None,
            )

    def folders_in_use(self) -> list[str]:
        """Return the current version's folders. Others under ``data/`` can be deleted once no running job uses them."""
        return [self._folder.resolve(folder) for folder in self.version().folders]

    def adopt(self, path: str) -> None:
        """Register the existing files at ``path`` as an unpartitioned table's content. They are never modified."""
        if self.spec.partition_by:
            raise TableError(
                f"{self.spec.name} is partitioned, so its rows must be copied in"
            )
        location = Folder(self.spark, path).resolve(".")
        count = measure(self._scan(location).select(F.lit(1)), count=F.count("*"))[
            "count"
        ]
        self._publish(replace(self.version(), base={location: count}, upserts={}), None)

    def _with_room(self, upserts: dict[str, int]) -> dict[str, int]:
        """At the upsert limit, compact the last two, extending back while the previous is no larger than their total."""
        if len(upserts) < MAX_PENDING_UPSERTS:
            return upserts
        folders = list(upserts)
        row_counts = list(upserts.values())
        start = len(folders) - 2
        while start > 0 and row_counts[start - 1] <= sum(row_counts[start:]):
            start -= 1
        compacted_df = get_current_rows(
            self._stack([[folder] for folder in folders[start:]]), self.spec.key
        )
        return dict(zip(folders[:start], row_counts)) | self._write(compacted_df)

    def _stack(self, layers: list[list[str]]) -> DataFrame:
        scans = [self._scan(*folders) for folders in layers]
        if len(scans) == 1:
            return scans[0]
        return reduce(
            DataFrame.union,
            [
                df.withColumn(LAYER_COLUMN, F.lit(index))
                for index, df in enumerate(scans)
            ],
        )

    def _not_replaced(self, df: DataFrame, upserts: Collection[str]) -> DataFrame:
        """Anti-join ``df`` against the keys in the ``upserts`` folders. Unaffected partitions bypass the join."""
        keys = list(self.spec.key)
        partition_col = self.spec.partition_by
        upsert_keys_df = self._scan(*upserts).select(*keys)
        if partition_col not in keys:
            return df.join(upsert_keys_df, keys, "left_anti")
        partitions = {
            name
            for folder in upserts
            for name in self._folder.subfolders(folder, f"{partition_col}=*")
        }
        partition_values = sorted(
            unquote(name.partition("=")[2]) for name in partitions
        )
        is_affected = F.coalesce(F.col(partition_col).cast("string"), F.lit("")).isin(
            "", *partition_values
        )
        return df.where(~is_affected).unionByName(
            df.where(is_affected).join(upsert_keys_df, keys, "left_anti")
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.spec.casts)

    def _write(self, df: DataFrame, check: Check | None = None) -> dict[str, int]:
        """Write ``df`` to a new folder and return ``{folder: row_count}``, or an empty dict if it has no rows."""
        spec = self.spec
        folder = f"data/write=w{uuid.uuid4().hex}"
        observation = Observation()
        df = self._conform(df).withColumn("_bad_key", violates_primary_key(spec))
        if spec.sorted_by:
            df = df.orderBy(spec.sorted_by)
        observed_df = df.observe(
            observation,
            F.expr("count(*) AS rows"),
            F.expr("count_if(_bad_key) AS bad_keys"),
        )
        observed_df.drop("_bad_key").write.options(
            **_WRITE_OPTIONS.get(spec.format, {})
        ).save(self._folder.resolve(folder), spec.format, partitionBy=spec.partition_by)
        counts = observation.get
        if counts["bad_keys"]:
            raise DataQualityError(
                f"{counts['bad_keys']} rows have a null or doubled key; {spec.name} is unchanged"
            )
        written = {folder: counts["rows"]} if counts["rows"] else {}
        if check:
            check(self._scan(*written))
        return written

    def _scan(self, *folders: str) -> DataFrame:
        spec = self.spec
        if not folders:
            return self._conform(
                self.spark.range(0).selectExpr(
                    *[f"NULL AS {name}" for name in spec.columns]
                )
            ).limit(0)
        reader = self.spark.read.schema(spec.ddl).options(
            **_READ_OPTIONS.get(spec.format, {})
        )
        paths = [self._folder.resolve(folder) for folder in folders]
        if not spec.partition_by:
            return reader.load(paths, spec.format)
        df = reader.load(paths, spec.format, basePath=self._folder.resolve("data"))
        # Spark reads an empty-string partition value back as null.
        return df.select(*spec.columns).fillna("", spec.partition_by)

    def _publish(self, version: TableVersion, marks: CommitMetadata | None) -> None:
        next_version = replace(
            version, number=version.number + 1, marks={**version.marks, **(marks or {})}
        )
        if not self._folder.write_new(
            _get_version_path(next_version.number), json.dumps(asdict(next_version))
        ):
            raise TableError(
                f"another job has changed {self._folder.path}; nothing was published"
            )
        if self._announce:
            self._announce(self)

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        number, stride = self._seen.number, 1
        while stride:
            if self._folder.exists(_get_version_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number


class TableStore:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current version of a table."""
        return self.table(spec).read()

    def refresh(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(spec)
        table.replace(df)
        return table.read()


def get_current_rows(layers_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter the output of :meth:`Table.layers` to the rows not superseded by a later upsert."""
    if LAYER_COLUMN not in layers_df.columns:
        return layers_df
    layer_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(LAYER_COLUMN)))
    return (
        layers_df.withColumn("_age", layer_rank)
        .where("_age = 1")
        .drop("_age", LAYER_COLUMN)
    )


def _get_version_path(number: int) -> str:
    return f"_versions/{number:010d}.json"
