"""Shared streaming job logic: reading an input folder, restarting safely and replaying a table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lorehouse.functions.times import utc_now
from lorehouse.schema import TableSpec
from lorehouse.sources.files import Folder
from lorehouse.sources.scratch import create_scratch_folder, scratch_scope
from lorehouse.sources.table import CommitMetadata, TableStore, Table


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files with the ``source`` schema into tables in ``target``.

    The checkpoint and state are both stored under ``streams/<name>`` in the target. Rows are timestamped with
    ``run_time`` if given, otherwise with the processing time of their micro-batch.
    """

    name: str
    source: TableSpec

    def __init__(self, target: TableStore, run_time: datetime | None = None) -> None:
        self.spark = target.spark
        self.target = target
        self.state = TableStore(target.spark, f"{target.root}/streams/{self.name}")
        self._run_time = run_time

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations. Only those defined here are pushed down to the file scan."""
        return stream_df

    @abstractmethod
    def apply(self, rows: DataFrame, receipt: CommitMetadata) -> None:
        """Process one prepared micro-batch.

        After a crash the last batch is retried with the same ``receipt``, its idempotency key. A non-idempotent write
        must commit ``receipt`` with its rows and be skipped if the table's commit metadata already contains it.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def now(self) -> datetime:
        return self._run_time or utc_now()

    def start(
        self,
        input_path: str,
        trigger_interval: str | None = None,
        max_delivery_bytes: int | None = None,
    ) -> StreamingQuery:
        """Poll ``input_path`` at an interval such as ``"1 minute"``. Without one, process the available files and stop."""
        reader = self.spark.readStream.schema(self.source.ddl).option(
            "recursiveFileLookup", True
        )
        if max_delivery_bytes:
            reader = reader.option("maxBytesPerTrigger", max_delivery_bytes)
        writer = self.prepare(reader.parquet(input_path)).writeStream.foreachBatch(
            self._deliver
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.state.root}/checkpoint")

    @scratch_scope()
    def replay(self, rows: DataFrame, deliveries: int = 3) -> DataFrame:
        """Replay a stored table through the job and return the result.

        Rows are split round-robin into ``deliveries`` micro-batches, so each spans the whole table and most rows arrive
        late. The stream stops after each batch and restarts from its checkpoint.
        """
        folder = Folder(self.spark, create_scratch_folder(self.spark, "deliveries"))
        batched_df = rows.withColumn(
            "delivery", F.monotonically_increasing_id() % deliveries
        )
        batched_df.write.parquet(folder.resolve("waiting"), partitionBy="delivery")
        folder.make("inbox")
        for batch_index in range(deliveries):
            if folder.exists(f"waiting/delivery={batch_index}"):
                folder.move(f"waiting/delivery={batch_index}", f"inbox/{batch_index}")
                self.start(folder.resolve("inbox")).awaitTermination()
        return self.result()

    @scratch_scope()
    def _deliver(self, rows: DataFrame, batch_id: int) -> None:
        # Batch ids are only unique within a checkpoint, which the query id identifies.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.apply(rows, {f"stream/{self.name}": f"{query_id}/{batch_id}"})


def append_once(table: Table, rows: DataFrame, receipt: CommitMetadata) -> None:
    """Append a micro-batch idempotently, skipping it if an earlier attempt already committed it."""
    if not table.carries(receipt):
        table.append(rows, receipt)
        table.merge_small_folders()
