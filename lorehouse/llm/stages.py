"""Run pipeline stages in order with checkpoints, so an interrupted job resumes after its last completed stage.

Each stage attempt writes Parquet files to a new directory. A small commit marker, ``<stage>.json``, then records that
directory, the stage's input and its output row count. Uncommitted directories are never read, and nothing is deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lorehouse.errors import ConfigurationError
from lorehouse.llm.tables import read_table
from lorehouse.sources.files import Folder
from lorehouse.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Apply the uniquely named ``stages`` to the documents in ``data_dir`` and return the last stage's output.

    Stages with a commit marker in ``output_dir`` are skipped. A marker from a different input directory or stage order
    raises an error. Changes to the tables or to a stage's code are not detected and require a new ``output_dir``.
    """
    folder = Folder(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    input_dir = Folder(spark, str(data_dir)).resolve(".")
    for name, stage in stages:
        if not folder.exists(marker_file := f"{name}.json"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, data_dir).write.parquet(folder.resolve(attempt_dir))
            row_count = spark.read.parquet(folder.resolve(attempt_dir)).count()
            folder.write_new(
                marker_file,
                json.dumps(
                    {"input": input_dir, "folder": attempt_dir, "rows": row_count}
                ),
            )
        marker = json.loads(folder.read_text(marker_file))
        if marker["input"] != input_dir:
            raise ConfigurationError(
                f"the stage {name} in {output_dir} was made from {marker['input']}, not {input_dir}"
            )
        docs = spark.read.parquet(folder.resolve(marker["folder"]))
        input_dir = marker["folder"]
        log.info("%s left %d rows in %s", name, marker["rows"], input_dir)
    return docs
