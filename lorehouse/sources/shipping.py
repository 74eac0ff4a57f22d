"""Distribute the library to executors so Python tasks can import it even where it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from lorehouse.sources.files import TemporaryFolder
from lorehouse.sources.scratch import get_shared_folder

_ARCHIVE_NAME = "lorehouse-code.zip"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, once per application.

    This is a no-op if the library is already running from an archive, as with ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    with _lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        folder = TemporaryFolder(spark, get_shared_folder(spark), "lorehouse-code")
        folder.write_new(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(folder.resolve(_ARCHIVE_NAME))
