"""Read and write WARC 1.1 archives as a table of chunks, so that no record has to fit in memory.

The table has one row per ``record_id`` and zero-based ``chunk_no``. Each row holds part of the payload in ``data`` and
repeats the record's headers as text in ``warc_head`` and ``http_head``. A record with no payload has one empty chunk.

Tasks open files directly, on any file system that Arrow supports: a shared disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.errors import DataQualityError
from lorehouse.llm.tasks import (
    Batches,
    arrow_schema,
    batch_rows,
    map_batches,
    split_batches,
)
from lorehouse.sources.files import Folder
from lorehouse.sources.scratch import materialize
from lorehouse.sources.task_files import resolve_filesystem

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
MAX_HEADER_BYTES = 1 << 20
MAX_READ_TASKS = 100_000

_CHUNK_COLUMNS = ("record_id", "chunk_no", "warc_head", "http_head", "data")
_READ_CHUNK_SCHEMA = (
    "record_id string, chunk_no int, warc_head string, http_head string, data binary,"
    " bytes_so_far long, sha256_so_far string, is_last boolean"
)
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 31
_CONTENT_LENGTH_PATTERN = re.compile(r"\nContent-Length:[ \t]*([0-9]+)", re.IGNORECASE)
_RECORD_ID_PATTERN = re.compile(r"\nWARC-Record-ID:[ \t]*(\S+)", re.IGNORECASE)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    r"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)


def extract_header_field(header_col: str, field_name: str) -> Column:
    """Extract ``field_name`` from the ``warc_head`` or ``http_head`` column, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(header_col, rf"(?i)\n{field_name}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split ``(record_id, warc_head, http_head, payload)`` rows into chunks, keeping each record's chunks in order."""
    last_chunk_no = F.greatest(
        F.ceil(F.octet_length("payload") / chunk_bytes) - 1, F.lit(0)
    ).cast("int")
    exploded = records.withColumn(
        "chunk_no", F.explode_outer(F.sequence(F.lit(0), last_chunk_no))
    )
    data = F.substring("payload", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    return exploded.withColumn("data", data).select(*_CHUNK_COLUMNS)


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    in_order: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Stream ``chunks`` into ``.warc.gz`` files and return a manifest with ``path``, ``records`` and ``bytes``.

    Set ``in_order`` to skip the shuffle if each record's chunks are already contiguous and sorted. The job fails if a
    record's chunks do not add up to its Content-Length. Each task attempt writes its own files, and only those from the
    attempt Spark commits are listed, so read the manifest rather than the directory. Empty input writes no files.
    """
    target = Folder(chunks.sparkSession, output_dir)
    target.make("")
    base_path = target.resolve(".")

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row for batch in split_batches(batches, "data") for row in batch.to_pylist()
        )
        for first_row in rows:
            yield pa.RecordBatch.from_pylist(
                [_write_archive(base_path, chain([first_row], rows), archive_bytes)]
            )

    chunks = chunks.select(*_CHUNK_COLUMNS)
    if not in_order:
        chunks = chunks.repartition("record_id").dropDuplicates(
            ["record_id", "chunk_no"]
        )
        chunks = chunks.sortWithinPartitions("record_id", "chunk_no")
    return materialize(
        map_batches(chunks, write_partition, "path string, records long, bytes long")
    )


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives listed in the ``path`` column of ``manifest`` into a table of chunks.

    Each chunk also has the payload's running size and checksum in ``bytes_so_far`` and ``sha256_so_far``, so the values
    on the ``is_last`` chunk cover the whole payload. A truncated or malformed archive fails the job.
    """
    schema = arrow_schema(_READ_CHUNK_SCHEMA)

    def read_partition(batches: Batches) -> Batches:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        chunks = (chunk for path in paths for chunk in _read_archive(path, chunk_bytes))
        return batch_rows(
            chunks, schema, lambda chunk: len(chunk["data"]) + len(chunk["warc_head"])
        )

    paths = manifest.select("path").dropna()
    return map_batches(
        paths.repartition(min(max(paths.count(), 1), MAX_READ_TASKS)),
        read_partition,
        _READ_CHUNK_SCHEMA,
    )


def _write_archive(output_dir: str, chunks: Iterator[dict], archive_bytes: int) -> dict:
    """Write complete records from ``chunks`` until the file reaches ``archive_bytes``, and return its manifest row."""
    path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
    record_count = 0
    fs, fs_path = resolve_filesystem(path)
    with fs.open_output_stream(
        fs_path, compression=None, buffer_size=CHUNK_BYTES
    ) as archive:
        for first_chunk in chunks:
            compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
            for data in _serialize_record(first_chunk, chunks):
                archive.write(compressor.compress(data))
            archive.write(compressor.flush())
            record_count += 1
            if archive.tell() >= archive_bytes:
                break
        return {"path": path, "records": record_count, "bytes": archive.tell()}


def _serialize_record(
    first_chunk: dict, remaining_chunks: Iterator[dict]
) -> Iterable[bytes]:
    http_header = first_chunk["http_head"].encode("latin-1")
    remaining_bytes = _parse_content_length(first_chunk["warc_head"]) - len(http_header)
    yield first_chunk["warc_head"].encode() + http_header
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        remaining_bytes -= len(chunk["data"])
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ) or remaining_bytes < 0:
            break
        yield chunk["data"] if remaining_bytes else chunk["data"] + _RECORD_END
        if not remaining_bytes:
            return
    raise DataQualityError(
        f"the chunks of WARC record {first_chunk['record_id']} do not add up to its Content-Length"
    )


def _read_archive(path: str, chunk_bytes: int) -> Iterator[dict]:
    fs, fs_path = resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_stream(fs_path), CHUNK_BYTES) as archive:
        while warc_header := _read_header(archive, MAX_HEADER_BYTES).decode(
            errors="replace"
        ):
            yield from _read_record(archive, warc_header, chunk_bytes)
            if archive.read(len(_RECORD_END)) != _RECORD_END:
                raise DataQualityError(
                    f"{path}: a WARC record does not end where its Content-Length says"
                )


def _read_record(
    archive: BinaryIO, warc_header: str, chunk_bytes: int
) -> Iterator[dict]:
    length = _parse_content_length(warc_header)
    record_id_match = _RECORD_ID_PATTERN.search(warc_header)
    http_header = (
        _read_header(archive, min(length, MAX_HEADER_BYTES))
        if _HTTP_CONTENT_TYPE_PATTERN.search(warc_header)
        else b""
    )
    payload_size = length - len(http_header)
    bytes_read = 0
    digest = hashlib.sha256()
    for chunk_no in count():
        data = archive.read(
            expected_bytes := min(chunk_bytes, payload_size - bytes_read)
        )
        if len(data) < expected_bytes:
            raise DataQualityError("a WARC archive ends in the middle of a record")
        digest.update(data)
        bytes_read += len(data)
        yield {
            "record_id": record_id_match and record_id_match[1],
            "chunk_no": chunk_no,
            "warc_head": warc_header,
            "http_head": http_header.decode("latin-1"),
            "data": data,
            "bytes_so_far": bytes_read,
            "sha256_so_far": digest.hexdigest(),
            "is_last": bytes_read == payload_size,
        }
        if bytes_read == payload_size:
            return


def _read_header(archive: BinaryIO, max_bytes: int) -> bytes:
    """Read lines up to and including the first blank line, stopping early at ``max_bytes``."""
    header = bytearray()
    while line := archive.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _parse_content_length(warc_header: str) -> int:
    if not warc_header.startswith("WARC/") or not (
        match := _CONTENT_LENGTH_PATTERN.search(warc_header)
    ):
        raise DataQualityError(f"not the head of a WARC record: {warc_header[:80]!r}")
    return int(match[1])
