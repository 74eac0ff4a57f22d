"""Archive web pages as WARC records with payload deduplication."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorehouse.llm.joining import salted_join
from lorehouse.llm.texts import null_to_empty
from lorehouse.llm.warc import (
    CHUNK_BYTES,
    chunk_records,
    extract_header_field,
    write_archives,
)
from lorehouse.operators.key_filter import BloomFilter
from lorehouse.sources.scratch import materialize

# Smaller payloads are not deduplicated, since the reference would be about as large as the payload.
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to ``output_dir`` and return the file manifest.

    Among pages with identical payloads of at least ``MIN_REVISIT_BYTES``, the one with the smallest id (nulls last) is
    written as a ``response`` and the rest as ``revisit`` records that refer to it. Only these payloads are shuffled.
    A null ``html`` is treated as empty and a null ``url`` as ``about:blank``. Line breaks and spaces in URLs are
    percent-encoded. Duplicate rows produce duplicate records. Other columns are ignored, and empty input writes no
    files. ``fetched_at`` is in UTC.
    """
    url = F.coalesce("url", F.lit("about:blank"))
    for character in "\r\n ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    pages = pages.select(
        "page_id",
        url.alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )

    original = F.min(
        F.struct(F.isnull("page_id").alias("is_unnumbered"), "page_id", "record_id")
    )
    groups = pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy(
        "digest"
    )
    groups = materialize(
        groups.agg(original.alias("original"), F.count("*").alias("group_size")).where(
            "group_size > 1"
        )
    )
    duplicate_filter = BloomFilter.of(groups, ["digest"])
    candidates = salted_join(
        duplicate_filter.possible(pages),
        groups,
        "digest",
        spread_by="page_id",
        how="left",
    )
    records = _build_records(
        duplicate_filter.excluded(pages).unionByName(
            candidates, allowMissingColumns=True
        ),
        fetched_at,
    )
    return write_archives(
        chunk_records(records, chunk_bytes), output_dir, in_order=True
    )


def index_archived_pages(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per record from the chunks that ``read_archives`` returns for a page archive.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. They are computed on read for a response and
    taken from the headers for a revisit. ``refers_to`` is the ``page_id`` of a revisit's original record.
    """
    record_type = extract_header_field("warc_head", "WARC-Type")
    declared_bytes = extract_header_field("http_head", "Content-Length").cast("long")
    declared_digest = F.substring_index(
        extract_header_field("warc_head", "WARC-Payload-Digest"), ":", -1
    )
    is_revisit = F.col("record_type") == "revisit"
    last_chunks = chunks.where("is_last").withColumn("record_type", record_type)
    return last_chunks.select(
        extract_header_field("warc_head", "Page-ID").cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.col("bytes_so_far"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("sha256_so_far"))
        .alias("payload_digest"),
        "record_type",
        extract_header_field("warc_head", "Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
        extract_header_field("warc_head", "WARC-Target-URI").alias("url"),
    )


def _record_id() -> Column:
    """Build a name-based UUID, so a page's record id is stable across runs and task retries."""
    name_hash = F.md5(
        F.concat_ws(" ", F.col("page_id").cast("string"), "url", "digest")
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_records(pages: DataFrame, fetched_at: datetime) -> DataFrame:
    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(stored_payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original.page_id")),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Date": f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Target-URI": F.col("url"),
    }
    warc_header = _format_header("WARC/1.1", fields)
    return pages.withColumns(
        {"warc_head": warc_header, "http_head": http_header, "payload": stored_payload}
    )


def _format_header(start_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Format a header block: the start line, one line per non-null field, and a terminating blank line."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))
