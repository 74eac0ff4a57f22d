"""Round-trip and byte-level tests for WARC archives. The pages and corrupt archives are synthetic."""

import gzip
import hashlib
from pathlib import Path

import pytest

from lorehouse.llm import crosscheck, queries
from lorehouse.llm.page_archive import archive_pages, index_archived_pages
from lorehouse.llm.tables import TABLE_SCHEMAS
from lorehouse.llm.warc import read_archives, write_archives
from tests.catalogue import JULY
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import assert_matches_sql, make_df

WARC_HEADER = b"WARC/1.0\r\nwarc-record-id: <urn:a>\r\nWARC-Type: resource\r\ncontent-length: 5\r\n\r\n"
RESOURCE_RECORD = WARC_HEADER + b"\xff\r\n\r\n" + b"\r\n\r\n"


def make_manifest_df(spark, path):
    return make_df(spark, "path string", [(str(path),)])


def test_round_trip_handles_revisit_records_edge_cases_and_payload_skew(
    spark, tmp_path, large_cluster
):
    hot_html = "é" * 50
    short_html = "x" * 99
    forged_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (page_id, "http://example.invalid/", hot_html) for page_id in range(10, 700)
    ]
    rows += [
        (1, None, None),
        (2, "a b\r\nWARC-Type: x", forged_header),
        (3, "c", short_html),
        (4, "d", short_html),
        (None, "e", hot_html),
    ]
    rows.append(rows[0])
    manifest_df = archive_pages(
        make_df(spark, TABLE_SCHEMAS["pages"], rows),
        f"{tmp_path}/odd 100% näme",
        JULY,
        chunk_bytes=33,
    )
    index_df = index_archived_pages(read_archives(manifest_df, chunk_bytes=50))
    expected = []
    for page_id, _, html in sorted(rows, key=lambda row: row[0] or 0):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 10)
            if html == hot_html and page_id != 10
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert collect_sorted_rows(index_df.drop("url")) == expected
    assert collect_sorted_rows(index_df.where("page_id < 3"), "url") == [
        ("a%20b%0D%0AWARC-Type:%20x",),
        ("about:blank",),
    ]


def test_large_payload_streams_in_chunks_with_running_digests(spark, tmp_path, prose):
    html = prose.text(400_000)
    manifest_df = archive_pages(
        make_df(spark, TABLE_SCHEMAS["pages"], [(1, "u", html)]),
        str(tmp_path / "first"),
        JULY,
    )
    warc_bytes = gzip.decompress(
        Path(manifest_df.first().path.removeprefix("file:")).read_bytes()
    )
    assert warc_bytes.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    ) and warc_bytes.endswith(f"\n{html}\r\n\r\n".encode())

    chunks_df = read_archives(manifest_df)
    end_offsets = [2**20, 2**21, len(html)]
    assert collect_sorted_rows(
        chunks_df, "chunk_no", "bytes_so_far", "sha256_so_far", "is_last"
    ) == [
        (i, end, hashlib.sha256(html[:end].encode()).hexdigest(), i == 2)
        for i, end in enumerate(end_offsets)
    ]
    copy_manifest_df = write_archives(
        chunks_df.union(chunks_df).repartition(4), str(tmp_path / "second")
    )
    assert (
        gzip.decompress(
            Path(copy_manifest_df.first().path.removeprefix("file:")).read_bytes()
        )
        == warc_bytes
    )


def test_reads_uncompressed_external_archives_and_rolls_files_at_size_limit(
    spark, tmp_path
):
    (tmp_path / "other.warc").write_bytes(
        b"".join(RESOURCE_RECORD.replace(b"urn:a", b"urn:%d" % i) for i in range(20))
    )
    chunks_df = read_archives(make_manifest_df(spark, tmp_path / "other.warc"))
    assert (
        collect_sorted_rows(chunks_df, "http_head", "data")
        == [("", b"\xff\r\n\r\n")] * 20
    )
    assert (
        collect_sorted_rows(
            write_archives(chunks_df, str(tmp_path), archive_bytes=1), "records"
        )
        == [(1,)] * 20
    )


@pytest.mark.parametrize(
    "damaged",
    [
        RESOURCE_RECORD[:-6],
        RESOURCE_RECORD[:-1],
        RESOURCE_RECORD + b"<html>",
        RESOURCE_RECORD.replace(b": 5", b": 0"),
    ],
)
def test_read_fails_on_corrupt_archive(spark, tmp_path, damaged):
    (tmp_path / "damaged.warc").write_bytes(damaged)
    with pytest.raises(Exception, match="DataQualityError"):
        read_archives(make_manifest_df(spark, tmp_path / "damaged.warc")).collect()


def test_write_fails_on_missing_chunk(spark, tmp_path):
    (tmp_path / "whole.warc").write_bytes(RESOURCE_RECORD)
    chunks_df = read_archives(
        make_manifest_df(spark, tmp_path / "whole.warc"), chunk_bytes=2
    )
    with pytest.raises(Exception, match="do not add up"):
        write_archives(chunks_df.where("chunk_no != 1"), str(tmp_path))


def test_handles_empty_input(spark, tmp_path):
    manifest_df = archive_pages(
        make_df(spark, TABLE_SCHEMAS["pages"], []), str(tmp_path), JULY
    )
    assert read_archives(manifest_df).collect() == [] == list(tmp_path.iterdir())


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.warc_round_trip(spark, sample_dir),
        sample_dir,
        crosscheck.ARCHIVED_PAGES_SQL,
    )
