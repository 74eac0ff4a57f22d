"""Tests for the live crawler, using a fake transport function in place of an HTTP server."""

import io
import json
import urllib.error
from collections import Counter
from unittest import mock

import pytest

from lorehouse.plans.ingest.audit import audit_runs
from lorehouse.plans.ingest.crawls import Crawls
from lorehouse.plans.ingest.live import SAVED_RESPONSES, crawl
from lorehouse.schema import EXTRACT_RUNS
from lorehouse.sources.web_api import CrawlPolicy, http_get
from tests.catalogue import make_crawl_run, make_df
from tests.comparing import crash_before_publishing, collect_sorted_rows

POLICY = CrawlPolicy(
    tries=4, first_pause_seconds=0, pages_between_saves=3, connections=2
)


def make_fake_transport(links, failures=None):
    """Build a transport that returns any ``failures`` listed for a URL, then serves its page from ``links``."""
    request_counts = Counter()

    def transport(url, timeout):
        request_counts[url] += 1
        pending_failures = (failures or {}).get(url, [])[request_counts[url] - 1 :]
        if pending_failures or url not in links:
            return pending_failures[0] if pending_failures else (404, "")
        return 200, json.dumps({"next": links[url], "results": [{"url": url}]})

    return transport


def make_page_links(prefix, num_pages, last_link=None):
    return {f"{prefix}{i}": f"{prefix}{i + 1}" for i in range(1, num_pages)} | {
        f"{prefix}{num_pages}": last_link
    }


def test_crawl_stops_on_last_page_cycle_or_persistent_failure(spark, lake):
    links = (
        make_page_links("long", 7)
        | make_page_links("ring", 5, "ring2")
        | make_page_links("self", 1, "self1")
        | make_page_links("gone", 2, "x")
    )
    failures = {
        "long2": [(None, None), (429, ""), (200, '{"results": [')],
        "down1": [(503, "")] * 9,
    }
    start_urls = ["long1", "ring1", "self1", "gone1", "down1"]
    runs_df = make_df(
        spark,
        EXTRACT_RUNS,
        [make_crawl_run(run_id, url) for run_id, url in enumerate(start_urls)],
    )
    saved_count = crawl(runs_df, lake, make_fake_transport(links, failures), POLICY)

    responses_df = lake.read(SAVED_RESPONSES)
    assert collect_sorted_rows(responses_df, "fetch_id") == [
        (i + 1,) for i in range(saved_count)
    ]
    assert collect_sorted_rows(
        audit_runs(Crawls(runs_df, responses_df)),
        "run_id",
        "outcome",
        "pages",
        "failed_fetches",
    ) == [
        (0, "complete", 7, 3),
        (1, "cycle", 5, 0),
        (2, "cycle", 1, 0),
        (3, "broken", 2, 1),
        (4, "broken", 0, 4),
    ]
    attempts = collect_sorted_rows(
        responses_df.where("url = 'long2'"), "fetch_id", "status"
    )
    assert [status for _, status in attempts] == [None, 429, 200, 200]


def test_interrupted_and_failed_crawls_resume_without_refetching_saved_pages(
    spark, lake
):
    links = make_page_links("page", 8)
    runs_df = make_df(spark, EXTRACT_RUNS, [make_crawl_run(1, "page1")])
    with crash_before_publishing(SAVED_RESPONSES.name, after=1):
        crawl(runs_df, lake, make_fake_transport(links), POLICY)
    assert (
        crawl(runs_df, lake, make_fake_transport(links, {"page6": [(403, "")]}), POLICY)
        == 3
    )
    assert crawl(runs_df, lake, make_fake_transport(links), POLICY) == 3
    assert crawl(runs_df, lake, make_fake_transport(links), POLICY) == 0
    assert collect_sorted_rows(lake.read(SAVED_RESPONSES).where("is_page"), "url") == [
        (url,) for url in links
    ]


@pytest.mark.parametrize(
    "outcome, expected",
    [
        (mock.MagicMock(status=200, read=lambda: "Céa".encode()), (200, "Céa")),
        (urllib.error.HTTPError("", 503, "", None, io.BytesIO(b"busy")), (503, "busy")),
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("no route"), (None, None)),
    ],
)
def test_http_get_returns_response_on_success_and_error(outcome, expected):
    with mock.patch("urllib.request.urlopen", side_effect=[outcome]) as mock_urlopen:
        assert http_get("https://example.invalid/api/people/", 2.5) == expected
    assert mock_urlopen.call_args.kwargs["timeout"] == 2.5


def test_http_get_never_opens_local_files():
    assert http_get(f"file://{__file__}", 1) == (None, None)
