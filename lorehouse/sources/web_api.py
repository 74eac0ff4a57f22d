"""Fetch paginated listings from a web API inside Spark tasks.

This module has no lorehouse imports and is pickled by value, so executors do not need the library installed.
"""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and a timeout in seconds. Returns the status and the body, both None if there was no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]

_RESPONSE_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "step": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "body": pa.string(),
        "is_page": pa.bool_(),
        "next_url": pa.string(),
    }
)
_RESPONSES_PER_BATCH = 256


@dataclass(frozen=True)
class CrawlPolicy:
    """Timeout, retry, checkpoint and concurrency settings. ``connections`` defaults to one per cluster core."""

    timeout_seconds: float = 10.0
    tries: int = 4
    first_pause_seconds: float = 0.5
    pages_between_saves: int = 500
    connections: int | None = None


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send one GET request. URLs come from the data, so schemes other than HTTP and HTTPS are skipped."""
    if not url.lower().startswith(("http://", "https://")):
        return None, None
    try:
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, ValueError, http.client.HTTPException):
        return None, None


def fetch_listings(
    frontier_df: DataFrame, transport: Transport, policy: CrawlPolicy
) -> DataFrame:
    """Fetch up to ``pages_between_saves`` pages per ``(run_id, url)`` and return all responses, including failures.

    Pagination is sequential, so the parallelism is across listings. The requests are sent every time the result is
    evaluated, so materialize it before reusing it.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            {"run_id": row["run_id"], "step": step, **response}
            for batch in batches
            for row in batch.to_pylist()
            for step, response in enumerate(_paginate(row["url"], transport, policy))
        )
        while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _RESPONSE_SCHEMA)

    num_partitions = (
        policy.connections or frontier_df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        frontier_df.select("run_id", "url")
        .repartition(num_partitions, "run_id")
        .mapInArrow(fetch_partition, from_arrow_schema(_RESPONSE_SCHEMA))
    )


def _paginate(
    url: str | None, transport: Transport, policy: CrawlPolicy
) -> Iterator[dict]:
    visited: set[str] = set()
    while url and url not in visited and len(visited) < policy.pages_between_saves:
        visited.add(url)
        responses = list(_request_with_retries(url, transport, policy))
        yield from responses
        url = responses[-1]["next_url"]


def _request_with_retries(
    url: str, transport: Transport, policy: CrawlPolicy
) -> Iterator[dict]:
    """Yield each attempt's response, retrying with exponential backoff until a valid page or a non-retryable error."""
    for attempt in range(policy.tries):
        if attempt:
            time.sleep(policy.first_pause_seconds * 2 ** (attempt - 1))
        status, body = transport(url, policy.timeout_seconds)
        page = _parse_page(body) if status == 200 else None
        yield {
            "url": url,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
            "status": status,
            "body": body,
            "is_page": page is not None,
            "next_url": str(page["next"]) if page and page.get("next") else None,
        }
        if page or (status in range(400, 500) and status not in (408, 429)):
            return


def _parse_page(body: str | None) -> dict | None:
    try:
        page = json.loads(body or "")
    except ValueError:
        return None
    return (
        page
        if isinstance(page, dict) and isinstance(page.get("results"), list)
        else None
    )
