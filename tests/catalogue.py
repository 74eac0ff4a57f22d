"""Builders for small test datasets. All names and URLs are synthetic."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from lorehouse.schema import (
    API_PAGES,
    EXTRACT_RUNS,
    LAKE_OBJECTS,
    PEOPLE,
    PEOPLE_FEED,
    PLANETS,
    RAW_RECORDS,
)

INPUT_TABLES = (
    EXTRACT_RUNS,
    API_PAGES,
    LAKE_OBJECTS,
    RAW_RECORDS,
    PEOPLE,
    PLANETS,
    PEOPLE_FEED,
)
API_URL = "https://example.invalid/api"
JANUARY, JUNE, JULY, AUGUST = (datetime(2026, month, 1) for month in (1, 6, 7, 8))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(spec, rows):
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({field.name: _ARROW_TYPES[field.type] for field in spec.fields}),
    )


def make_df(spark, spec, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_tables(folder, **rows):
    """Write all input tables to ``folder`` as Parquet. Tables not given in ``rows`` are written empty."""
    for spec in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(spec, rows.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def person(api_id, name="Aro", **values):
    """Build a row for the people table."""
    return {
        "id": api_id * 10,
        "api_id": api_id,
        "name": name,
        "created_at": JANUARY,
        "updated_at": JANUARY,
        **values,
    }


def feed_row(row_id, batch_id, api_id, name="Aro", **values):
    return {
        "row_id": row_id,
        "batch_id": batch_id,
        "extracted_at": JUNE,
        "api_id": api_id,
        "name": name,
        **values,
    }


def record(api_id, name="Aro", **values):
    """Build the API payload for a person."""
    return {"url": f"{API_URL}/people/{api_id}/", "name": name, **values}


def lake_object(key, body, written_at=JUNE):
    return {
        "object_key": key,
        "body": body if isinstance(body, str) else json.dumps(body),
        "written_at": written_at,
    }


def make_crawl_run(run_id, start_url="page-1", entity_type="people"):
    return {
        "run_id": run_id,
        "entity_type": entity_type,
        "start_url": start_url,
        "started_at": JUNE,
    }


def make_page(fetch_id, run_id, url, results, next_url=None):
    body = json.dumps({"count": len(results), "next": next_url, "results": results})
    return {
        "fetch_id": fetch_id,
        "run_id": run_id,
        "url": url,
        "fetched_at": JUNE,
        "status": 200,
        "body": body,
    }
