"""Cross-check every query expressible in SQL against DuckDB on sample, edge-case and empty tables."""

import pytest

from lorehouse.plans.history import crosscheck as history_sql
from lorehouse.plans.history import queries as history
from lorehouse.plans.ingest import queries as ingest
from lorehouse.plans.loading import queries as loading
from lorehouse.streaming import queries as streaming
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql

JSON_COLUMNS = {
    ingest.flatten_pages: ["record"],
    ingest.extract_people: ["body"],
    loading.export_people_json: ["document"],
    streaming.stream_land_pages: ["body"],
}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_staged_objects_get_unique_ids_above_existing_max(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    staged_df = history.stage_lake_objects(spark, data_dir)
    assert_matches_sql(staged_df.drop("id"), data_dir, history_sql.STAGED_OBJECTS_SQL)
    ids = run_sql(data_dir, "SELECT coalesce(max(id), 0) FROM raw_records")[
        1
    ] + collect_sorted_rows(staged_df, "id")
    assert ids == sorted(set(ids))
