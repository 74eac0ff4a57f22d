"""Tests for mart results, refreshes and maintenance, using a dataset small enough to verify by hand."""

import json
from datetime import date, datetime

import pytest
from lorehouse.plans.history.backfill import backfill_gender_stats, read_snapshots
from lorehouse.schema import MARTS, RAW_RECORDS
from tests.catalogue import make_df, person
from tests.comparing import collect_sorted_rows

SAMPLE_PEOPLE = [
    person(1, "Aro", height="172", mass="77", eye_color="blue", gender="male"),
    person(2, "Bex", height="172", mass="78.25", eye_color="blue", gender="male"),
    person(
        3, "Céa", height="96", mass="unknown", eye_color="red, blue", gender="female"
    ),
    person(4, "Dov", height="175", mass="1,358", eye_color="unknown", gender="n/a"),
    person(5, "Eli", height="unknown", gender="unknown"),
    person(6, "Fen", height="200", mass="20", eye_color="brown"),
]
INVALID_KEY_CASES = [
    [{"category": "tallest", "rank": 1}] * 2,
    [{"category": "tallest"}],
]


def get_refresh_times(warehouse):
    return [warehouse.read(spec).first().updated_at for spec in MARTS]


def test_single_month_backfill_preserves_other_snapshots(spark, warehouse):
    def make_history_df(gender):
        payload = json.dumps({"name": "Aro", "gender": gender})
        common = {"entity_type": "people", "raw_json": payload}
        rows = [
            {
                "id": month,
                "api_id": month,
                "loaded_at": datetime(2026, month, 9),
                **common,
            }
            for month in (1, 3, 4)
        ]
        return make_df(spark, RAW_RECORDS, rows)

    def collect_snapshots():
        return collect_sorted_rows(
            read_snapshots(warehouse).selectExpr(
                "month(month)", "gender", "total_count"
            )
        )

    backfill_gender_stats(make_history_df("male"), warehouse)
    backfill_gender_stats(make_history_df("female"), warehouse, date(2026, 3, 15))
    assert collect_snapshots() == [(1, "male", 1), (3, "female", 2), (4, "male", 3)]
    backfill_gender_stats(make_history_df(None), warehouse, date(2026, 3, 1))
    assert collect_snapshots() == [(1, "male", 1), (4, "male", 3)]
