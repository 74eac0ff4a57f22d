"""Verify that sketches and samples stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest

from lorehouse.plans.crosscheck import with_numeric_measures, round_to_decimal
from lorehouse.plans.estimates import queries, sketches
from lorehouse.plans.estimates.sampling import stratified_sample
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = "SELECT entity_type, CAST(date_trunc('month', loaded_at) AS DATE), list(api_id) FROM raw_records"
    _, exact = run_sql(
        data_dir, f"{sql} WHERE loaded_at IS NOT NULL GROUP BY ALL ORDER BY 1, 2"
    )
    seen_ids = defaultdict(set)
    for (entity, month, ids), row in zip(
        exact,
        collect_sorted_rows(queries.approx_distinct_records(spark, data_dir)),
        strict=True,
    ):
        seen_ids[entity] |= set(ids)
        assert row[:3] == (entity, month, len(ids))
        assert row[3:] == pytest.approx(
            (len(set(ids)), len(seen_ids[entity])), rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    unpivot_sql = f"SELECT *, unnest(['height', 'mass']) AS measure, unnest([h, m]) AS v FROM {with_numeric_measures('people')}"
    sql = f"SELECT homeworld_id, measure, list({round_to_decimal('v')} ORDER BY v) FROM ({unpivot_sql})"
    _, exact = run_sql(
        data_dir,
        f"{sql} WHERE v IS NOT NULL AND homeworld_id IS NOT NULL GROUP BY ALL ORDER BY 1, 2",
    )
    for (*group_key, values), row in zip(
        exact,
        collect_sorted_rows(queries.approx_measure_quantiles(spark, data_dir)),
        strict=True,
    ):
        assert row[:3] == (*group_key, len(values))
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[3:], strict=True):
            min_rank = math.floor((quantile - 0.01) * len(values))
            max_rank = math.ceil((quantile + 0.01) * len(values))
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def assert_heavy_hitters(result_df, exact_counts):
    total = sum(exact_counts.values())
    reported = {(row.entity_type, row.api_id): row for row in result_df.collect()}
    assert {
        key for key, count in exact_counts.items() if count > 0.002 * total
    } <= reported.keys()
    for key, row in reported.items():
        assert (
            exact_counts[key]
            >= 0.001 * total
            >= abs(row.estimated_rows - exact_counts[key])
            and row.total_rows == total
        )


def test_frequent_records(spark, data_dir):
    _, rows = run_sql(data_dir, "SELECT entity_type, api_id FROM raw_records")
    assert_heavy_hitters(
        queries.frequent_staged_records(spark, data_dir), Counter(rows)
    )


def test_frequent_records_when_cardinality_far_exceeds_sketch_size(spark):
    staged_df = spark.range(0, 300_000, 1, 3).selectExpr(
        "'a:b' AS entity_type",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 480 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3 ELSE id END AS api_id",
    )
    assert_heavy_hitters(
        sketches.find_frequent_records(staged_df),
        Counter(map(tuple, staged_df.collect())),
    )


def test_stratified_sample_selects_ten_percent_per_gender(spark, data_dir):
    sample = queries.stratified_people_sample(spark, data_dir).collect()
    _, strata = run_sql(
        data_dir,
        "SELECT gender, list(api_id ORDER BY api_id) FROM people GROUP BY gender",
    )
    assert len(sample) == sum(math.ceil(len(ids) / 10) for _, ids in strata)
    for gender, ids in strata:
        sampled = {
            row.api_id: (row.stratum_size, row.weight)
            for row in sample
            if row.gender == gender
        }
        assert len(sampled) == math.ceil(len(ids) / 10) and sampled.keys() <= set(ids)
        assert set(sampled.values()) == {(len(ids), len(ids) / len(sampled))}
        if len(ids) >= 1_000:
            assert (
                0.3 <= len(sampled.keys() & ids[: len(ids) // 2]) / len(sampled) <= 0.7
            )


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(2_000).selectExpr("id", "nullif(id % 3, 0) AS kind")
    sample = collect_sorted_rows(stratified_sample(df, "kind", "id"))
    assert sample == collect_sorted_rows(
        stratified_sample(df.repartition(5), "kind", "id")
    )
    assert sample != collect_sorted_rows(stratified_sample(df, "kind", "id", seed=1))
