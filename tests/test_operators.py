"""Compare the skew-safe operators with plain Spark or brute-force reference implementations."""

import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lorehouse.errors import DataQualityError
from lorehouse.operators import sequences
from lorehouse.operators.chains import MAX_LINKS_IN_TASK, traverse_linked_lists
from lorehouse.operators.components import connected_components
from lorehouse.operators.constraints import check_constraints
from lorehouse.operators.joins import (
    as_of_join,
    lookup_join,
    prefilter_by_keys,
    prune_files,
    exclude_keys,
)
from lorehouse.operators.near_matches import (
    drop_isolated,
    find_one_edit_edges,
    find_one_edit_pairs,
)
from lorehouse.operators.skew import find_hot_keys
from lorehouse.schema import PEOPLE
from tests.catalogue import make_df, person
from tests.comparing import collect_sorted_rows

SKEWED_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with one third zero keys, one third null keys, many tied times, and nulls in time and value."""
    return spark.range(SKEWED_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END AS key",
        "nullif(pmod(hash(id), 5), 0) AS time",
        "if(pmod(hash(id, 1), 300) < 2 OR id < 900, pmod(hash(id, 2), 1000), NULL) AS value",
    )


@pytest.mark.parametrize("keys", [["key"], [], ["id"]])
def test_sliced_scans_match_window_functions(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    pairs = {
        "number": (sequences.row_number(), F.row_number().over(window)),
        "sum": (
            sequences.sum_before("value"),
            F.zeroifnull(F.sum("value").over(preceding_window)),
        ),
        "total": (
            sequences.total("value"),
            F.sum("value").over(Window.partitionBy(*keys)),
        ),
        "max": (sequences.max_before("value"), F.max("value").over(preceding_window)),
        "earlier": (
            sequences.last_non_null_before("value"),
            F.last("value", True).over(preceding_window),
        ),
        "later": (
            sequences.first_non_null_after("value"),
            F.expr("lead(value) IGNORE NULLS").over(window),
        ),
        "previous": (
            sequences.lag_struct("value"),
            F.lag(F.struct("value")).over(window),
        ),
        "following": (
            sequences.lead_struct("value"),
            F.lead(F.struct("value")).over(window),
        ),
    }
    sliced = sequences.order_within_keys(skewed, keys, ["time", "id"]).scan(
        **{name: pair[0] for name, pair in pairs.items()}
    )
    assert collect_sorted_rows(sliced.rows) == collect_sorted_rows(
        skewed.withColumns({name: pair[1] for name, pair in pairs.items()})
    )


def test_chained_scan_skips_slices_emptied_by_filter(skewed):
    first_scan = sequences.order_within_keys(skewed, ["key"], ["id"]).scan(
        number=sequences.row_number()
    )
    result_df = (
        first_scan.where("number % 4000 = 0")
        .scan(before=sequences.lag_struct("number"))
        .rows
    )
    assert collect_sorted_rows(result_df, "key", "number", "before.number") == [
        (None, 4000, None),
        (None, 8000, 4000),
        (0, 4000, None),
        (0, 8000, 4000),
    ]


def test_only_hot_keys_are_split_into_small_slices(skewed):
    sliced_df = find_hot_keys(skewed, ["key"], ["time", "id"]).with_slice_number(
        skewed, "slice"
    )
    slice_sizes_df = sliced_df.groupBy("key", "slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < SKEWED_ROWS / 6
    assert collect_sorted_rows(
        slice_sizes_df.where("slice IS NOT NULL").select("key").distinct()
    ) == [(None,), (0,)]


def test_more_shuffle_partitions_produce_smaller_slices(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 200)
    df = session.range(SKEWED_ROWS)
    slice_sizes_df = (
        find_hot_keys(df, [], ["id"])
        .with_slice_number(df, "slice")
        .groupBy("slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2 * SKEWED_ROWS / 200


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, large_cluster, how):
    dimension_df = spark.range(0, 500, 2).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = lookup_join(skewed, dimension_df, ["key"], how)
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(dimension_df, "key", how)
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    rng = random.Random(1)
    left_rows, right_rows = (
        [(rng.choice([None, 1, 1, 1, 2, i]), rng.randrange(60), i) for i in range(size)]
        for size in (600, 80)
    )

    def find_expected_match(key, time):
        key_matches = [(t, i) for k, t, i in right_rows if key is not None and k == key]
        candidates = [
            (t, i) for t, i in key_matches if (t >= time if forward else t <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    left_df, right_df = (
        spark.createDataFrame(rows, "key long, time long, id long")
        for rows in (left_rows, right_rows)
    )
    joined_df = as_of_join(
        left_df, right_df, ["key"], ("time", "id"), ("time", "id"), forward
    )
    assert collect_sorted_rows(joined_df, "id", "match.id") == [
        (i, find_expected_match(key, time)) for key, time, i in left_rows
    ]


@pytest.mark.parametrize("max_links_in_task", [0, 20, MAX_LINKS_IN_TASK])
def test_traverse_linked_lists_with_array_and_join_strategies(spark, max_links_in_task):
    rng = random.Random(2)
    linked_lists = {
        1: {i: i + 1 for i in range(150)},
        2: {i: (i + 1) % 32 for i in range(32)},
        3: {i: i + 1 for i in range(40)} | {40: 17} | {i: 5 for i in range(100, 200)},
        4: {0: 0},
        5: {1: 2},
        6: {0: None, 1: 0},
        **{
            list_id: {i: rng.randrange(31) for i in range(30)}
            for list_id in range(7, 15)
        },
    }
    links, expected = [], []
    for list_id, successors in linked_lists.items():
        for node, next_node in successors.items():
            links.append(
                (
                    list_id,
                    str(node),
                    list_id * 1_000 + node,
                    None if next_node is None else str(next_node),
                    node,
                )
            )
        node, path = 0, []
        while node in successors and node not in path:
            expected.append((list_id, list_id * 1_000 + node, len(path) + 1, sum(path)))
            path.append(node)
            node = successors[node]
    visited_df = traverse_linked_lists(
        spark.createDataFrame(
            links, "list_id long, address string, node long, next string, weight long"
        ),
        spark.createDataFrame(
            [(list_id, "0") for list_id in [*linked_lists, 99]],
            "list_id long, address string",
        ),
        max_links_in_task,
    )
    assert collect_sorted_rows(visited_df) == sorted(expected)


def test_traverse_linked_lists_at_single_task_limit(spark):
    size = MAX_LINKS_IN_TASK
    links_df = spark.range(size).selectExpr(
        "1L AS list_id",
        "string(id) AS address",
        "xxhash64(id) AS node",
        "string(id + 1) AS next",
        "2L AS weight",
    )
    visited_df = traverse_linked_lists(
        links_df, links_df.where("address = '0'").select("list_id", "address")
    )
    assert (
        visited_df.where(
            "node = xxhash64(position - 1) AND weight_before = 2 * (position - 1)"
        ).count()
        == size
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(700, node) for node in range(400, 700)],
        (800, 800),
    ]
    edges += [
        (rng.randrange(1_000, 1_300), rng.randrange(1_000, 1_300)) for _ in range(200)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_one_edit_pairs_match_brute_force(spark):
    alphabet = "aé🌙"
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product(alphabet, repeat=length)
    ]

    def generate_edits(word):
        splits = [
            (word[:i], word[i + num_removed :])
            for i in range(len(word) + 1)
            for num_removed in (0, 1)
        ]
        return {
            prefix + char + suffix
            for prefix, suffix in splits
            for char in ["", *alphabet]
        } - {word}

    df = spark.createDataFrame(
        [(1, word) for word in words] + [(2, "a"), (3, "aa")], "world long, word string"
    )
    expected = sorted(
        (1, word, neighbour)
        for word in words
        for neighbour in generate_edits(word) & set(words)
    )
    assert (
        collect_sorted_rows(
            find_one_edit_pairs(df, df, ["world"], "word"), "world", "a.word", "b.word"
        )
        == expected
    )


def test_one_edit_edges_link_substitutions_without_generating_all_pairs(spark):
    variants = [(i, f"a{chr(0x4E00 + i)}z") for i in range(1_000)]
    df = spark.createDataFrame(
        [*variants, (1_000, "az"), (1_001, "za")], "id long, word string"
    )
    expected = [(i, 0) for i in range(1, 1_000)] + [(i, 1_000) for i in range(1_000)]
    assert collect_sorted_rows(find_one_edit_edges(df, [], "word", "id")) == sorted(
        expected
    )


def test_drop_isolated_removes_only_strings_without_near_matches(spark):
    words = ["abcdefg"[:length] for length in range(8)]
    edits = [
        (word, i, num_removed)
        for word in words
        for i in range(len(word) + 1)
        for num_removed in (0, 1)
    ]
    word_pairs = [
        (word, word[:i] + "🌙" + word[i + num_removed :])
        for word, i, num_removed in edits
    ]
    paired_rows = [
        (world, word) for world, pair in enumerate(word_pairs) for word in pair
    ]
    df = spark.createDataFrame(
        [*paired_rows, (-1, "abcdef"), (-1, "xbcdey"), (-2, "abcdef")],
        "world long, word string",
    )
    assert collect_sorted_rows(drop_isolated(df, ["world"], "word")) == sorted(
        paired_rows
    )


def test_check_constraints_reports_all_violations(spark):
    check_constraints(
        make_df(spark, PEOPLE, [person(1, "🌙" * 255), person(2, "")]), PEOPLE
    )
    invalid_rows = [
        person(1, None),
        person(2, gender="g" * 21),
        person(3),
        person(3) | {"id": 4},
    ]
    with pytest.raises(
        DataQualityError,
        match=r"api_id unique \(1x\), gender too_long \(1x\), name not_null \(1x\)$",
    ):
        check_constraints(make_df(spark, PEOPLE, invalid_rows), PEOPLE)


@pytest.mark.parametrize("count", [0, 3, 1_000])
def test_key_filters_match_semi_and_anti_joins(spark, skewed, large_cluster, count):
    keys_df = spark.range(0, 7 * count, 7).selectExpr("int(id) AS id")
    expected = collect_sorted_rows(skewed.join(keys_df, "id", "left_semi"))
    assert (
        collect_sorted_rows(
            prefilter_by_keys(prune_files(skewed, keys_df, "id"), keys_df, ["id"])
        )
        == expected
    )
    assert collect_sorted_rows(
        exclude_keys(skewed, keys_df, ["id"])
    ) == collect_sorted_rows(skewed.join(keys_df, "id", "left_anti"))
