"""Linked list traversal, for example to order pages that each reference the next page.

Uses pointer jumping (Wyllie, 1979): each iteration doubles both the traversed prefix of a list and the jump distance,
so a list of ``n`` links takes ``log2(n)`` iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorehouse.operators.joins import lookup_join
from lorehouse.session import run_concurrently
from lorehouse.sources.scratch import materialize, materialize_measured

# Maximum number of links that a task collects into one array. Larger lists are traversed with joins instead.
MAX_LINKS_IN_TASK = 50_000


def traverse_linked_lists(
    links: DataFrame,
    heads: DataFrame,
    max_links_in_task: int = MAX_LINKS_IN_TASK,
    link_count: float = math.inf,
) -> DataFrame:
    """Return the nodes reachable from each list's head, stopping at a null link, a dangling link or a cycle.

    ``links`` has one row per ``list_id`` and ``address``, with a globally unique ``node`` id, the ``next`` address and
    a ``weight``. ``heads`` has the first ``address`` of each ``list_id``. The result has ``list_id``, ``node``, a
    1-based ``position`` and ``weight_before``, the cumulative weight of the preceding nodes.

    ``links`` is read several times, so materialize it if it is expensive to compute. Passing a known upper bound as
    ``link_count`` can skip the check for large lists.
    """
    large_list_ids = (
        links.groupBy("list_id")
        .count()
        .where(F.col("count") > max_links_in_task)
        .select("list_id")
    )
    if link_count <= max_links_in_task or large_list_ids.isEmpty():
        return _traverse_in_arrays(links, heads)
    large_list_ids = materialize(large_list_ids)
    small_list_nodes = _traverse_in_arrays(
        lookup_join(links, large_list_ids, ["list_id"], "left_anti"), heads
    )
    return small_list_nodes.unionByName(
        _traverse_with_joins(
            lookup_join(links, large_list_ids, ["list_id"], "left_semi"), heads
        )
    )


def _traverse_in_arrays(links: DataFrame, heads: DataFrame) -> DataFrame:
    """Collect each small list into an array and traverse it by pointer jumping, using one shuffle."""
    link = F.struct("index", "successor", "address", "node", "weight")
    lists = (
        _with_indexes(links)
        .groupBy("list_id")
        .agg(F.sort_array(F.collect_list(link)).alias("links"))
    )

    def double_path(state: Column, _: Column) -> Column:
        def follow_pointer(index: Column) -> Column:
            return F.try_element_at(state.jumps, index)

        path = F.concat(state.path, F.transform(state.path, follow_pointer))
        return F.struct(
            path.alias("path"), F.transform(state.jumps, follow_pointer).alias("jumps")
        )

    head_index_sql = "int(nullif(array_position(links.address, address), 0))"
    initial_state = F.expr(
        f"struct(array({head_index_sql}) AS path, links.successor AS jumps)"
    )
    final_state = F.aggregate(
        F.expr("sequence(0, int(log2(size(links))))"), initial_state, double_path
    )
    # Cycles revisit nodes, so keep only the first occurrence of each.
    ordered_links = F.transform(
        F.array_distinct(F.array_compact(final_state.path)),
        lambda index: F.element_at("links", index),
    )

    visited = lists.join(heads, "list_id").select(
        "list_id", F.posexplode(ordered_links).alias("steps", "link")
    )
    preceding_window = (
        Window.partitionBy("list_id")
        .orderBy("steps")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return visited.select(
        "list_id",
        "link.node",
        F.expr("steps + 1L AS position"),
        F.zeroifnull(F.sum("link.weight").over(preceding_window)).alias(
            "weight_before"
        ),
    )


def _with_indexes(links: DataFrame) -> DataFrame:
    """Add each link's 1-based ``index`` in its list and its ``successor`` index, within the same partition."""
    indexed = links.withColumn(
        "index", F.row_number().over(Window.partitionBy("list_id").orderBy("node"))
    )
    endpoints = indexed.selectExpr(
        "*", "stack(2, address, index, next, NULL) AS (meeting_point, offered)"
    )
    with_successor = endpoints.withColumn(
        "successor",
        F.max("offered").over(Window.partitionBy("list_id", "meeting_point")),
    )
    return with_successor.where("offered IS NULL")


def _traverse_with_joins(links: DataFrame, heads: DataFrame) -> DataFrame:
    """Traverse lists of any size with joins, making one pass over the links per pointer-jumping iteration."""
    targets = links.selectExpr("list_id", "address AS next", "node AS target")
    jumps = materialize(
        lookup_join(links, targets, ["list_id", "next"], "inner").select(
            "node", "target", "weight"
        )
    )
    head_links = links.join(heads, ["list_id", "address"])
    visited = materialize(
        head_links.selectExpr(
            "list_id", "node", "1L AS position", "0L AS weight_before"
        )
    )
    jump_length, may_have_more = 1, True
    while may_have_more:
        (visited, metrics), jumps = _double_pointers(visited, jumps, jump_length)
        jump_length *= 2
        may_have_more = metrics["farthest"] == jump_length
    return visited


def _double_pointers(visited: DataFrame, jumps: DataFrame, jump_length: int) -> list:
    next_nodes = visited.join(jumps, "node").selectExpr(
        "list_id",
        "target AS node",
        f"position + {jump_length} AS position",
        "weight_before + weight AS weight_before",
    )
    updated_visited = (
        visited.unionByName(next_nodes)
        .groupBy("list_id", "node")
        .agg(
            F.min("position").alias("position"),
            F.min_by("weight_before", "position").alias("weight_before"),
        )
    )
    next_jumps = jumps.selectExpr(
        "node AS target", "target AS beyond", "weight AS more"
    )
    joined = lookup_join(jumps, next_jumps, ["target"], "inner")
    doubled_jumps = joined.selectExpr(
        "node", "beyond AS target", "weight + more AS weight"
    )
    return run_concurrently(
        visited.sparkSession,
        lambda: materialize_measured(updated_visited, farthest=F.max("position")),
        lambda: materialize(doubled_jumps),
    )
