"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005) whose width scales with the corpus.

Rows are partitioned into numbered blocks. Each block builds a sparse local sketch, and a :class:`MergeTree` sums the
sketches by stripe and returns the merged counters to each block. Each item adds a few bytes to the shuffle, and even
a hot item that makes up a third of the corpus is sent only once per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lorehouse.llm.merge_tree import SEGMENT_SCHEMA, MergeTree, decode_merge_results
from lorehouse.llm.words import mix64
from lorehouse.sources.shipping import distribute_library

# With these settings, 1.4% of the items that occur once are overcounted.
DEPTH = 2
COUNTERS_PER_ITEM = 8

Estimator = Callable[[np.ndarray], np.ndarray]


class CountMinSketch:
    """A sketch sized for about ``num_items`` items, with counters that saturate at ``ceiling``."""

    def __init__(self, num_items: int, ceiling: int = 1 << 60) -> None:
        self._width = max(num_items, 1) * COUNTERS_PER_ITEM
        self._tree = MergeTree.of(
            np.add, DEPTH * num_items, DEPTH * self._width, ceiling
        )

    def apply(
        self,
        df: DataFrame,
        extract_items: Callable[[pa.Table], np.ndarray],
        transform: Callable[[pa.Table, Estimator], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Build the sketch in one pass over each ``block`` of ``df``, then transform each block in a second pass.

        ``extract_items`` converts a block to 64-bit hashes. ``transform`` receives the block and an estimator, which
        must be called with exactly that block's items, in any order. The estimator returns each item's global count.
        Estimates are consistent across blocks and never undercount, up to the ceiling.
        """
        distribute_library(df.sparkSession)
        segments = df.groupBy("block").applyInArrow(
            lambda block: self._sketch(block, extract_items(block)), SEGMENT_SCHEMA
        )
        cogrouped = df.groupBy("block").cogroup(
            self._tree.answers(segments).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda block, results: transform(
                block, lambda items: self._estimate(items, results)
            ),
            schema,
        )

    def _counters(self, items: np.ndarray) -> np.ndarray:
        """Return each item's counter index in each sketch row. Counters are numbered consecutively across rows."""
        rows = np.arange(DEPTH, dtype=np.uint64)[:, None]
        return (mix64(items + rows) % self._width + rows * self._width).view(np.int64)

    def _sketch(self, block: pa.Table, items: np.ndarray) -> pa.Table:
        counters, counts = np.unique(self._counters(items), return_counts=True)
        return self._tree.pieces(
            block["block"][0].as_py(), counters, np.minimum(counts, self._tree.ceiling)
        )

    def _estimate(self, items: np.ndarray, results: pa.Table) -> np.ndarray:
        _, inverse, counts = np.unique(
            self._counters(items), return_inverse=True, return_counts=True
        )
        merged_counts = (
            np.minimum(counts, self._tree.ceiling) + decode_merge_results(results)[0]
        )
        return merged_counts[inverse].min(axis=0)
