"""Shingling, MinHash signatures and exact Jaccard comparison for a batch of texts within a task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lorehouse.llm.words import TokenizedTexts, run_starts, mix64, window_hashes

NUM_PERMUTATIONS = 128
# False negative rate: the chance that two sets at the similarity threshold share too few MinHash values to be compared.
MISS_PROBABILITY = 1e-7

_PERMUTATIONS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(
    1
)
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardSimilarity:
    """Near-duplicate criterion: Jaccard similarity of at least ``percent`` over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.match_threshold < 1
        ):
            raise ValueError(
                f"signatures of {NUM_PERMUTATIONS} coordinates cannot find the links of {self}"
            )

    @property
    def match_threshold(self) -> int:
        """The required number of matching MinHash values, with a false negative rate within ``MISS_PROBABILITY``."""
        similarity = self.percent / 100
        n = NUM_PERMUTATIONS
        binomial_pmf = (
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n)
        )
        return sum(cdf <= MISS_PROBABILITY for cdf in accumulate(binomial_pmf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than the shingle size forms a single shingle, and a text with no words has none.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        offsets = words.offsets.tolist()
        shingles = mix64(window_hashes(hashes, self.shingle_words))
        sets = []
        for start, end in zip(offsets, offsets[1:]):
            if end - start < self.shingle_words:
                sets.append(mix64(window_hashes(hashes[start:end], end - start)))
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(doc_shingles[run_starts(doc_shingles)])
        return sets

    def least_linked(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the lowest index in each set's connected component of the similarity graph. Sets must be non-empty."""
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(sets, sizes)
        adjacency = 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )
        labels = np.arange(len(sets))
        while True:
            new_labels = np.where(adjacency, labels, len(sets)).min(axis=1)
            if np.array_equal(new_labels, labels):
                return labels
            labels = new_labels[new_labels]


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return one signature per set: the low 32 bits of its minimum under each of ``NUM_PERMUTATIONS`` permutations.

    Empty sets get an all-zero signature.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    signatures = np.zeros((len(sets), NUM_PERMUTATIONS), np.uint32)
    signatures[sizes > 0] = np.transpose(
        [
            np.minimum.reduceat(elements * multiplier, starts)
            for multiplier in _PERMUTATIONS
        ]
    )
    return signatures


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes.

    Multiplies the incidence matrix of sets and shared elements by its transpose, in column chunks to bound memory.
    """
    _, element_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    num_columns = int((counts > 1).sum())
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, num_columns, chunk_size):
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
