"""Word shingle sets and exact Jaccard similarity for a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffin.llm.words import (
    earlier,
    offsets,
    run_ids,
    run_positions,
    run_starts,
    mix64,
    word_hashes,
)

# Shingles found in more than _FEW_TEXTS texts are counted by matrix multiplication, in chunks of _COLUMNS columns.
_FEW_TEXTS = 16
_COLUMNS = 2048


@dataclass
class ShingleSets:
    """A batch of shingle sets, stored as concatenated 64-bit hashes (`elements`) and per-set `sizes`."""

    elements: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of ASCII-lowercased `width`-word shingles. A shorter text's words form one shingle."""
        hashes, word_counts = word_hashes(pc.ascii_lower(texts))
        shingles = hashes.copy()
        for lag in range(1, width):
            shingles *= 0x2545F4914F6CDD1D
            shingles += earlier(hashes, word_counts, lag, 0)
        n_partial = np.clip(word_counts, 1, width) - 1
        shingles = mix64(
            np.delete(
                shingles,
                np.repeat(offsets(word_counts)[:-1], n_partial)
                + run_positions(n_partial),
            )
        )
        bounds = offsets(word_counts - n_partial)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = run_starts(shingles)
        is_first[bounds[:-1][word_counts > 0]] = True
        return cls(
            shingles[is_first],
            np.diff(bounds - np.searchsorted(np.flatnonzero(~is_first), bounds)),
        )

    def overlaps(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
        order = np.argsort(self.elements)
        rows = run_ids(self.sizes)[order]
        columns = np.cumsum(run_starts(self.elements[order])) - 1
        doc_freqs = np.bincount(columns)[columns]
        is_rare = (doc_freqs > 1) & (doc_freqs <= _FEW_TEXTS)
        is_frequent = doc_freqs > _FEW_TEXTS

        overlaps = np.zeros((len(self.sizes), len(self.sizes)), np.int32)
        rare_rows = rows[is_rare].astype(np.intp)
        rare_columns = columns[is_rare]
        for lag in range(1, min(_FEW_TEXTS, len(self.sizes))):
            pair_idx = np.flatnonzero(rare_columns[lag:] == rare_columns[:-lag])
            np.add.at(
                overlaps.ravel(),
                rare_rows[pair_idx] * len(self.sizes) + rare_rows[pair_idx + lag],
                np.int32(1),
            )
        overlaps = overlaps + overlaps.T

        rows = rows[is_frequent]
        columns = np.cumsum(run_starts(columns[is_frequent])) - 1
        for chunk_start in range(0, columns.max(initial=-1) + 1, _COLUMNS):
            chunk = slice(
                *np.searchsorted(columns, [chunk_start, chunk_start + _COLUMNS])
            )
            incidence = np.zeros(
                (len(self.sizes), columns[chunk][-1] - chunk_start + 1), np.float32
            )
            incidence[rows[chunk], columns[chunk] - chunk_start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int32)
        return overlaps

    def are_similar(self, overlaps: np.ndarray, percent: int) -> np.ndarray:
        """Test each pair of different sets for at least `percent` Jaccard similarity, using exact integer arithmetic."""
        return overlaps * np.int64(100 + percent) >= np.add.outer(
            percent * self.sizes, percent * self.sizes
        )

    def groups(self, percent: int) -> np.ndarray:
        """Label each non-empty set with the smallest index in its connected component.

        Two sets are adjacent if they have at least `percent` Jaccard similarity.
        """
        adjacency = self.are_similar(self.overlaps(), percent)
        labels = np.full(len(self.sizes), -1)
        for root in range(len(self.sizes)):
            frontier = [root] if labels[root] < 0 else []
            while len(frontier):
                labels[frontier] = root
                frontier = np.flatnonzero(
                    adjacency[frontier].any(axis=0) & (labels < 0)
                )
        return labels
