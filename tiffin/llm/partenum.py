"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets always share a signature.

Set sizes are bucketed into bands such that similar sets fall in the same or adjacent bands. For each band, the element
domain is partitioned, and each partition is split into a few parts. A set's signatures are its projections onto every
fixed-size subset of a partition's parts. Each element in the symmetric difference of two sets changes only a few
signatures, and the similarity threshold bounds that difference. With enough partitions, some signatures must match.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

from tiffin.llm.shingles import ShingleSets
from tiffin.llm.words import offsets, run_ids, run_positions, mix64


@dataclass
class Signatures:
    """Signature `values` for a batch of sets, their set indices (`rows`), and the prunable count per set (`spare`).

    Prefix filtering applies: under any global order, similar sets still share a signature after each drops its last
    `spare`. Equal signatures come from sets with equal `bands` and have equal `positions`, which increase from 0 to 1
    within each set.
    """

    values: np.ndarray
    rows: np.ndarray
    spare: np.ndarray
    bands: np.ndarray
    positions: np.ndarray


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets with at least `percent` Jaccard similarity.

    Each partition has `parts` parts, of which a signature excludes `omitted`. The signature count is `surplus` times
    the maximum number of mismatches between similar sets; a higher value lets a join prune more frequent signatures.
    """

    percent: int = 80
    parts: int = 3
    omitted: int = 1
    surplus: float = 1.25

    def __post_init__(self):
        if not (
            0 < self.percent < 100
            and 0 <= self.omitted < self.parts
            and self.surplus >= 1
        ):
            raise ValueError(f"{self} guarantees nothing.")

    def signatures(self, sets: ShingleSets, below: bool) -> Signatures:
        """Compute signatures for each set's size band, or the previous band if `below`. Pairs match in the lower band."""
        sizes = sets.sizes
        upper_bounds = self._band_tops()
        subsets = self._subsets()
        bands = np.maximum(np.searchsorted(upper_bounds, sizes) - below, 0)
        is_eligible = (sizes > 0) & (100 * upper_bounds[bands] >= self.percent * sizes)
        max_mismatches = self._spoilt(
            upper_bounds[bands], 100 * upper_bounds[bands] // self.percent
        )
        n_partitions = np.where(
            is_eligible,
            np.ceil(self.surplus * max_mismatches / len(subsets)).astype(int) + 2,
            0,
        )

        # The high 32 bits of an element's hash assign it to one of the band's parts.
        n_parts = n_partitions * self.parts
        n_elements = sizes * is_eligible
        elements = sets.elements[np.repeat(is_eligible, sizes)]
        high_bits = (elements.view(np.uint64) >> 32).view(np.int64)
        sums = np.zeros(n_parts.sum(), np.int64)
        np.add.at(
            sums,
            np.repeat(offsets(n_parts)[:-1], n_elements)
            + (high_bits * np.repeat(n_parts, n_elements) >> 32),
            elements,
        )
        sums_by_part = sums.reshape(-1, self.parts).T
        projections = np.stack(
            [sum(sums_by_part[part] for part in subset) for subset in subsets], axis=1
        ).ravel()

        n_signatures = n_partitions * len(subsets)
        rows = run_ids(n_signatures)
        is_empty = projections == 0
        max_match_sizes = upper_bounds[bands] if below else 100 * sizes // self.percent
        n_prunable = (
            n_signatures
            - self._spoilt(sizes, max_match_sizes)
            - 1
            - np.bincount(rows[is_empty], minlength=len(sizes))
        )
        # Empty projections collide across unrelated sets, so they are ordered last and pruned first.
        keep_mask = ~is_empty | np.repeat(n_prunable < 0, n_signatures)
        signature_idx = run_positions(n_signatures)
        values = mix64(
            projections + np.repeat(mix64(bands), n_signatures) + signature_idx
        )
        positions = (signature_idx + (values >> 44 & 0xFFFFF) / (1 << 20)) / np.repeat(
            n_signatures, n_signatures
        )
        return Signatures(
            values[keep_mask],
            rows[keep_mask],
            np.maximum(n_prunable, 0),
            bands,
            positions[keep_mask],
        )

    def band_count(self) -> int:
        """Return the number of size bands."""
        return len(self._band_tops())

    def _subsets(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.parts), self.parts - self.omitted))

    def _band_tops(self) -> np.ndarray:
        """Return the inclusive upper bound of each size band. Band 0 holds the empty sets."""
        upper_bounds = [0]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(100 * (upper_bounds[-1] + 1) // self.percent)
        return np.array(upper_bounds)

    def _spoilt(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of signature mismatches between two similar sets of at most these sizes."""
        max_hamming_distance = (
            (sizes + other_sizes) * (100 - self.percent) // (100 + self.percent)
        )
        return max_hamming_distance * comb(self.parts - 1, self.omitted)
