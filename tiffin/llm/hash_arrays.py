"""Hash lookups against a table that grows with the corpus, without broadcasting it in full or pruning it.

The most frequent entries are broadcast as sorted arrays and resolve nearly every lookup locally. Callers join the
remaining lookups to the table, so the broadcast size affects performance but not the result.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FREQUENT_ENTRIES = 1 << 21


class FrequentEntries:
    """A broadcast lookup of up to `limit` of the most frequent rows in a materialized table.

    The table must have a unique `hash` and a positive `count`. Entries with a count of 1 are excluded, since
    broadcasting one to every executor would save only a single lookup.
    """

    def __init__(
        self,
        table: DataFrame,
        columns: Sequence[str],
        limit: int = MAX_FREQUENT_ENTRIES,
    ):
        count_bucket = F.floor(F.log2("count") * 8)
        # Safe to collect: 63-bit counts fall into at most 504 buckets.
        sizes = dict(
            sorted(
                table.groupBy(count_bucket).agg(F.count("*")).collect(), reverse=True
            )
        )
        buckets = [
            bucket
            for bucket, total in zip(sizes, accumulate(sizes.values()))
            if total <= limit and bucket > 0
        ]
        top_rows = (
            table.filter(count_bucket >= buckets[-1] if buckets else F.lit(False))
            .select("hash", *columns)
            .toArrow()
        )
        order = np.argsort(top_rows["hash"].to_numpy())
        self.size = len(order)
        self._arrays = table.sparkSession.sparkContext.broadcast(
            [col.to_numpy()[order] for col in top_rows.columns]
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return a membership mask for `hashes`, followed by one value array per column, with 0 for misses."""
        return find(hashes, *self._arrays.value)

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the indices of matching hashes, followed by their values. Faster than `find` when matches are rare."""
        candidate_indices = np.flatnonzero(
            self._endings.take(hashes & len(self._endings) - 1)
        )
        found, *columns = self.find(hashes[candidate_indices])
        return candidate_indices[found], *(column[found] for column in columns)

    @cached_property
    def _endings(self) -> np.ndarray:
        """A prefilter bitmap indexed by the low bits of the broadcast hashes. At most one slot in eight is set."""
        bitmap = np.zeros(8 << self.size.bit_length(), bool)
        bitmap[self._arrays.value[0] & len(bitmap) - 1] = True
        return bitmap


def find(
    queries: np.ndarray, sorted_hashes: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a mask of the `queries` in `sorted_hashes`, followed by one value array per column, with 0 for misses."""
    if not len(sorted_hashes):
        return np.zeros(len(queries), bool), *(
            np.zeros(len(queries), column.dtype) for column in columns
        )
    indices = np.minimum(
        np.searchsorted(sorted_hashes, queries), len(sorted_hashes) - 1
    )
    found = sorted_hashes[indices] == queries
    return found, *(np.where(found, column[indices], 0) for column in columns)
