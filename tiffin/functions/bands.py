"""Pay bands that map a score to a payout share and a minimum payout."""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Band(NamedTuple):
    """A pay band with exclusive upper bound `below`. The first matching band applies, and the last is unbounded."""

    below: Decimal | None
    share: Decimal
    minimum: Decimal


def band_index(score: Column, bands: Sequence[Band]) -> Column:
    """Return the index of the score's band. A null score matches no bound and defaults to the last band."""
    *bounds, last_bound = (band.below for band in bands)
    if last_bound is not None or None in bounds or bounds != sorted(set(bounds)):
        raise ValueError("Bands need rising bounds, and only the last is unbounded.")
    candidate_indices = (
        F.when(score < F.lit(bound), index) for index, bound in enumerate(bounds)
    )
    return F.coalesce(*candidate_indices, F.lit(len(bounds)))


def band_share(score: Column, bands: Sequence[Band]) -> Column:
    """Return the payout share for the score's band."""
    return F.get(F.lit([band.share for band in bands]), band_index(score, bands))


def banded_pay(score: Column, amount: Column, bands: Sequence[Band]) -> Column:
    """Return the greater of the band's minimum and its unrounded share of `amount`. Null amounts get the minimum."""
    minimum = F.get(F.lit([band.minimum for band in bands]), band_index(score, bands))
    return F.greatest(band_share(score, bands) * amount, minimum)
