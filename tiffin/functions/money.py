"""Exact decimal arithmetic. Amounts are rounded to cents only once, with ties rounded away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"
TOTAL = "decimal(24,2)"


def money(amount: Column | str) -> Column:
    """Round to cents as `MONEY`, returning null on overflow."""
    return _column(amount).try_cast(MONEY)


def total(amount: Column | str) -> Column:
    """Round to cents as `TOTAL`, which has enough precision for large sums."""
    return _column(amount).try_cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return total(F.coalesce(F.sum(amount), F.lit(0)))


def line_total(quantity: Column, price: Column) -> Column:
    """Multiply `quantity` by the unrounded `price` (a string column) and round the result to cents.

    With fractions of a cent the product exceeds Spark's 38-digit precision and would be rounded twice, so
    the integer and fractional parts of such a price are multiplied separately.
    """
    exact_price = price.cast("decimal(37,25)")
    integer_part = exact_price.cast("bigint").cast("decimal(12,0)")
    fractional_part = (exact_price - integer_part).cast("decimal(26,25)")
    sum_of_parts = total(
        integer_part * quantity + F.round(fractional_part * quantity, 2)
    )
    return F.when(price.rlike(r"\.[0-9]{3}|[eE]"), sum_of_parts).otherwise(
        total(money(price) * quantity)
    )


def exact_mean(value: Column | str) -> Column:
    """Average integers as a decimal. `avg` returns a double, whose rounding error can cross a bucket boundary."""
    return F.try_divide(F.sum(value).cast("decimal(19,0)"), F.count(value))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return F.try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
