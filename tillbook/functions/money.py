"""Monetary arithmetic. Amounts are cast to decimal per row, so sums don't depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Round an amount to cents, half away from zero, preserving nulls."""
    return _to_column(amount).cast(MONEY)


def to_money_or_zero(amount: Column | str) -> Column:
    """Like ``to_money``, but replace null with 0."""
    return coalesce(to_money(amount), to_money(lit(0)))


def money_sum(amount: Column | str) -> Column:
    """Sum amounts after rounding each to cents; return 0 if there are none."""
    return to_money_or_zero(F.sum(to_money(amount)))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null on division by zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def null_as_zero(count: Column | str) -> Column:
    """Replace a null count, such as from an outer join or an empty sum, with 0."""
    return coalesce(count, lit(0))
