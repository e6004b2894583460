"""Numeric expressions: strict integer parsing, null handling and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundflow.functions.dates import as_column

# An integer field: optional minus, then ASCII digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def strict_long(c: Column | str) -> Column:
    """Parse text as a signed 64-bit integer, null unless it is exactly one.

    No spaces, plus signs, points or exponents; values outside 64 bits are null.
    """
    c = as_column(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def trimmed_long(c: Column | str) -> Column:
    """Integer after trimming surrounding spaces, else null (lenient reader)."""
    return strict_long(F.trim(as_column(c)))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(as_column(c), F.lit(0).cast("bigint"))


def row_flow(purchase: Column | str = "total_purchase_amt",
             redeem: Column | str = "total_redeem_amt") -> Column:
    """Purchase plus redemption of one row, null if either is null."""
    return as_column(purchase) + as_column(redeem)


def row_flow_zero_nulls(purchase: Column | str = "total_purchase_amt",
                        redeem: Column | str = "total_redeem_amt") -> Column:
    """Purchase plus redemption of one row, each null counting as 0."""
    return zero_if_null(purchase) + zero_if_null(redeem)


def round_half_away(c: Column | str) -> Column:
    """Round a double half away from zero and return a whole number (bigint)."""
    return F.round(as_column(c), 0).cast("bigint")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double, null when den is 0 or null."""
    num, den = as_column(num), as_column(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))
