"""Cleansing rules and ratios for monetary amounts, kept as exact decimals until the final step."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullifzero,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

from starkiln.schemas import MONEY, MONEY_TOTAL


def fill_missing(
    amount: str | Column, value: int = 0, kind: DecimalType = MONEY
) -> Column:
    """Replace null amounts with ``value`` and cast to ``kind``."""
    return coalesce(amount, lit(value)).cast(kind)


def total_or_zero(amount: str | Column, kind: DecimalType = MONEY_TOTAL) -> Column:
    """Sum the amounts, returning 0 instead of null for empty or all-null input."""
    return fill_missing(F.sum(amount), kind=kind)


def repair_sales_amount(sales: str, quantity: str, price: str) -> Column:
    """Recompute sales as quantity times the absolute price.

    If either is null, fall back to the source amount when it is positive. Amounts that overflow
    the money type become null.
    """
    raw_sales = col(sales)
    return coalesce(
        col(quantity) * F.abs(price), when(raw_sales > 0, raw_sales)
    ).try_cast(MONEY)


def repair_unit_price(sales: str, quantity: str, price: str) -> Column:
    """Return the absolute price, or sales / quantity rounded to cents if the price is null or 0."""
    return coalesce(
        nullifzero(F.abs(price)), try_divide(sales, quantity).try_cast(MONEY)
    )


def is_inconsistent_amount(sales: str, quantity: str, price: str) -> Column:
    """Return true unless all inputs are positive and sales equals quantity * price; never null."""
    units, unit_price = col(quantity), col(price)
    is_consistent = (units > 0) & (unit_price > 0) & (col(sales) == units * unit_price)
    return ~coalesce(is_consistent, lit(False))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator, _to_column(denominator).cast("double"))


def rounded_ratio(
    numerator: str | Column, denominator: str | Column, kind: DecimalType
) -> Column:
    """Divide amounts or counts, rounding half away from zero to the scale of ``kind``.

    Decimal division already rounds, and double rounding could make the last digit wrong.
    Subtracting the remainder first truncates the quotient exactly, one digit past the target scale.
    """
    scale_factor = 10 ** (kind.scale + 1)
    scaled = _to_column(numerator).cast(DecimalType(26, 2)) * scale_factor
    truncated_quotient = try_divide(scaled - try_mod(scaled, denominator), denominator)
    inverse_scale_factor = expr(f"1E-{kind.scale + 1}BD")
    return (
        truncated_quotient.cast(DecimalType(30, 0)) * inverse_scale_factor
    ).try_cast(kind)


def percent(part: str | Column, total: str | Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    return rounded_ratio(_to_column(part) * 100, total, MONEY_TOTAL)


def percent_text(part: str | Column, total: str | Column) -> Column:
    """Format the percentage as a locale-independent string such as ``12.35%``."""
    return concat(percent(part, total).cast("string"), lit("%"))


def _to_column(value: str | Column) -> Column:
    return col(value) if isinstance(value, str) else value
