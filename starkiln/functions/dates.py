"""Integer date parsing, and date differences that count calendar boundaries, not elapsed time."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    least,
    lit,
    raise_error,
    trunc,
    when,
)

_EIGHT_DIGITS = "BETWEEN 10000000 AND 99999999"


def is_bad_int_date(column: str) -> Column:
    """Flag integers that are negative or the wrong length for yyyymmdd; null input returns null."""
    return expr(f"`{column}` NOT {_EIGHT_DIGITS}")


def parse_int_date(column: str, strict: bool = False) -> Column:
    """Parse a yyyymmdd integer into a date, returning null if it is invalid.

    With ``strict``, an invalid eight-digit date such as 20230230 fails the job instead.
    Date parts are extracted arithmetically, which is several times faster than string parsing.
    """
    value = f"`{column}`"
    year = f"int({value} div 10000)"
    month = f"int({value} div 100) % 100"
    day = f"{value} % 100"
    month_length = f"if({day} > 28, day(last_day(make_date({year}, {month}, 1))), 28)"
    parsed = expr(
        f"""CASE WHEN {value} {_EIGHT_DIGITS} AND {value} % 10000 BETWEEN 101 AND 1231 THEN
            CASE WHEN {day} BETWEEN 1 AND {month_length} THEN make_date({year}, {month}, {day}) END
        END"""
    )
    if not strict:
        return parsed
    error_expr = raise_error(concat(column, lit(" is not a real day")))
    return coalesce(parsed, when(~is_bad_int_date(column), error_expr))


def null_future_date(column: str, as_of: date) -> Column:
    """Replace dates after ``as_of`` with null."""
    date_col = col(column)
    return when(date_col <= lit(as_of), date_col)


def is_out_of_order(first: str, *later: str) -> Column:
    """Check whether ``first`` is after any non-null date in ``later``."""
    return col(first) > least(first, *later)


def month_of(column: str | Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(column, "month")


def calendar_years(start: str | Column, end: str | Column) -> Column:
    """Count year boundaries between two dates; 31 December to 1 January counts as one."""
    return F.year(end) - F.year(start)


def calendar_months(start: str | Column, end: str | Column) -> Column:
    """Count month boundaries between two dates; 31 January to 1 February counts as one."""
    return calendar_years(start, end) * 12 + F.month(end) - F.month(start)
