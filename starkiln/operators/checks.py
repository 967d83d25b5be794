"""Data quality checks that return failing rows, and profiles that return distinct values."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    nullifzero,
)

from starkiln.functions.dates import is_bad_int_date, is_out_of_order
from starkiln.functions.money import is_inconsistent_amount
from starkiln.functions.text import is_padded


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their row count as ``cnt``."""
    counts = df.groupBy(*keys).agg(count("*").alias("cnt"))
    return counts.where((col("cnt") > 1) | _any_of(map(isnull, keys)))


def check_untrimmed(df: DataFrame, column: str) -> DataFrame:
    """Return all values of ``column`` with leading or trailing spaces."""
    return df.select(column).where(is_padded(column))


def check_untrimmed_any(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct rows with leading or trailing spaces in any of ``columns``."""
    return df.where(_any_of(map(is_padded, columns))).distinct()


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Return all values of ``column`` that are negative or null."""
    return df.select(column).where(coalesce(col(column) < 0, lit(True)))


def check_date_order(
    df: DataFrame, start_col: str, end_cols: Sequence[str]
) -> DataFrame:
    """Return rows where the date in ``start_col`` is later than any date in ``end_cols``."""
    # Explode to block predicate pushdown, which would evaluate derived date columns twice.
    flagged = df.withColumn(
        "_offends", explode(array(is_out_of_order(start_col, *end_cols)))
    )
    return flagged.where("_offends").drop("_offends")


def check_int_dates(df: DataFrame, column: str) -> DataFrame:
    """Return invalid yyyymmdd integers in ``column``, with the placeholder 0 shown as null."""
    return df.where(is_bad_int_date(column)).select(nullifzero(column).alias(column))


def check_sales_consistency(
    df: DataFrame, sales: str, quantity: str, price: str
) -> DataFrame:
    """Return distinct invalid (sales, quantity, price) combinations, ordered by sales.

    A combination is invalid if any value is null or non-positive, or if sales != quantity * price.
    """
    columns = sales, quantity, price
    return (
        df.select(*columns)
        .where(is_inconsistent_amount(*columns))
        .distinct()
        .orderBy(*columns)
    )


def check_date_range(
    df: DataFrame, column: str, min_date: date, max_date: date
) -> DataFrame:
    """Return distinct dates outside the inclusive range from ``min_date`` to ``max_date``."""
    return df.select(column).where(~col(column).between(min_date, max_date)).distinct()


def profile_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column``, including null."""
    return df.select(column).distinct()


def profile_code_mapping(df: DataFrame, column: str, label: Column) -> DataFrame:
    """Return each distinct code in ``column`` with its mapped ``label`` as ``<column>_clean``."""
    return profile_values(df, column).withColumn(f"{column}_clean", label)


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
