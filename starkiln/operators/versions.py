"""Operators for versioned records: deduplication, validity ranges and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_sub,
    isnull,
    last,
    lead,
    lit,
    negative,
    nvl2,
    pmod,
    spark_partition_id,
    struct,
    timestamp_diff,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, NumericType

SLICES_PER_DAY = 1024


def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the record with the highest ``order_by`` per key; null keys form one group.

    ``order_by`` must be a date, timestamp or numeric column, and nulls rank last. Ties are broken
    by the remaining columns in ascending order. This is a single aggregation, so a hot key is
    reduced to one record per task before the shuffle, and streaming input is supported.
    """
    other_cols = [name for name in df.columns if name not in (*keys, order_by)]
    sort_key = struct(
        isnull(order_by).alias("_undated"),
        _descending_sort_key(df, order_by).alias("_age"),
        *other_cols,
        order_by,
    )
    latest_df = df.groupBy(*keys).agg(F.min(sort_key).alias("_winner"))
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def _descending_sort_key(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, NumericType):
        return negative(column)
    if isinstance(dtype, DateType):
        return negative(unix_date(column))
    return timestamp_diff("MICROSECOND", column, lit("1970-01-01").cast(dtype))


def derive_validity_ranges(
    versions: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    tiebreakers: Sequence[str | Column] = (),
) -> DataFrame:
    """Set ``end_col`` to the day before the key's next version starts, or null for the latest.

    Versions are ordered by ``start_col``, then ``tiebreakers``, with nulls first.

    A window per key would sort all of a hot key's versions in one task. A version superseded on
    the same day can be end-dated locally, so a first window resolves those in slices by key, day
    and input partition. Only the last version of each slice enters the key-wide window, so its
    size is bounded by the number of days times ``SLICES_PER_DAY``.
    """
    sort_cols = [start_col, *tiebreakers]
    slice_window = Window.partitionBy(*keys, "_day", "_slice").orderBy(*sort_cols)
    key_window = Window.partitionBy(*keys, "_settled_in").orderBy(*sort_cols)
    has_successor = lead(lit(True)).over(slice_window)
    next_start_date = nvl2("_settled_in", "_day", lead("_day").over(key_window))
    return (
        versions.withColumns(
            {
                "_day": to_date(start_col),
                "_slice": pmod(spark_partition_id(), SLICES_PER_DAY),
            }
        )
        .withColumn("_settled_in", when(has_successor, struct("_day", "_slice")))
        .withColumn(end_col, date_sub(next_start_date, 1))
        .drop("_day", "_slice", "_settled_in")
    )


def filter_current_versions(versions: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, identified by a null ``end_col``."""
    return versions.where(isnull(end_col))


def join_as_of(
    events: DataFrame, changes: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` to each event from its key's latest change on or before the event date.

    Both inputs must have at most one row per key and day, so the date range bounds each key's
    window. A union and forward fill replaces a range join and avoids its fan-out.
    """
    key_window = Window.partitionBy(key).orderBy(date_col, "_is_event")
    fill_window = key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        events.withColumn("_is_event", lit(True))
        .unionByName(
            changes.select(key, date_col, value_col).dropna(), allowMissingColumns=True
        )
        .withColumn(value_col, last(value_col, ignorenulls=True).over(fill_window))
        .where("_is_event")
        .drop("_is_event")
    )
