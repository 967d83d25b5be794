"""Change detection between table snapshots, using null-safe equality and exact string matching."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

CHANGE_TYPE = "change_type"


def changes_by_key(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Classify each key in either table as ``insert``, ``update``, ``delete`` or ``keep``.

    ``key`` must be unique in both tables. The result has one row per key with the columns of
    ``new``, containing the new values, or the old values for deleted rows.
    """
    pairs = pair_by_key(old, new, key, new.columns)
    latest = pairs.select(coalesce("after", "before").alias("row"), CHANGE_TYPE)
    return latest.select("row.*", CHANGE_TYPE)


def pair_by_key(
    old: DataFrame, new: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return each key's ``before`` and ``after`` rows and change type based on ``compare_cols``."""
    before = old.select(struct(*new.columns).alias("before"))
    after = new.select(struct(*new.columns).alias("after"))
    equality_checks = [
        equal_null(f"before.{name}", f"after.{name}") for name in compare_cols
    ]
    change_type = (
        when(isnull("before"), "insert")
        .when(isnull("after"), "delete")
        .when(reduce(and_, equality_checks), "keep")
        .otherwise("update")
    )
    pairs = before.join(after, equal_null(f"before.{key}", f"after.{key}"), "full")
    return pairs.withColumn(CHANGE_TYPE, change_type)


def changes_by_group(old: DataFrame, new: DataFrame, group_col: Column) -> DataFrame:
    """Count ``old_rows``, ``added_rows`` and ``removed_rows`` per group, for tables without a key.

    Rows are compared on all columns of ``new``, and duplicates are counted: a row that appears
    twice in ``old`` and three times in ``new`` is one added row.
    """
    old_flag = lit(1).alias("_was")
    new_flag = lit(0).alias("_was")
    combined = old.select(*new.columns, old_flag).union(new.select("*", new_flag))
    row_counts = combined.groupBy(*new.columns).agg(
        F.sum("_was").alias("_old"), F.sum(1 - col("_was")).alias("_new")
    )
    delta = col("_new") - col("_old")
    return row_counts.groupBy(group_col).agg(
        F.sum("_old").alias("old_rows"),
        F.sum(greatest(delta, lit(0))).alias("added_rows"),
        F.sum(greatest(-delta, lit(0))).alias("removed_rows"),
    )
