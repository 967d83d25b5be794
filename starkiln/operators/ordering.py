"""Global row numbers, running totals and rankings without a single-partition window.

The table is range-partitioned, sorted and checkpointed, so later passes and retried tasks see the
same partitions. Each partition's starting offset is then computed from per-partition statistics.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
)

from starkiln.session import materialize

SortOrder = Sequence[str | Column]


def add_surrogate_keys(
    df: DataFrame, order_by: SortOrder, key_col: str, first: int = 1
) -> DataFrame:
    """Prepend a gapless bigint surrogate key, numbered from ``first`` in the given order.

    Tied rows get consecutive keys, so ``order_by`` should break all ties between distinct rows.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    return sorted_df.select(
        _global_row_number(_collect_partition_stats(sorted_df), first).alias(key_col),
        *df.columns,
    )


def add_ntile(df: DataFrame, order_by: SortOrder, n: int, output_col: str) -> DataFrame:
    """Assign the ordered rows to buckets 1 to ``n`` like ``ntile``, with larger buckets first."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = _collect_partition_stats(sorted_df)
    bucket_size, remainder = divmod(sum(stats.size for stats in partition_stats), n)
    row_number = _global_row_number(partition_stats, first=1)
    bucket = lit(1)
    for i in range(1, n):
        bucket += (row_number > i * bucket_size + min(i, remainder)).cast("int")
    return sorted_df.select(*df.columns, bucket.alias(output_col))


def add_rank_and_running_total(
    df: DataFrame,
    order_by: SortOrder,
    amount: str,
    rank: str,
    running: str,
    overall: str,
) -> DataFrame:
    """Add a one-based ``rank``, and the ``running`` and ``overall`` totals of ``amount``.

    ``amount`` must be an integer or decimal column without nulls.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = _collect_partition_stats(sorted_df, F.sum(amount).alias("amount"))
    *prefix_sums, total = accumulate(
        (stats.amount for stats in partition_stats), initial=0
    )
    dtype = sorted_df.select(F.sum(amount)).dtypes[0][1]
    partition_window = Window.partitionBy("_range").orderBy("_row")
    local_running_total = F.sum(amount).over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.withColumns(
        {
            rank: _global_row_number(partition_stats, first=1),
            running: (
                _lookup_by_partition(partition_stats, prefix_sums, dtype)
                + local_running_total
            ).cast(dtype),
            overall: lit(total).cast(dtype),
        }
    ).drop("_range", "_row")


def top_n(df: DataFrame, order_by: SortOrder, n: int, rank: str) -> DataFrame:
    """Return the top ``n`` rows with a bigint ``rank``; each task emits at most ``n`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(n).withColumn(rank, row_number)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, n: int, rank: str
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Spark also applies a ``row_number`` filter before the shuffle, so a large group shuffles at
    most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank, row_number).where(col(rank) <= n)


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort and materialize the rows, tagging each with its partition id and row id.

    Breaking ties by input partition lets a large group of equal rows span several partitions.
    """
    return materialize(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def _collect_partition_stats(sorted_df: DataFrame, *measures: Column) -> list[Row]:
    """Collect one row of statistics per partition, in order; at most one per shuffle partition."""
    base_aggs = [count("*").alias("size"), F.min("_row").alias("first_row")]
    return sorted(sorted_df.groupBy("_range").agg(*base_aggs, *measures).collect())


def _global_row_number(partition_stats: list[Row], first: int) -> Column:
    starts = accumulate((stats.size for stats in partition_stats), initial=first)
    offsets = [start - stats.first_row for start, stats in zip(starts, partition_stats)]
    return col("_row") + _lookup_by_partition(partition_stats, offsets, "bigint")


def _lookup_by_partition(
    partition_stats: list[Row], values: list, dtype: str
) -> Column:
    """Look up the value for each row's partition in a constant array indexed by partition id."""
    values_by_partition = {
        stats["_range"]: value for stats, value in zip(partition_stats, values)
    }
    values_csv = ",".join(
        str(values_by_partition.get(index, 0))
        for index in range(max(values_by_partition, default=0) + 1)
    )
    return get(split(lit(values_csv), ",").cast(f"array<{dtype}>"), "_range")
