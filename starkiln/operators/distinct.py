"""Totals and exact distinct counts without the shuffle and memory cost of ``count_distinct``."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    equal_null,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starkiln.functions.nulls import isin_null_safe

# An aggregate function that can merge its own partial results (e.g. sum, min, max) and its input.
Measure = tuple[Callable[[str | Column], Column], str | Column]

SLICES_PER_TASK = 8


def totals_with_distinct_counts(
    df: DataFrame,
    key: str,
    measures: Mapping[str, Measure],
    distinct_cols: Mapping[str, str],
    hot_keys: Collection,
    tasks: int,
) -> DataFrame:
    """Aggregate ``measures`` and count distinct non-null values of ``distinct_cols`` per ``key``.

    Both mappings are keyed by output column name.

    ``count_distinct`` expands every row once per counted column and holds the copies in a hash
    table, where partial aggregation does little if a key's values seldom repeat. This instead
    repartitions by key into ``tasks`` partitions and sorts to find each value's first occurrence.

    ``hot_keys`` are salted across all partitions, and only their values are shuffled again for
    deduplication. The result is exact regardless of which keys are given.

    Every stage uses ``tasks`` partitions and the result stays partitioned by key, so a downstream
    shuffle join on the key has the same parallelism.
    """
    inputs = {name: value for name, (_, value) in measures.items()} | dict(
        distinct_cols
    )
    is_hot = isnotnull("_slice")
    copy_index = col("_copy")
    row_salt = pmod(
        xxhash64(spark_partition_id(), *distinct_cols), tasks * SLICES_PER_TASK
    )
    partitioned_df = (
        df.select(key, *inputs.values())
        .toDF(key, *inputs)
        .withColumn("_slice", when(isin_null_safe(col(key), hot_keys), row_salt))
        .repartition(tasks, key, "_slice")
    )
    for name in distinct_cols:
        prev_value = lag(name).over(Window.partitionBy(key, "_slice").orderBy(name))
        is_new = ~is_hot & ~equal_null(name, "_before")
        partitioned_df = partitioned_df.withColumn("_before", prev_value).withColumn(
            f"_new_{name}", is_new
        )

    # Expand hot-key rows once per counted column; only the first copy keeps the measures.
    copy_indices = when(is_hot, lit([*range(len(distinct_cols))])).otherwise(lit([0]))
    expanded_df = partitioned_df.withColumn("_copy", explode(copy_indices))
    hot_values = {
        f"_hot_{name}": when(is_hot & (copy_index == index), col(name))
        for index, name in enumerate(distinct_cols)
    }
    agg_funcs = {name: agg_func for name, (agg_func, _) in measures.items()}
    partials_df = (
        expanded_df.withColumns(
            hot_values | {name: when(copy_index == 0, col(name)) for name in measures}
        )
        .groupBy(key, "_slice", *hot_values)
        .agg(
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()],
            *[count_if(f"_new_{name}").alias(name) for name in distinct_cols],
        )
    )
    dtypes = dict(partials_df.dtypes)
    merge_exprs = [
        agg_func(name).cast(dtypes[name]).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    merge_exprs += [zeroifnull(F.sum(name)).alias(name) for name in distinct_cols]

    def merge_partials(agg_df: DataFrame, *group_cols: str) -> DataFrame:
        return (
            agg_df.repartition(tasks, key, *group_cols)
            .groupBy(key, *group_cols)
            .agg(*merge_exprs)
        )

    # Merging leaves one row per hot key and value. Count them per salt first to avoid skew.
    counts = {
        name: col(name) + isnotnull(f"_hot_{name}").cast("long")
        for name in distinct_cols
    }
    value_salt = pmod(xxhash64(*hot_values), tasks * SLICES_PER_TASK)
    per_value_df = merge_partials(partials_df, *hot_values).withColumns(
        {**counts, "_slice": value_salt}
    )
    return merge_partials(merge_partials(per_value_df, "_slice"))


def totals_with_key_counts(
    df: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, str | Column],
    keys: Mapping[str, str],
) -> DataFrame:
    """Compute ``sums`` and distinct counts of non-null bigint ``keys`` per group.

    Both mappings are keyed by output column name.

    ``count_distinct`` shuffles one row per group and key. This encodes each key as one bit of a
    64-bit bitmap, so adjacent keys share a row. The sums are aggregated with the first key column
    to avoid an extra copy of each row. Bitmaps are distributed across all tasks regardless of
    group size.
    """
    inputs_df = df.select(*by, *sums.values(), *keys.values()).toDF(*by, *sums, *keys)
    key_structs = [
        struct(
            lit(index).alias("_which"),
            col(key).alias("_key"),
            *[name if index == 0 else lit(None).alias(name) for name in sums],
        )
        for index, key in enumerate(keys)
    ]
    bitmap_counts_df = (
        inputs_df.select(*by, inline(array(*key_structs)))
        .groupBy(*by, "_which", shiftright("_key", 6))
        .agg(
            expr("bit_count(bit_or(shiftleft(1L, int(_key & 63)))) AS _keys"),
            *[F.sum(name).alias(name) for name in sums],
        )
    )
    dtypes = dict(bitmap_counts_df.dtypes)
    return bitmap_counts_df.groupBy(*by).agg(
        *[F.sum(name).cast(dtypes[name]).alias(name) for name in sums],
        *[
            expr(f"zeroifnull(sum(_keys) FILTER (WHERE _which = {index}))").alias(name)
            for index, name in enumerate(keys)
        ],
    )
