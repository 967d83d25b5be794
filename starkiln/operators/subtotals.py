"""Cube aggregation with exact distinct counts that avoids expanding the input rows."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_set,
    count,
    flatten,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

ROLLUP_LEVEL_COLUMN = "rollup_level"


def compute_subtotals(
    df: DataFrame,
    group_cols: Sequence[str],
    sums: Mapping[str, str],
    distinct_cols: Mapping[str, str],
) -> DataFrame:
    """Compute sums and exact distinct counts for every subset of ``group_cols``.

    ``sums`` and ``distinct_cols`` are keyed by output column name. ``rollup_level`` is a bitmask
    of the rolled-up columns, with the last column as the least significant bit.

    ``cube`` would copy each row once per grouping set and distinct count before the shuffle: 24
    times for three columns and two counts. This first reduces each counted value to the set of
    finest-grain cells it occurs in, and expands only the few distinct cell sets. A cell set is
    never larger than the result, so ``group_cols`` should be low-cardinality attributes.
    """
    cell = struct(*group_cols)
    partial_aggs = [
        df.groupBy(*group_cols)
        .agg(*[F.sum(column).alias(name) for name, column in sums.items()])
        .select(array(cell).alias("_cells"), *sums)
    ]
    for name, column in distinct_cols.items():
        cell_sets_df = (
            df.where(isnotnull(column))
            .groupBy(column)
            .agg(sort_array(collect_set(cell)).alias("_cells"))
        )
        partial_aggs.append(cell_sets_df.groupBy("_cells").agg(count("*").alias(name)))

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_aggs
    )
    groups = array_distinct(
        flatten(transform("_cells", lambda c: _rollup_groups(c, group_cols)))
    )
    return (
        combined_df.select(inline(groups), *sums, *distinct_cols)
        .groupBy(ROLLUP_LEVEL_COLUMN, *group_cols)
        .agg(
            *[
                F.sum(name).cast(combined_df.schema[name].dataType).alias(name)
                for name in sums
            ],
            *[zeroifnull(F.sum(name)).alias(name) for name in distinct_cols],
        )
    )


def _rollup_groups(cell: Column, group_cols: Sequence[str]) -> Column:
    """Return an array with the grouping key of ``cell`` at each rollup level."""
    value_cols = [cell[name].alias(name) for name in group_cols]
    null_cols = [lit(None).alias(name) for name in group_cols]

    def build_grouping_key(level: int) -> Column:
        bits = format(level, f"0{len(group_cols)}b")
        values = [
            null_cols[i] if bit == "1" else value_cols[i] for i, bit in enumerate(bits)
        ]
        return struct(lit(level).alias(ROLLUP_LEVEL_COLUMN), *values)

    return array(*map(build_grouping_key, range(2 ** len(group_cols))))
