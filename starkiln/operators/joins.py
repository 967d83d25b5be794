"""Broadcast and salted joins between a very large table and a table of unknown size."""

import math
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starkiln.functions.nulls import isin_null_safe
from starkiln.session import materialize, run_concurrently

# Maps each hot key to its fraction of the table's rows.
HotKeys = Mapping[object, float]

BROADCAST_LIMIT_CONF_KEY = "spark.starkiln.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

HOT_KEY_SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_HITS = 10
SALTS_PER_TASK = 2


class Lookup:
    """A reusable lookup table for left joins from larger tables.

    If it is small enough to broadcast, the large side is not shuffled. Otherwise both sides are
    shuffled and their hot keys are salted. The size check can scan the table, so pass one that is
    stored or checkpointed.
    """

    def __init__(self, table: DataFrame, on: str):
        self.table = table
        self.on = on
        self._broadcast = try_broadcast(table)

    @property
    def is_small(self) -> bool:
        return self._broadcast is not None

    def attach(
        self,
        rows: DataFrame,
        hot_keys: HotKeys | None = None,
        salt_by: Sequence[str] = (),
        tasks: int | None = None,
    ) -> DataFrame:
        """Left-join ``rows`` to the table, keeping unmatched rows; duplicate lookup keys fan out.

        If ``hot_keys`` is omitted, they are detected by sampling ``rows``. See
        ``salted_left_join`` for ``salt_by`` and ``tasks``.
        """
        if self.is_small:
            return rows.join(self._broadcast, self.on, "left")
        hot_keys = self.hot_keys_in(rows, tasks) if hot_keys is None else hot_keys
        return salted_left_join(
            rows, self.table, self.on, hot_keys, self._own_hot_keys, salt_by, tasks
        )

    def hot_keys_in(self, rows: DataFrame, tasks: int | None = None) -> HotKeys:
        """Return the join keys in ``rows`` that need salting; empty for a broadcast join."""
        return {} if self.is_small else frequent_keys(rows, self.on, tasks)

    @cached_property
    def _own_hot_keys(self) -> HotKeys:
        return frequent_keys(self.table, self.on)


def attach_all(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    salt_by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Left-join several lookups, sampling ``rows`` up front so that no sample recomputes a join."""
    sampling_jobs = [partial(lookup.hot_keys_in, rows, tasks) for lookup in lookups]
    for lookup, hot_keys in zip(
        lookups, run_concurrently(rows.sparkSession, sampling_jobs)
    ):
        rows = lookup.attach(rows, hot_keys, salt_by, tasks)
    return rows


def left_join_large_tables(
    rows: DataFrame, right_dfs: Sequence[DataFrame], on: str
) -> DataFrame:
    """Left-join tables about as large as ``rows``, where forcing a broadcast would not help.

    Without hot keys, all joins share one shuffle of ``rows``. A hot key in one right table skews
    the join output, so it is treated as hot on the left side of subsequent joins.
    """
    if all(map(_within_auto_broadcast_threshold, right_dfs)):
        return reduce(
            lambda acc, right_df: acc.join(right_df, on, "left"), right_dfs, rows
        )
    joined_df = materialize(rows)
    sampling_jobs = [
        partial(frequent_keys, table, on) for table in (joined_df, *right_dfs)
    ]
    hot_left, *hot_keys_per_table = run_concurrently(rows.sparkSession, sampling_jobs)
    for right_df, hot_right in zip(right_dfs, hot_keys_per_table):
        joined_df = salted_left_join(joined_df, right_df, on, hot_left, hot_right)
        hot_left |= {
            key: hot_left.get(key, 0) + share for key, share in hot_right.items()
        }
    return joined_df


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    hot_left: HotKeys,
    hot_right: HotKeys,
    salt_by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Left-join with a shuffle, salting the given hot keys to avoid skew.

    For each hot key, the side with more rows is salted and the other side's rows are replicated
    once per salt. The result is exact regardless of which keys are given.

    Salts are deterministic, so a retried task sends each row to the same partition. Left rows are
    salted by a hash of all hashable columns by default; listing a few in ``salt_by`` lets Spark
    prune the rest. Right rows are salted by position, so ``right`` must be read from stored data
    without a shuffle.

    ``tasks`` sets the minimum number of join partitions; by default Spark chooses.
    """

    def shuffle_join(
        rows: DataFrame, right_df: DataFrame, *join_keys: str
    ) -> DataFrame:
        if tasks:
            num_partitions = _shuffle_partition_count(rows.sparkSession, tasks)
            rows = rows.repartition(num_partitions, *join_keys)
            right_df = right_df.repartition(num_partitions, *join_keys)
        return rows.join(right_df, list(join_keys), "left")

    hot_right = {key: share for key, share in hot_right.items() if key is not None}
    if not hot_left and not hot_right:
        return shuffle_join(left, right, on)

    right = right.where(isnotnull(on))
    left_loads, right_loads = _select_keys_to_salt(left, right, on, hot_left, hot_right)
    num_left_salts = _salt_count(left, on, left_loads, tasks)
    num_right_salts = _salt_count(left, on, right_loads, tasks)
    left = left.withColumn(
        "_salt", _assign_salt(_row_hash(left, salt_by), num_left_salts)
    )
    if not right_loads:
        right = _replicate_by_salt(
            right.withColumn("_salt", lit(0).cast("long")), num_left_salts
        )
        return shuffle_join(left, right, on, "_salt").drop("_salt")
    right = right.withColumn(
        "_salt", pmod(monotonically_increasing_id(), num_right_salts)
    )
    right = _replicate_by_salt(right, num_left_salts).withColumn("_matched", lit(True))
    # Drop replicated left rows that hit an empty salt bucket; their key matches under another salt.
    return (
        shuffle_join(_replicate_by_salt(left, num_right_salts), right, on, "_salt")
        .where(col("_matched") | (num_right_salts == 1))
        .drop("_salt", "_matched")
    )


def frequent_keys(rows: DataFrame, key: str, tasks: int | None = None) -> HotKeys:
    """Sample ``rows`` for keys, including null, that exceed half an average shuffle partition.

    The number of keys returned is at most twice the number of partitions.
    """
    sample_df = rows.select(col(key).alias("key")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )
    counts_df = sample_df.groupBy("key").agg(count("*").alias("hits"))
    shares_df = counts_df.withColumn(
        "share", col("hits") / counts_df.agg(F.sum("hits")).scalar()
    )
    exceeds_half_partition = (
        col("share") * _shuffle_partition_count(rows.sparkSession, tasks) > 0.5
    )
    hot_keys_df = shares_df.where(
        exceeds_half_partition & (col("hits") > MIN_HOT_KEY_HITS)
    )
    return {row.key: row.share for row in hot_keys_df.collect()}


def find_duplicate_key_rows(table: DataFrame, key: str) -> DataFrame:
    """Return the rows of a stored ``table`` whose non-null key occurs more than once."""
    duplicate_keys = Lookup(
        materialize(table.groupBy(key).count().where("count > 1")), key
    )
    return duplicate_keys.attach(table).where(isnotnull("count")).drop("count")


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, on: str, how: str) -> DataFrame:
    """Filter ``rows`` with a null-safe semi- or anti-join to a one-column table of distinct keys.

    The keys are broadcast if small enough. Otherwise the hot keys of ``rows`` are salted.
    """
    keys_df = keys_df.toDF("_key")
    join_condition = equal_null(on, "_key")
    broadcast_df = try_broadcast(keys_df)
    if broadcast_df is not None:
        return rows.join(broadcast_df, join_condition, how)
    hot_keys = frequent_keys(rows, on)
    rows = rows.withColumn(
        "_own_salt", _assign_salt(_row_hash(rows), _salt_count(rows, on, hot_keys))
    )
    keys_df = _replicate_by_salt(
        keys_df.withColumn("_salt", lit(0)), _salt_count(keys_df, "_key", hot_keys)
    )
    return rows.join(
        keys_df, join_condition & (col("_own_salt") == col("_salt")), how
    ).drop("_own_salt")


def try_broadcast(table: DataFrame) -> DataFrame | None:
    """Return the table ready for a broadcast join, or None if it cannot be broadcast.

    No hint is needed within Spark's auto-broadcast threshold. A hint overrides that check, so it
    is added only if the measured uncompressed size is within the broadcast limit.
    """
    spark = table.sparkSession
    if _within_auto_broadcast_threshold(table):
        return table
    limit_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(DEFAULT_BROADCAST_LIMIT))
    )
    broadcast_enabled = _get_auto_broadcast_threshold(spark) >= 0
    return (
        broadcast(table)
        if broadcast_enabled and _measure_table_bytes(table) <= limit_bytes
        else None
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Prepare a stored table for broadcast if it fits; otherwise fall back to a shuffle join."""
    broadcast_df = try_broadcast(table)
    return table if broadcast_df is None else broadcast_df


def _within_auto_broadcast_threshold(table: DataFrame) -> bool:
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _get_auto_broadcast_threshold(
        table.sparkSession
    )


def _get_auto_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _measure_table_bytes(table: DataFrame) -> int:
    return (
        table.agg(F.sum(_estimate_value_bytes(struct("*"), table.schema))).first()[0]
        or 0
    )


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's in-memory size as an 8-byte word plus any variable-length data."""
    word_size = lit(8).cast("long")
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            word_size,
        )
    if isinstance(dtype, ArrayType):
        total = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
        return coalesce(total, word_size)
    if isinstance(dtype, StringType | BinaryType):
        return word_size + zeroifnull(octet_length(value))
    return word_size


def _select_keys_to_salt(
    left: DataFrame, right: DataFrame, on: str, hot_left: HotKeys, hot_right: HotKeys
) -> tuple[HotKeys, HotKeys]:
    """Return the keys to salt on each side, each mapped to its load.

    A key's load is its largest share of either input or the output. Sampling cannot tell which
    side has more rows for a key, so the right side's hot keys are counted exactly.
    """
    right_counts, _ = _count_rows_by_key(right, on, {*hot_left, *hot_right} - {None})
    left_counts, left_total = _count_rows_by_key(left, on, hot_right)
    left_shares = {
        **hot_left,
        **{key: left_counts.get(key, 0) / max(left_total, 1) for key in hot_right},
    }
    output_ratios = {
        key: share * right_counts.get(key, 1) for key, share in left_shares.items()
    }
    total_output_ratio = 1 + sum(output_ratios.values()) - sum(left_shares.values())
    left_loads, right_loads = {}, {}
    for key, share in left_shares.items():
        is_right_larger = key in hot_right and right_counts.get(
            key, 0
        ) > left_counts.get(key, 0)
        loads = right_loads if is_right_larger else left_loads
        loads[key] = max(
            share, hot_right.get(key, 0), output_ratios[key] / total_output_ratio
        )
    return left_loads, right_loads


def _count_rows_by_key(rows: DataFrame, on: str, keys: Collection) -> tuple[dict, int]:
    """Return row counts for the given non-null keys, and the table's total row count.

    Skips the scan and returns ``({}, 0)`` if ``keys`` is empty.
    """
    if not keys:
        return {}, 0
    counts = dict(
        rows.groupBy(when(isin_null_safe(col(on), keys), col(on))).count().collect()
    )
    other_count = counts.pop(None, 0)
    return counts, other_count + sum(counts.values())


def _salt_count(
    rows: DataFrame, on: str, loads: HotKeys, tasks: int | None = None
) -> Column:
    """Return the number of salts for each row's key. Powers of two keep the expression short."""
    tasks = _shuffle_partition_count(rows.sparkSession, tasks)
    keys_by_salt_count = {}
    for key, load in loads.items():
        min_salts = max(min(load, 1) * tasks * SALTS_PER_TASK, 1)
        keys_by_salt_count.setdefault(2 ** math.ceil(math.log2(min_salts)), []).append(
            key
        )
    cases = [
        when(isin_null_safe(col(on), keys), num_salts)
        for num_salts, keys in keys_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1))


def _row_hash(rows: DataFrame, columns: Sequence[str] = ()) -> Column:
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(spark_partition_id(), *(columns or hashable_cols))


def _assign_salt(row_hash: Column, num_salts: Column) -> Column:
    return when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0)


def _replicate_by_salt(rows: DataFrame, num_salts: Column) -> DataFrame:
    """Replicate rows once per salt for keys that are salted on the other side of the join."""
    last_salt = when(num_salts > 1, num_salts - 1).otherwise(col("_salt"))
    return rows.withColumn("_salt", explode(sequence("_salt", last_salt)))


def _shuffle_partition_count(spark: SparkSession, min_partitions: int | None) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), min_partitions or 0)
