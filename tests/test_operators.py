"""Compare each distributed operator with a simple reference implementation on skewed data."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    expr,
    grouping_id,
    lead,
    lit,
    ntile,
    row_number,
    spark_partition_id,
    to_date,
)

from starkiln.operators import changes, checks, joins, ordering, versions
from starkiln.operators.components import connected_components
from starkiln.operators.distinct import totals_with_key_counts
from starkiln.operators.subtotals import compute_subtotals
from tests.builders import create_dataframe
from tests.comparison import assert_same_rows, sort_rows, measure_exchange_row_counts


def create_skewed_dataframe(spark, num_rows=3000):
    """Create a skewed DataFrame with ten partitions and many duplicate rows.

    A third of the rows have key 7, and a tenth of the rest have a null key.
    """
    return spark.range(num_rows, numPartitions=10).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN pmod(xxhash64(id), 400) - 50 END AS key",
        "nullif(pmod(hash(id, 1), 4), 0) AS kind",
        "CAST(nullif(pmod(hash(id, 2), 9) - 3, 5) / 4 AS decimal(10,2)) AS amount",
        "TIMESTAMP_NTZ '2020-02-27' + INTERVAL 10 HOUR * nullif(pmod(hash(id, 3), 12), 0) AS start",
    )


def measure_max_partition_share(df) -> float:
    sizes = df.groupBy(spark_partition_id()).count().collect()
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


@pytest.mark.parametrize("order_by", ["start", "day", "amount"])
def test_dedup_latest_matches_row_number_window(spread_spark, order_by):
    df = create_skewed_dataframe(spread_spark).withColumn("day", to_date("start"))
    tiebreakers = [name for name in df.columns if name not in ("key", order_by)]
    row_num = row_number().over(
        Window.partitionBy("key").orderBy(desc(order_by), *tiebreakers)
    )
    expected = df.withColumn("place", row_num).where("place = 1").drop("place")
    assert_same_rows(versions.dedup_latest(df, ["key"], order_by), expected)


def test_validity_ranges_match_lead_window(spread_spark):
    df = create_skewed_dataframe(spread_spark)
    next_start = lead("start").over(
        Window.partitionBy("key").orderBy("start", "kind", "amount")
    )
    expected = df.withColumn("end", date_sub(to_date(next_start), 1))
    ranges_df = versions.derive_validity_ranges(
        df, ["key"], "start", "end", ["kind", "amount"]
    )
    assert_same_rows(ranges_df, expected)


def test_validity_ranges_distribute_single_key_across_partitions(spread_spark):
    df = create_skewed_dataframe(spread_spark, 30_000).where("key = 7")
    ranges_df = versions.derive_validity_ranges(
        df, ["key"], "start", "end"
    ).checkpoint()
    assert measure_max_partition_share(ranges_df) < 0.45


def test_as_of_join_uses_latest_value_on_or_before_event_date(spark):
    events = [
        (1, "2020-01-01"),
        (1, "2020-01-02"),
        (1, "2020-01-09"),
        (None, "2020-01-09"),
    ]
    costs = [
        (1, "2020-01-02", 10),
        (1, "2020-01-05", 20),
        (1, None, 30),
        (None, "2020-01-01", 40),
    ]
    events_df = create_dataframe(spark, "key int, day date", events)
    costs_df = create_dataframe(spark, "key int, day date, cost int", costs)
    assert sort_rows(
        versions.join_as_of(events_df, costs_df, "key", "day", "cost")
    ) == [
        (None, date(2020, 1, 9), None),
        (1, date(2020, 1, 1), None),
        (1, date(2020, 1, 2), 10),
        (1, date(2020, 1, 9), 20),
    ]


def test_surrogate_keys_match_global_row_number(spread_spark):
    df = create_skewed_dataframe(spread_spark)
    expected = df.select(row_number().over(Window.orderBy(*df.columns)) + 99, "*")
    assert_same_rows(
        ordering.add_surrogate_keys(df, df.columns, "n", first=100), expected
    )


def test_surrogate_keys_distribute_duplicate_rows_across_partitions(spread_spark):
    df = spread_spark.range(10_000, numPartitions=10).selectExpr(
        "string(id < 0) AS value"
    )
    keyed_df = ordering.add_surrogate_keys(df, ["value"], "n")
    assert sorted(row.n for row in keyed_df.collect()) == list(range(1, 10_001))
    assert measure_max_partition_share(keyed_df) < 0.45


@pytest.mark.parametrize("size", [3, 10, 403])
def test_add_ntile_matches_ntile_window(spread_spark, size):
    df = spread_spark.range(size)
    expected = df.withColumn("group", ntile(4).over(Window.orderBy(desc("id"))))
    assert_same_rows(ordering.add_ntile(df, [desc("id")], 4, "group"), expected)


def test_running_totals_match_global_window(spread_spark):
    df = (
        create_skewed_dataframe(spread_spark)
        .select("key", "amount")
        .dropna()
        .distinct()
    )
    order_by = [desc("amount"), "key"]
    expected = df.select(
        "*",
        row_number().over(Window.orderBy(*order_by)),
        F.sum("amount").over(Window.orderBy(*order_by)),
        F.sum("amount").over(Window.partitionBy()),
    )
    ranked_df = ordering.add_rank_and_running_total(
        df, order_by, "amount", "rank", "running", "overall"
    )
    assert_same_rows(ranked_df, expected)


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_lookup_matches_left_join_with_or_without_broadcast(request, session):
    spark = request.getfixturevalue(session)
    df = create_skewed_dataframe(spark)
    entries = [
        (7, "hot"),
        (7, "hot again"),
        (None, "never"),
        *[(n, str(n)) for n in range(200)],
    ]
    lookup_df = create_dataframe(spark, "key bigint, label string", entries)
    lookup = joins.Lookup(lookup_df, "key")
    assert lookup.is_small == (session == "spark")
    assert_same_rows(lookup.attach(df), df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize(
    ("hot_left", "hot_right"),
    [([], []), ([7, None, 999], []), ([], [7, 3, None]), ([7, 5], [7, 3, 998])],
)
def test_salted_join_matches_left_join_for_any_salted_keys(
    spread_spark, hot_left, hot_right
):
    left_df = create_skewed_dataframe(spread_spark)
    entries = [
        (7, "hot"),
        (7, "hot"),
        (None, "never"),
        *[(n, str(n)) for n in range(200)],
    ]
    right_df = create_dataframe(spread_spark, "key bigint, label string", entries)
    hot_key_shares = [dict.fromkeys(keys, 0.3) for keys in (hot_left, hot_right)]
    joined_df = joins.salted_left_join(left_df, right_df, "key", *hot_key_shares)
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))


@pytest.mark.parametrize(
    ("hot", "side"), [("7", "rows"), ("NULL", "rows"), ("7", "table")]
)
def test_lookup_detects_and_mitigates_skew_on_either_side(spread_spark, hot, side):
    key_expr = f"if(id % 10 > 0, {hot}, id) AS key"
    skewed_df = spread_spark.range(60_000, numPartitions=20).selectExpr(key_expr)
    uniform_df = spread_spark.range(100).selectExpr("id AS key", "id AS label")
    df, lookup_df = (
        (skewed_df, uniform_df) if side == "rows" else (uniform_df, skewed_df)
    )
    assert measure_max_partition_share(joins.Lookup(lookup_df, "key").attach(df)) < 0.45


def test_frequent_keys_is_empty_for_small_sample(spread_spark):
    assert joins.frequent_keys(spread_spark.range(500), "id") == {}


def test_frequent_keys_does_not_cap_number_of_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4000")
    df = session.range(6_000_000).selectExpr("id % 1500 AS key")
    assert set(joins.frequent_keys(df, "key")) == set(range(1500))


@pytest.mark.parametrize(("lines", "members"), [(3000, 2000), (300, 4000)])
def test_lookup_salts_larger_side_when_key_is_hot_on_both(spread_spark, lines, members):
    session = spread_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    fact_df, dim_df = (
        session.range(num_rows, numPartitions=3) for num_rows in (30_000, 20_000)
    )
    fact_df = fact_df.selectExpr(f"if(id < {lines}, 0, id) AS key", "id")
    dim_df = dim_df.selectExpr(f"if(id < {members}, 0, id) AS key")
    joined_df = joins.Lookup(dim_df, "key").attach(fact_df)
    expected = fact_df.join(dim_df, "key", "left")
    assert_same_rows(
        joined_df.groupBy("key", "id").count(), expected.groupBy("key", "id").count()
    )
    assert measure_max_partition_share(joined_df) < 0.25
    fact_shuffle_rows, dim_shuffle_rows = measure_exchange_row_counts(joined_df)
    assert (
        fact_shuffle_rows == 30_000 if lines > members else dim_shuffle_rows == 20_000
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_keys_distributes_hot_key_across_partitions(spread_spark, hot, how):
    df = spread_spark.range(30_000, numPartitions=1)
    df = df.selectExpr(f"if(id % 10 > 0, {hot}, id) AS key", "id")
    key_values = [7, None, 20] if how == "left_semi" else [10, 20]
    keys_df = create_dataframe(
        spread_spark, "key bigint", [(key,) for key in key_values]
    )
    filtered_df = joins.filter_by_keys(df, keys_df, "key", how)
    assert_same_rows(filtered_df, df.join(keys_df, df.key.eqNullSafe(keys_df.key), how))
    assert measure_max_partition_share(filtered_df) < 0.45


def test_left_join_large_tables_handles_skew_introduced_by_first_join(spread_spark):
    df = spread_spark.range(100).toDF("key")
    large_df = spread_spark.range(20_000, numPartitions=20)
    skewed_df = large_df.selectExpr("if(id > 50, 7, id) AS key", "id")
    uniform_df = spread_spark.range(90).selectExpr("id AS key", "id AS label")
    joined_df = joins.left_join_large_tables(df, [skewed_df, uniform_df], "key")
    assert_same_rows(
        joined_df, df.join(skewed_df, "key", "left").join(uniform_df, "key", "left")
    )
    assert measure_max_partition_share(joined_df) < 0.45


def test_broadcast_hint_depends_on_uncompressed_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    session.conf.set(joins.BROADCAST_LIMIT_CONF_KEY, "100000")
    session.range(1000).selectExpr("id", "repeat('x', 500) AS note").write.parquet(
        f"{tmp_path}/t"
    )
    parquet_df = session.read.parquet(f"{tmp_path}/t")
    assert joins.Lookup(parquet_df.select("id"), "id").is_small
    assert not joins.Lookup(parquet_df, "id").is_small
    nested_df = parquet_df.selectExpr("id", "array(struct(binary(note))) AS notes")
    assert not joins.Lookup(nested_df, "id").is_small


def test_subtotals_match_cube(spread_spark):
    df = create_skewed_dataframe(spread_spark).withColumn("day", to_date("start"))
    cube_df = df.cube("kind", "day").agg(
        grouping_id(), F.sum("amount"), count_distinct("key")
    )
    expected = [
        (level, kind, day, *measures)
        for kind, day, level, *measures in cube_df.collect()
    ]
    assert_same_rows(
        compute_subtotals(df, ["kind", "day"], {"sum": "amount"}, {"keys": "key"}),
        expected,
    )


def test_key_counts_match_count_distinct(spread_spark):
    df = create_skewed_dataframe(spread_spark).withColumn(
        "sparse", expr("if(kind > 1, xxhash64(key), NULL)")
    )
    expected = df.groupBy("kind").agg(
        F.sum("amount"), count("*"), count_distinct("key"), count_distinct("sparse")
    )
    sums = {"sum": "amount", "rows": lit(1)}
    keys = {"keys": "key", "others": "sparse"}
    assert_same_rows(totals_with_key_counts(df, ["kind"], sums, keys), expected)


def test_connected_components_map_nodes_to_minimum_id(spread_spark):
    ids = random.Random(5).sample(range(-(2**61), 2**61), 940)
    chain = ids[:600]
    star = ids[600:900]
    ring = ids[900:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        (ids[0], None),
    ]
    edges += [*zip(ring, [*ring[1:], ring[0]])] * 2
    expected = [
        (n, min(nodes))
        for nodes in (chain, star, ring)
        for n in nodes
        if n != min(nodes)
    ]
    edges_df = create_dataframe(spread_spark, "a bigint, b bigint", edges)
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)


def test_changes_by_key_is_null_safe(spark):
    schema = "id int, name string"
    old_df = create_dataframe(
        spark, schema, [(None, None), (1, "a"), (2, None), (3, "c")]
    )
    new_df = create_dataframe(
        spark, schema, [(None, None), (1, "a "), (2, "b"), (4, None)]
    )
    assert sort_rows(changes.changes_by_key(old_df, new_df, "id")) == [
        (None, None, "keep"),
        (1, "a ", "update"),
        (2, "b", "update"),
        (3, "c", "delete"),
        (4, None, "insert"),
    ]


def test_changes_by_group_counts_duplicates(spark):
    schema = "month int, line string"
    old_df = create_dataframe(
        spark, schema, [(1, "a"), (1, "a"), (None, None), (2, "b")]
    )
    new_df = create_dataframe(
        spark, schema, [(1, "a"), (1, "a"), (1, "a"), (None, None), (3, "b")]
    )
    counts_df = changes.changes_by_group(old_df, new_df, col("month"))
    assert sort_rows(counts_df) == [
        (None, 1, 0, 0),
        (1, 2, 1, 0),
        (2, 1, 0, 1),
        (3, 0, 1, 0),
    ]


def test_composite_key_check_flags_duplicates_and_any_null_column(spark):
    df = create_dataframe(spark, "a int, b int", [(1, 1), (1, 1), (1, 2), (1, None)])
    assert sort_rows(checks.check_primary_key(df, ["a", "b"])) == [
        (1, None, 1),
        (1, 1, 2),
    ]
