"""Test that report totals are exact and that task count, not task size, grows with the input."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, count_distinct, spark_partition_id

from starkiln.operators.distinct import totals_with_distinct_counts
from starkiln.operators.joins import salted_left_join
from starkiln.plans import reports
from starkiln.schemas import CUSTOMERS, LOCATIONS, PRODUCTS, SALES
from tests.builders import TODAY, create_dataframe, make_sales_row, star_of
from tests.comparison import sort_rows
from tests.test_physical_plans import get_physical_operators, get_query_plan

ROWS_PER_TASK = 500


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.starkiln.rowsPerTask", str(ROWS_PER_TASK))
    return session


def build_skewed_star(spark, num_lines: int):
    """Build a star schema of synthetic two-line orders for a single product and customer.

    The customer ID maps to two surrogate keys.
    """
    tables = {
        CUSTOMERS: [(1, "C1")],
        LOCATIONS: [("C1", "DE"), ("C1", "US")],
        PRODUCTS: [(1, "AA-BB-P1")],
        SALES: [
            make_sales_row(20240101 + n % 28, 1, order=f"SO{n // 2}")
            for n in range(num_lines)
        ],
    }
    return star_of(spark, tables)


def get_shuffle_task_counts(df) -> list[int]:
    """Return the partition (task) count of each hash shuffle, in bottom-up plan order."""
    return [
        int(n)
        for n in re.findall(
            r"Arguments: hashpartitioning\(.*, (\d+)\)", get_query_plan(df)
        )
    ]


@pytest.mark.parametrize("collation", ["UTF8_BINARY", "UTF8_LCASE_RTRIM"])
@pytest.mark.parametrize("hot_keys", [[], [None, 1, 4, 99]])
def test_distinct_counts_are_exact_for_any_hot_keys(spread_spark, hot_keys, collation):
    rng = random.Random(0)
    choices = (
        [None, 1, 2, 3],
        [None, "", "a", "A", "a ", "B"],
        [None, *range(40)],
        [None, 1, "2.5"],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(150)] * 2 + [(4,), (5,)]
    df = create_dataframe(
        spread_spark, "id long, ticket string, item long, paid decimal(10,2)", rows
    )
    df = df.withColumn("ticket", collate("ticket", collation))
    measures = {"total": (F.sum, "paid"), "least": (F.min, "paid")}
    distinct_columns = {"tickets": "ticket", "items": "item"}
    totals_df = totals_with_distinct_counts(
        df, "id", measures, distinct_columns, hot_keys, tasks=3
    )
    expected = df.groupBy("id").agg(
        *[
            agg_func(column).alias(name)
            for name, (agg_func, column) in measures.items()
        ],
        *[
            count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
        ],
    )
    assert totals_df.dtypes == expected.dtypes
    assert sort_rows(totals_df) == sort_rows(expected)


@pytest.mark.parametrize(
    "hot_left, hot_right", [({}, {}), ({1: 0.5}, {}), ({1: 0.5}, {2: 0.5})]
)
def test_salted_join_shuffles_each_side_once_into_enough_tasks(
    spread_spark, hot_left, hot_right
):
    left_df = create_dataframe(
        spread_spark, "a int, id long", list(enumerate([1] * 9 + [2, 3, None]))
    )
    right_df = create_dataframe(
        spread_spark, "b int, id long", list(enumerate([2] * 9 + [1, 4, None]))
    )
    shuffle_partitions = int(spread_spark.conf.get("spark.sql.shuffle.partitions"))
    for num_tasks in (shuffle_partitions - 2, shuffle_partitions + 2):
        joined_df = salted_left_join(
            left_df, right_df, "id", hot_left, hot_right, tasks=num_tasks
        )
        assert (
            get_shuffle_task_counts(joined_df)
            == [max(num_tasks, shuffle_partitions)] * 2
        )
        assert sort_rows(joined_df) == sort_rows(left_df.join(right_df, "id", "left"))


@pytest.mark.parametrize("more_tasks", [6, 12])
def test_detailed_product_report_task_count_scales_with_sales_lines(
    small_tasks, more_tasks
):
    num_tasks = small_tasks.sparkContext.defaultParallelism + more_tasks
    num_lines = num_tasks * ROWS_PER_TASK
    report_df = reports.product_report(
        build_skewed_star(small_tasks, num_lines), TODAY, detail=True
    )
    assert get_shuffle_task_counts(report_df) == [
        num_tasks
    ] * 9 and "Expand" not in get_physical_operators(report_df)
    totals_df = report_df.select(
        "total_orders", "total_unique_customers", "total_sales"
    )
    assert sort_rows(totals_df) == [(num_lines // 2, 2, 2 * num_lines)]


@pytest.mark.parametrize("more_tasks", [6, 12])
def test_customer_report_task_count_scales_with_sales_lines(small_tasks, more_tasks):
    num_tasks = small_tasks.sparkContext.defaultParallelism + more_tasks
    num_lines = num_tasks * ROWS_PER_TASK
    report_df = reports.customer_report(
        build_skewed_star(small_tasks, num_lines), TODAY
    )
    assert get_shuffle_task_counts(report_df) == [
        num_tasks
    ] * 9 and "Expand" not in get_physical_operators(report_df)
    assert re.search(
        r"customer_key#\w+ IN \(1,2\).* AS _slice", get_query_plan(report_df)
    )
    totals_df = report_df.select(
        "customer_key", "total_orders", "total_products", "total_sales"
    )
    assert sort_rows(totals_df) == [
        (1, num_lines // 2, 1, num_lines),
        (2, num_lines // 2, 1, num_lines),
    ]


@pytest.mark.parametrize("customers", [6 * ROWS_PER_TASK, 24 * ROWS_PER_TASK])
def test_customer_report_partition_size_stays_bounded_as_customers_grow(
    small_tasks, customers
):
    """Check output partition sizes using synthetic customers with one sales line each."""
    tables = {
        CUSTOMERS: [(n, f"C{n}") for n in range(customers)],
        PRODUCTS: [(1, "AA-BB-P1")],
        SALES: [make_sales_row(20240101, n + 1, customer=n) for n in range(customers)],
    }
    report_df = reports.customer_report(star_of(small_tasks, tables), TODAY)
    rows = report_df.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 1.25 * ROWS_PER_TASK
    actual = [
        (r.total_sales, r.customer_number, r.total_orders, r.total_products)
        for r in rows
    ]
    assert sorted(actual) == [(n + 1, f"C{n}", 1, 1) for n in range(customers)]
