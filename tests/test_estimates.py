"""Tests that sketch-based estimates are within tolerance of exact, brute-force results."""

from collections import defaultdict

import pytest

from starkiln.queries import estimates
from starkiln.queries.cleansing import SILVER_SALES_SQL
from starkiln.queries.star_schema import with_star_ctes
from starkiln.schemas import SOURCES
from tests.builders import write_edge_case_tables, write_tables
from tests.comparison import connect_duckdb


@pytest.fixture(scope="module", params=["usual", "awkward", "empty"])
def tables(request, data_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "usual":
        return data_dir
    return (
        write_tables(tables_dir, {})
        if request.param == "empty"
        else write_edge_case_tables(tables_dir, 4)
    )


def assert_close_count(estimate: int, values) -> None:
    exact_count = len(set(values) - {None})
    assert abs(estimate - exact_count) <= max(0.03 * exact_count, 1)


def test_sales_trend(spark, tables):
    sales = connect_duckdb(tables).sql(f"""
        SELECT sls_order_dt, sls_sales, sls_ord_num, sls_cust_id, sls_prd_key
        FROM ({SILVER_SALES_SQL}) WHERE sls_order_dt NOT NULL
    """)
    sales_by_period = defaultdict(list)
    for order_date, *sale in sales.fetchall():
        for period in [
            ("month", order_date.replace(day=1)),
            ("year", order_date.replace(month=1, day=1)),
        ]:
            sales_by_period[period].append(sale)
        sales_by_period["all", None].append(sale)

    trend = estimates.approx_sales_trend(spark, tables).collect()
    assert len(trend) == len(sales_by_period)
    for row in trend:
        amounts, orders, customers, products = zip(
            *sales_by_period[row.grain, row.period_start]
        )
        non_null_amounts = [amount for amount in amounts if amount is not None]
        assert (row.line_count, row.total_sales) == (
            len(amounts),
            sum(non_null_amounts) if non_null_amounts else None,
        )
        assert_close_count(row.approx_orders, orders)
        assert_close_count(row.approx_customers, customers)
        assert_close_count(row.approx_products, products)


def test_source_profile(spark, tables):
    connection = connect_duckdb(tables)
    profile = estimates.approx_source_profile(spark, tables).collect()
    assert sorted(row[:2] for row in profile) == sorted(
        (table, column) for table in SOURCES for column in SOURCES[table]
    )
    for row in profile:
        source_rows = connection.sql(
            f"SELECT {row.column_name} FROM {row.table_name}"
        ).fetchall()
        values = [value for (value,) in source_rows]
        padded_count = sum(
            isinstance(value, str) and value != value.strip(" ") for value in values
        )
        assert row[2:5] == (len(values), values.count(None), padded_count)
        assert_close_count(row.approx_distinct, values)


def test_spend_percentiles(spread_spark, tables):
    reference_sql = with_star_ctes("""
        SELECT country, list(spending) FROM (
            SELECT country, customer_key, ifnull(sum(sales_amount), 0) AS spending
            FROM sales WHERE customer_key NOT NULL GROUP BY ALL)
        GROUP BY ALL
    """)
    spending_by_country = dict(connect_duckdb(tables).sql(reference_sql).fetchall())
    percentiles = estimates.approx_spend_percentiles(spread_spark, tables).collect()
    assert (
        len({row[:2] for row in percentiles})
        == len(percentiles)
        == 5 * len(spending_by_country)
    )
    for row in percentiles:
        values = spending_by_country[row.country]
        assert row.total_customers == len(values) and row.spending in values
        assert 100 * sum(value < row.spending for value in values) <= (
            row.pct + 1
        ) * len(values)
        assert 100 * sum(value <= row.spending for value in values) >= (
            row.pct - 1
        ) * len(values)
