"""Use small inputs to check the physical plan properties that matter at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from starkiln.plans import audits, exploration, gold, reports, trends
from starkiln.queries import inputs, quality
from starkiln.schemas import CUSTOMERS, SALES, SOURCES
from starkiln.sources.extracts import read_extract
from starkiln.sources.tables import Table
from tests.builders import write_delivery

MAX_COMPILED_METHOD_BYTES = 8000


def get_query_plan(df, mode="formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_physical_operators(df) -> list[str]:
    """Return the physical operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    def materialize(df):
        return Table(spark, str(tmp_path_factory.mktemp("gold"))).draft(df).read()

    star = inputs.build_star_schema(spark, data_dir)
    tables = gold.fact_sales(star), star.customers.keyed, star.products.keyed
    return gold.build_star_from_tables(*map(materialize, tables))


def test_fact_sales_is_built_without_shuffle(spark, data_dir):
    operators = get_physical_operators(
        gold.fact_sales(inputs.build_star_schema(spark, data_dir))
    )
    assert operators.count("BroadcastHashJoin") == 2
    assert not {"Exchange", "Window", "BatchEvalPython", "ArrowEvalPython"} & set(
        operators
    )


def test_large_dimensions_are_not_broadcast(spread_spark, data_dir):
    operators = get_physical_operators(
        gold.fact_sales(inputs.build_star_schema(spread_spark, data_dir))
    )
    assert (
        operators.count("SortMergeJoin") == 2 and "BroadcastExchange" not in operators
    )


def test_customers_are_partially_aggregated_before_single_shuffle(spark, data_dir):
    operators = get_physical_operators(
        inputs.build_silver_layer(spark, data_dir)[CUSTOMERS]
    )
    assert operators.count("Exchange") == 1 and operators.index(
        "SortAggregate"
    ) < operators.index("Exchange")


def test_surrogate_keys_are_generated_only_when_in_output(spark, data_dir):
    star = inputs.build_star_schema(spark, data_dir)
    sales_df = inputs.build_silver_layer(spark, data_dir)[SALES]
    audits.layer_reconciliation(
        inputs.read_bronze(spark, data_dir)[SALES], sales_df, star
    )
    assert "keyed" not in vars(star.products)
    reports.product_report(star, inputs.REPORTING_DATE)
    assert "keyed" in vars(star.products) and "keyed" not in vars(star.customers)


def test_key_metrics_scan_sales_once(spark, data_dir):
    plan = get_query_plan(
        exploration.key_metrics(inputs.build_star_schema(spark, data_dir))
    )
    assert re.findall(r"^Location: .*/(\w+)\.parquet", plan, re.MULTILINE) == [SALES]


def test_csv_validation_uses_single_scan_without_shuffle(spark, tmp_path):
    operators = get_physical_operators(
        read_extract(spark, write_delivery(tmp_path), SOURCES[SALES]).judged()
    )
    assert operators.count("Scan") == 1 and set(operators) <= {
        "Scan",
        "Project",
        "Filter",
    }


def test_materialized_fact_needs_no_join_for_surrogate_keys(stored):
    assert not [
        op
        for op in get_physical_operators(trends.sales_by_month(stored))
        if "Join" in op
    ]


def test_revenue_by_category_prunes_columns_and_aggregates_before_join(stored):
    revenue_df = exploration.revenue_by_category(stored)
    operators = get_physical_operators(revenue_df)
    assert (
        "ReadSchema: struct<product_key:bigint,sales_amount:decimal(10,2)>"
        in get_query_plan(revenue_df)
    )
    assert operators.index("HashAggregate") < operators.index("BroadcastHashJoin")


def test_date_filter_is_pushed_down_to_scan(stored):
    report_df = reports.customer_report(stored, inputs.REPORTING_DATE)
    assert "PushedFilters: [IsNotNull(order_date)]" in get_query_plan(report_df)


def test_top_n_queries_apply_limit_before_shuffle(stored):
    assert "TakeOrderedAndProject" in get_physical_operators(
        exploration.top_products(stored)
    )
    assert "SinglePartition" not in get_query_plan(exploration.top_products(stored))
    assert "row_number(), 5, Partial" in get_query_plan(
        exploration.top_products_per_country(stored)
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    extract = read_extract(session, write_delivery(tmp_path), SOURCES[SALES])
    widest_dfs = [
        extract.judged(),
        gold.fact_sales(inputs.build_star_schema(session, data_dir)),
        quality.check_date_order(session, data_dir),
    ]
    for df in widest_dfs:
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
