"""Tests for analysis results against hand-computed values, and for their output sort order."""

from datetime import date

import pytest

from starkiln.functions.bands import SpendingTiers
from starkiln.plans import (
    customers,
    exploration,
    gold,
    margins,
    reports,
    segments,
    trends,
)
from starkiln.plans.silver import silver_products, silver_sales
from starkiln.queries import inputs, quality
from starkiln.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.builders import TODAY, create_dataframe, make_sales_row, star_of
from tests.comparison import sort_rows


@pytest.fixture(scope="module")
def star(spark):
    """Build a small star schema.

    Ada buys tents in 2021 and 2023, Bo buys one stove in 2022, and one sale has a null
    customer ID and an unknown product.
    """
    return star_of(
        spark,
        {
            CUSTOMERS: [(None, "C0"), (1, "C1", "Ada", "Ash"), (2, "C2", "Bo", None)],
            DEMOGRAPHICS: [("NASC1", "2007-12-31")],
            PRODUCTS: [(1, "AA-BB-P1", "Tent"), (2, "ZZ-ZZ-P2", "Stove")],
            CATEGORIES: [("AA_BB", "Camping")],
            SALES: [
                make_sales_row(20211130, 40, order="SO1"),
                make_sales_row(20211201, 60, order="SO2"),
                make_sales_row(20230101, 150, order="SO3"),
                make_sales_row(20220115, 25000, customer=2, product="P2", order=None),
                make_sales_row(0, 750, customer=None, product="P9"),
            ],
        },
    )


def test_unmatched_fact_row_has_null_keys_despite_null_dimension_id(star):
    assert sort_rows(star.customers.keyed.select("customer_key", "customer_id"))[0] == (
        1,
        None,
    )
    orphan_row = gold.fact_sales(star).where("sales_amount = 750").first()
    assert (orphan_row.customer_key, orphan_row.product_key) == (None, None)


def test_duplicate_dimension_keys_fan_out_facts_even_if_no_attribute_is_used(
    spark, spread_spark
):
    tables = {
        CUSTOMERS: [(1, "C1")],
        LOCATIONS: [("C-1", "DE"), ("C1", "US"), ("C1", "US")],
        PRODUCTS: [(1, "AA-BB-P1"), (2, "CC-DD-P1")],
        SALES: [
            make_sales_row(20200101, 10),
            make_sales_row(20200101, 1, customer=9, product="P9"),
        ],
    }
    for session in (spark, spread_spark):
        assert (
            exploration.sales_measures(star_of(session, tables)).first().total_sales
            == 61
        )


def test_totals_group_by_fact_columns_and_dimension_attributes(star):
    totals_df = star.totals(
        "first_name", "category", "order_year", revenue="sales_amount"
    )
    assert sort_rows(totals_df) == [
        (None, None, None, 750),
        ("Ada", "Camping", 2021, 100),
        ("Ada", "Camping", 2023, 150),
        ("Bo", None, 2022, 25000),
    ]


def test_customer_report(star):
    ada, bo = (
        reports.customer_report(star, TODAY, detail=True)
        .orderBy("customer_key")
        .collect()
    )
    assert ada[:9] == (2, "C1", "Ada Ash", 18, "Under 20", 3, 250, 3, 1)
    assert ada[9:] == (
        date(2021, 11, 30),
        date(2023, 1, 1),
        "Regular",
        24,
        250 / 3,
        250 / 14,
        14,
    )
    assert (bo.full_name, bo.age_category, bo.customer_status) == (
        None,
        "Over 50",
        "New",
    )
    assert (bo.total_orders, bo.avg_order_value, bo.avg_monthly_spend) == (0, 0, 25000)


def test_product_report_handles_single_month_of_sales(star):
    tent, stove = (
        reports.product_report(star, TODAY, detail=True)
        .orderBy("product_key")
        .collect()
    )
    assert (stove.avg_monthly_revenue, stove.product_level) == (25000, "Mid-Range")
    assert (tent.product_level, tent.total_unique_customers) == ("Low-Performer", 1)


def test_running_total_resets_each_year(star):
    totals = [
        running_total for *_, running_total in sort_rows(trends.running_sales_ytd(star))
    ]
    assert totals == [40, 100, 25000, 150]


def test_moving_average_weights_years_equally(star):
    yearly_rows = sort_rows(trends.running_sales_all_time(star))
    assert [row[2:] for row in yearly_rows] == [
        (100, 50),
        (25100, 12525),
        (25250, 8400),
    ]


def test_yoy_compares_against_most_recent_prior_year_with_sales(star):
    first, second = (
        trends.product_yoy_performance(star).where("product_name = 'Tent'").collect()
    )
    assert first[2:] == (100, None, None, None, "No Change", 125, -25, "Below Avg")
    assert second[2:] == (150, 100, 50, 50, "Increase", 125, 25, "Above Avg")


def test_category_share_includes_undated_and_uncategorized_sales(star):
    shares = [tuple(row) for row in segments.category_share(star).collect()]
    assert shares == [(None, 25750, "99.04%"), ("Camping", 250, "0.96%")]


def test_age_segments_count_sales_rows_or_distinct_customers(star):
    assert sort_rows(segments.age_segments(star, TODAY)) == [("Young Adult", 3)]
    assert sort_rows(segments.age_segments(star, TODAY, distinct=True)) == [
        ("Young Adult", 1)
    ]


def test_tier_thresholds_are_configurable(star):
    tiers = SpendingTiers(months=14, spend=249)
    assert sort_rows(segments.spend_segments(star, tiers)) == [("New", 1), ("VIP", 1)]


def test_tier_carries_forward_through_years_without_orders(star):
    assert sort_rows(customers.customer_tier_migration(star)) == [
        (2021, "None", "New", 1),
        (2022, "New", "New", 1),
        (2022, "None", "New", 1),
        (2023, "New", "New", 1),
        (2023, "New", "Regular", 1),
    ]


def test_margin_uses_product_cost_as_of_order_date(spark):
    product_versions = [
        (1, "AA-BB-P1", "Tent", 99, "M", "2020-02-01 08:00:00"),
        (2, "AA-BB-P1", "Tent", 3, "M", "2020-02-01 09:00:00"),
        (3, "AA-BB-P1", "Tent", 5, "M", "2020-06-01"),
    ]
    sales_rows = [
        make_sales_row(order_date, 10)
        for order_date in (20200131, 20200201, 20200531, 20200601)
    ]
    margins_df = margins.margin_at_order_date(
        silver_sales(create_dataframe(spark, SALES, sales_rows)),
        silver_products(create_dataframe(spark, PRODUCTS, product_versions)),
    )
    assert sort_rows(margins_df) == [("P1", 2020, 4, 3, 30, 11, 19)]


def test_blank_customer_numbers_do_not_link_ids(spark):
    records = [
        (3, "A"),
        (2, "A"),
        (2, "B"),
        (1, "B"),
        (None, "B"),
        (4, " "),
        (5, " "),
        (6, "a"),
    ]
    groups_df = customers.customer_identity_groups(
        create_dataframe(spark, CUSTOMERS, records)
    )
    assert sort_rows(groups_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
    ]


def on_customer_dimension(analysis):
    return lambda star: analysis(star.customers.members)


def on_product_dimension(analysis):
    return lambda star: analysis(star.products.members)


SORT_ORDER_CASES = {
    "countries": (on_customer_dimension(exploration.distinct_countries), "country"),
    "catalogue": (
        on_product_dimension(exploration.product_hierarchy),
        "category subcategory product_name",
    ),
    "by country": (
        on_customer_dimension(exploration.customers_by_country),
        "-total_customers",
    ),
    "by gender": (
        on_customer_dimension(exploration.customers_by_gender),
        "-total_customers",
    ),
    "by category": (
        on_product_dimension(exploration.products_by_category),
        "-total_products",
    ),
    "costs": (on_product_dimension(exploration.avg_cost_by_category), "-avg_cost"),
    "cost bands": (on_product_dimension(segments.cost_segments), "-product_count"),
    "life stages": (
        lambda star: segments.age_segments(star, TODAY),
        "-total_customers",
    ),
    "category revenue": (exploration.revenue_by_category, "-total_revenue"),
    "customer revenue": (exploration.revenue_by_customer, "-total_revenue"),
    "country units": (exploration.quantity_by_country, "-quantity_sold"),
    "product units": (
        exploration.quantity_by_country_product,
        "country -quantity_sold",
    ),
    "top products": (exploration.top_products, "rnk_products"),
    "bottom products": (exploration.bottom_products, "total_sales product_name"),
    "top customers": (exploration.top_customers, "-total_revenue customer_key"),
    "fewest orders": (exploration.fewest_orders_customers, "total_orders customer_key"),
    "years": (trends.sales_by_year, "order_year"),
    "months": (trends.sales_by_month, "order_date"),
    "year over year": (trends.product_yoy_performance, "product_name order_year"),
    "shares": (segments.category_share, "-total_sales"),
}


def assert_sorted(df, sort_order: str) -> None:
    """Assert that ``df`` has multiple rows and is sorted by ``sort_order``.

    ``sort_order`` lists space-separated columns, with a ``-`` prefix for descending order.
    Nulls sort lowest.
    """
    rows = df.collect()
    expected = list(rows)
    for sort_key in reversed(sort_order.split()):
        column = sort_key.lstrip("-")
        expected.sort(
            key=lambda row: (row[column] is not None, row[column]),
            reverse=sort_key != column,
        )
    assert len(rows) > 1 and rows == expected


@pytest.fixture(scope="module")
def usual_star(spark, data_dir):
    return inputs.build_star_schema(spark, data_dir)


@pytest.mark.parametrize("name", SORT_ORDER_CASES)
def test_analysis_returns_rows_in_expected_order(usual_star, name):
    analysis, sort_order = SORT_ORDER_CASES[name]
    assert_sorted(analysis(usual_star), sort_order)


def test_inconsistent_sales_are_sorted_by_amount_ascending(spark, data_dir):
    assert_sorted(quality.check_sales_consistency(spark, data_dir), "sls_sales")
