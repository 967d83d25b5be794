"""Test audits, measures and quality checks against hand-calculated results, without SQL.

All shop data, including the customers and invalid rows, is synthetic.
"""

from datetime import date
from decimal import Decimal

import pytest

from starkiln.plans import audits, customers, exploration, orders, reports, segments
from starkiln.plans.gold import build_star_from_silver
from starkiln.plans.quality import build_quality_checks
from starkiln.plans.silver import cleanse
from starkiln.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.builders import (
    TODAY,
    build_bronze_layer,
    create_dataframe,
    make_sales_row,
    star_of,
)
from tests.comparison import assert_same_rows

# Bo has two ERP rows, so each of Bo's sales lines fans out to two fact rows. Cy has no orders.
SHOP_TABLES = {
    CUSTOMERS: [
        (1, "C1", "Ada", "Ash", "S", "F"),
        (2, "C2", "Bo", "Birch", "M", None),
        (3, "C3", "Cy", "Cedar", "M", "M"),
    ],
    DEMOGRAPHICS: [
        ("NASC1", "1980-01-01", "M"),
        ("C2", "2000-01-01", "M"),
        ("C2", "2030-01-01"),
    ],
    LOCATIONS: [("C-1", "DE"), ("C2", None), ("C3", "Chile")],
    PRODUCTS: [(1, "AA-BB-P1", "Tent", None, "M "), (2, "ZZ-ZZ-P2", "Rope", 4, None)],
    CATEGORIES: [("AA_BB", "Camping", "Tents", "No")],
    SALES: [
        make_sales_row(20200131, 6000, customer=1),
        make_sales_row(20210101, 10, customer=1, product="P2"),
        ("SO3", "P1", 2, 20200115, 20200116, 0, 999, 2, -15),
        make_sales_row(20210301, 7, customer=9),
        ("SO5", "P9", 1, 20230230, None, 20230301, 40, 4, None),
    ],
}

# Rows that violate each quality check, alongside boundary cases that pass.
DIRTY_TABLES = {
    DEMOGRAPHICS: [
        ("a", "1923-12-31", " f"),
        ("a", "1924-01-01", "MALE"),
        ("A", "2025-01-01", "MALE"),
        (None, "2025-01-02", "x"),
        ("b", "2025-01-02", None),
    ],
    PRODUCTS: [
        (1, "AA-BB-P1", " Tent", "-0.01", " m"),
        (2, "AA-BB-P2", "Rope ", 0, "M"),
        (3, "AA-BB-P3", "\tPeg", None, "x"),
    ],
    SALES: [
        ("same day", "P1", 1, 20200102, 20200102, 20200102, 5, 1, 5),
        ("ships early", "P1", 1, 20200102, 20200101, 0, 5, 0, 5),
        ("due early", "P1", 1, 20200102, None, 20200101, 99, 2, 5),
        ("no such day", "P1", 1, None, None, 20230230, None, 1, None),
        ("short", "P1", 1, None, None, 9999999, 5, 0, 5),
        ("long", "P1", 1, None, None, 100000000, 5, -1, 5),
    ],
    CATEGORIES: [
        (" id", "Camp", "Tents", "No"),
        *[("b", None, "tents", "No ")] * 2,
        ("c", "Camp"),
    ],
}
EXPECTED_VIOLATIONS = {
    "check_primary_key": [("a", 2), (None, 1)],
    "check_untrimmed_names": [(" Tent",), ("Rope ",)],
    "check_product_costs": [(Decimal("-0.01"),)],
    "profile_product_lines": [("Mountain",), ("N/A",)],
    "check_date_order": [
        ("ships early", "P1", 1, date(2020, 1, 2), date(2020, 1, 1), None, 0, 0, 5),
        ("due early", "P1", 1, date(2020, 1, 2), None, date(2020, 1, 1), 10, 2, 5),
    ],
    "check_int_dates": [(None,), (9999999,), (100000000,)],
    "check_sales_consistency": [(None, 1, None), (-5, -1, 5), (0, 0, 5)],
    "check_birth_dates": [(date(1923, 12, 31),), (date(2025, 1, 2),)],
    "profile_gender_codes": [
        (" f", "Female"),
        ("MALE", "Male"),
        ("x", "Unknown"),
        (None, "Unknown"),
    ],
    "check_untrimmed_categories": [("b", None, "tents", "No ")],
    "profile_subcategories": [("Tents",), ("tents",), (None,)],
    "silver_categories": [
        (" id", "Camp", "Tents", "No"),
        *[("b", None, "tents", "No ")] * 2,
        ("c", "Camp", None, None),
    ],
}


@pytest.fixture(scope="module")
def bronze(spark):
    return build_bronze_layer(spark, SHOP_TABLES)


@pytest.fixture(scope="module")
def silver(bronze):
    return cleanse(bronze, TODAY)


@pytest.fixture(scope="module")
def star(silver):
    return build_star_from_silver(silver)


@pytest.mark.parametrize("name", EXPECTED_VIOLATIONS)
def test_quality_check_returns_exactly_the_expected_violations(spark, name):
    raw_tables = build_bronze_layer(spark, DIRTY_TABLES)
    check = build_quality_checks(TODAY)[name]
    assert_same_rows(
        check.findings(raw_tables, cleanse(raw_tables, TODAY)),
        EXPECTED_VIOLATIONS[name],
    )


def test_measures_include_rows_duplicated_by_join_fan_out(star):
    # Sales total 6000 + 10 + 2 * 30 + 7 + 40.
    # Prices total 6000 + 10 + 2 * 15 + 7 + 10, averaged over six rows.
    assert_same_rows(exploration.sales_measures(star), [(6117, 11, Decimal("1009.5"))])
    assert_same_rows(exploration.ordering_customers(star), [(3,)])


def test_reconciliation_separates_cleansing_and_join_differences(bronze, silver, star):
    expected = [
        (None, 1, 1, 40, 40, 40, 40, 0, 0),
        (2020, 2, 3, 6999, 6030, 6060, 0, -969, 30),
        (2021, 2, 2, 17, 17, 17, 7, 0, 0),
    ]
    assert_same_rows(
        audits.layer_reconciliation(bronze[SALES], silver[SALES], star), expected
    )


def test_cleansing_audit_counts_filled_nulled_changed_and_unchanged_values(bronze):
    expected = [
        (PRODUCTS, "prd_cost", 1, 0, 0, 1),
        (PRODUCTS, "prd_line", 1, 0, 1, 0),
        (SALES, "sls_order_dt", 0, 1, 0, 4),
        (SALES, "sls_ship_dt", 0, 0, 0, 5),
        (SALES, "sls_due_dt", 0, 1, 0, 4),
        (SALES, "sls_sales", 0, 0, 1, 4),
        (SALES, "sls_price", 1, 0, 1, 3),
        (DEMOGRAPHICS, "cid", 0, 0, 1, 2),
        (DEMOGRAPHICS, "bdate", 0, 1, 0, 2),
        (DEMOGRAPHICS, "gen", 1, 0, 2, 0),
        (LOCATIONS, "cid", 0, 0, 1, 2),
        (LOCATIONS, "cntry", 1, 0, 1, 1),
    ]
    assert_same_rows(audits.cleansing_audit(bronze, TODAY), expected)


def test_join_key_audit_reports_orphan_and_duplicate_keys(silver):
    expected = [
        ("customer_demographics", "C2", 1, 2, "fan_out"),
        ("customer_demographics", "C3", 1, 0, "orphan"),
        ("product_category", "ZZ_ZZ", 1, 0, "orphan"),
        ("sale_product", "P9", 1, 0, "orphan"),
        ("sale_customer", "2", 1, 2, "fan_out"),
        ("sale_customer", "9", 1, 0, "orphan"),
    ]
    assert_same_rows(audits.join_key_audit(silver), expected)


def test_crm_takes_precedence_in_gender_conflicts(silver):
    expected = [
        ("Female", "Male", "Female", True, 1),
        ("Unknown", "Male", "Male", False, 1),
        ("Unknown", "Unknown", "Unknown", False, 1),
        ("Male", None, "Male", False, 1),
    ]
    agreement_df = audits.gender_source_agreement(
        silver[CUSTOMERS], silver[DEMOGRAPHICS]
    )
    assert_same_rows(agreement_df, expected)


def test_cohort_retention_is_one_third_after_twelve_months(star):
    cohort_month = date(2020, 1, 1)
    expected = [(cohort_month, 0, 3, 3, 1.0, 6060), (cohort_month, 12, 3, 1, 1 / 3, 10)]
    assert_same_rows(customers.customer_cohort_retention(star), expected)


def test_segment_revenue_shares_exclude_unmatched_and_undated_sales(star):
    report_dfs = reports.customer_report(star, TODAY), reports.product_report(
        star, TODAY
    )
    expected = [
        ("VIP", "40-49", "Low-Performer", 2, 1, 2, 6010, 6010 / 6070),
        ("New", "20-29", "Low-Performer", 1, 1, 1, 30, 30 / 6070),
        ("New", "Over 50", "Low-Performer", 1, 1, 1, 30, 30 / 6070),
    ]
    assert_same_rows(segments.segment_revenue_matrix(star, *report_dfs), expected)


def test_shipping_percentile_ignores_one_outlier_in_twenty_lines(spark):
    def make_line(ship_date, due_date):
        return ("SO1", "P1", 1, 20200110, ship_date, due_date, 5, 1, 5)

    lines = [make_line(20200112, 20200112)] * 19 + [make_line(20200201, 20200131)]
    lines += [make_line(0, 20200101), make_line(20200109, 20200101)]
    expected = [(date(2020, 1, 1), None, 20, 1, 1, 1, 5, (19 * 2 + 22) / 20, 2)]
    assert_same_rows(
        orders.shipping_performance(star_of(spark, {SALES: lines})), expected
    )


def test_product_pairs_include_largest_order_and_chunked_orders(spark):
    baskets = {
        "largest": "ABCDEFG",
        "large": "ABCH",
        "small": "ABB",
        "single": "D",
        None: "DE",
    }
    lines = [
        (order, product) for order, products in baskets.items() for product in products
    ]
    expected = [
        ("A", "B", 3, 3, 3, 12 / 9),
        ("A", "C", 2, 3, 2, 8 / 6),
        ("B", "C", 2, 3, 2, 8 / 6),
    ]
    pairs_df = orders.products_bought_together(
        create_dataframe(spark, SALES, lines), part_size=1
    )
    assert_same_rows(pairs_df, expected)
