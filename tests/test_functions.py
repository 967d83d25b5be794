"""Test column transformations against hand-computed cases and Python reference implementations."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from starkiln.functions import bands, codes, dates, money, nulls, text
from tests.builders import TODAY, create_dataframe

AMOUNTS_SCHEMA = "sales decimal(10,2), quantity int, price decimal(10,2)"


def evaluate_rules(spark, schema, rows, *rules) -> list:
    results = create_dataframe(spark, schema, rows).select(*rules).collect()
    return [tuple(row) if len(rules) > 1 else row[0] for row in results]


def assert_maps(spark, rule, cases: dict, data_type="string"):
    results = evaluate_rules(
        spark, f"value {data_type}", [(value,) for value in cases], rule
    )
    assert dict(zip(cases, results)) == cases


def test_trim_text_removes_only_spaces(spark):
    cases = {" a b ": "a b", "\ta\u00a0": "\ta\u00a0", "   ": "", None: None}
    assert_maps(spark, text.trim_text("value"), cases)


def test_is_padded_detects_leading_and_trailing_spaces(spark):
    cases = {
        " a": True,
        "a ": True,
        " ": True,
        "a b": False,
        "\ta": False,
        "": False,
        None: None,
    }
    assert_maps(spark, text.is_padded("value"), cases)


def test_full_name_propagates_nulls(spark):
    rows = [("Ada", "Ash"), ("Ada", None), ("", "Ash")]
    names = evaluate_rules(
        spark, "first string, last string", rows, text.full_name("first", "last")
    )
    assert names == ["Ada Ash", None, " Ash"]


def test_conform_keys_strips_leading_prefix_once(spark):
    cases = {
        "NASX1": "X1",
        "nasX1": "X1",
        "NASNAS1": "NAS1",
        " NAS1": " NAS1",
        "NAS": "",
    }
    assert_maps(spark, text.conform_keys("value", prefix="NAS"), {**cases, None: None})


def test_conform_keys_removes_all_separators(spark):
    assert_maps(
        spark, text.conform_keys("value", remove="-"), {"X-0-1 ": "X01 ", None: None}
    )


def test_composite_key_splits_by_position(spark):
    rows = [("AB-CD-EF-12",), ("AB",), (None,)]
    parts = evaluate_rules(
        spark, "value string", rows, *text.split_composite_key("value")
    )
    assert parts == [("AB_CD", "EF-12"), ("AB", ""), (None, None)]


def test_marital_status_accepts_only_single_letter_codes(spark):
    cases = {" m ": "Married", "S": "Single", "Married": "Unknown", None: "Unknown"}
    assert_maps(spark, codes.decode_marital_status("value"), cases)


def test_only_erp_gender_mapping_accepts_full_words(spark):
    assert_maps(
        spark,
        codes.standardize_gender("value"),
        {" female ": "Female", "\tM": "Unknown"},
    )
    crm_rule = codes.standardize_gender("value", codes.CRM_GENDERS)
    assert_maps(spark, crm_rule, {"female": "Unknown", "m ": "Male"})


def test_decodes_product_line_codes(spark):
    cases = {
        "R ": "Road",
        "s": "Other Sales",
        "M": "Mountain",
        "T": "Touring",
        "": "N/A",
    }
    assert_maps(spark, codes.decode_product_line("value"), {**cases, None: "N/A"})


def test_unmapped_countries_pass_through_untrimmed(spark):
    cases = {"de": "Germany", " USA": "United States", "  ": "Unknown", None: "Unknown"}
    assert_maps(
        spark, codes.standardize_country("value"), {**cases, " France": " France"}
    )


def test_resolve_attribute_prefers_primary_source_unless_unknown(spark):
    rows = [("Male", "Female"), ("Unknown", "Female"), ("Unknown", None)]
    rule = codes.resolve_attribute("crm", "erp")
    assert evaluate_rules(spark, "crm string, erp string", rows, rule) == [
        "Male",
        "Female",
        "Unknown",
    ]


def test_parse_int_date_matches_python_reference(spark):
    def parse_expected_date(value):
        try:
            return (
                date(value // 10000, value // 100 % 100, value % 100)
                if value >= 10**7
                else None
            )
        except ValueError:
            return None

    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000)
    values = [
        year * 10000 + month_day for year in years for month_day in [*range(1340), 9999]
    ]
    values += [0, -20240101, 5489, 2**31 - 1, -(2**31)]
    cases = {value: parse_expected_date(value) for value in values}
    assert_maps(spark, dates.parse_int_date("value"), {**cases, None: None}, "int")


def test_strict_parse_int_date_raises_only_on_invalid_eight_digit_dates(spark):
    strict_rule = dates.parse_int_date("value", strict=True)
    cases = {20000229: date(2000, 2, 29), 0: None, 5489: None, None: None}
    assert_maps(spark, strict_rule, cases, "int")
    with pytest.raises(PySparkException, match="20010231 is not a real day"):
        evaluate_rules(spark, "value int", [(20010231,)], strict_rule)


def test_is_bad_int_date_checks_only_sign_and_length(spark):
    cases = {0: True, -2024010: True, 202401011: True, 20230230: False, None: None}
    assert_maps(spark, dates.is_bad_int_date("value"), cases, "int")


def test_only_future_dates_are_set_to_null(spark):
    cases = {TODAY: TODAY, date(2025, 1, 2): None, date(1900, 1, 1): date(1900, 1, 1)}
    assert_maps(spark, dates.null_future_date("value", TODAY), cases, "date")


def test_date_differences_count_calendar_boundaries(spark):
    rows = [("2020-01-31", "2020-02-01"), ("2020-12-31", "2021-01-01")]
    rows.append(("2020-01-01", "2020-12-31"))
    rules = dates.calendar_months("a", "b"), dates.calendar_years("a", "b")
    assert evaluate_rules(spark, "a date, b date", rows, *rules) == [
        (1, 0),
        (1, 1),
        (11, 0),
    ]


def test_is_out_of_order_flags_any_earlier_non_null_date(spark):
    early, late = "2020-01-01", "2020-01-02"
    rows = [
        (late, None, early),
        (late, late, late),
        (late, None, None),
        (None, early, early),
    ]
    rule = dates.is_out_of_order("a", "b", "c")
    assert evaluate_rules(spark, "a date, b date, c date", rows, rule) == [
        True,
        False,
        False,
        None,
    ]


def test_sales_and_price_repairs_both_use_raw_values(spark):
    cases = {
        (50, 2, 25): (50, 25),
        (None, 2, 25): (50, 25),
        (0, 2, 25): (50, 25),
        (-50, 2, 25): (50, 25),
        (40, 2, 25): (50, 25),
        (50, 2, -25): (50, 25),
        (50, 2, None): (50, 25),
        (50, 2, 0): (0, 25),
        (-50, 2, None): (None, -25),
        (None, 2, None): (None, None),
        (50, 0, None): (50, None),
        (50, 0, 25): (0, 25),
        (50, None, 25): (50, 25),
        (50, -2, 25): (-50, 25),
        (10, 3, None): (10, Decimal("3.33")),
        ("0.05", -2, None): (Decimal("0.05"), Decimal("-0.03")),
        (50, 2**31 - 1, 25): (None, 25),
    }
    columns = "sales", "quantity", "price"
    repair_rules = money.repair_sales_amount(*columns), money.repair_unit_price(
        *columns
    )
    assert (
        dict(zip(cases, evaluate_rules(spark, AMOUNTS_SCHEMA, cases, *repair_rules)))
        == cases
    )


def test_is_inconsistent_amount_flags_null_non_positive_and_mismatched_values(spark):
    rows = [
        (50, 2, 25),
        (0, 2, 0),
        (50, -2, -25),
        (10, 3, "3.33"),
        (None, 2, 25),
        (50, None, 25),
    ]
    rule = money.is_inconsistent_amount("sales", "quantity", "price")
    assert evaluate_rules(spark, AMOUNTS_SCHEMA, rows, rule) == [
        False,
        True,
        True,
        True,
        True,
        True,
    ]


@pytest.mark.parametrize("places", [2, 6])
def test_rounded_ratio_avoids_double_rounding_near_midpoints(spark, places):
    rng = random.Random(places)
    cent = Decimal("0.01")
    unit = Decimal(10) ** -places
    pairs = []
    for _ in range(300):
        denominator = (
            rng.choice([1, -1]) * rng.randrange(1, 10 ** rng.randrange(1, 19)) * cent
        )
        midpoint = (rng.randrange(-90, 90) + Decimal("0.5")) * unit
        pairs += [
            ((denominator * midpoint).quantize(cent) + n * cent, denominator)
            for n in (-1, 0, 1)
        ]
    with localcontext(prec=60):
        expected = [(num / denom).quantize(unit, ROUND_HALF_UP) for num, denom in pairs]
    rule = money.rounded_ratio("top", "bottom", DecimalType(20, places))
    schema = "top decimal(20,2), bottom decimal(30,2)"
    assert evaluate_rules(spark, schema, [*pairs, (1, 0), (None, 1)], rule) == [
        *expected,
        None,
        None,
    ]


def test_percent_text_has_two_decimals_and_no_separators(spark):
    rows = [(1, 800), (-1, 800), (1, 200), (50, 2), (0, 3), (-1, 10**6), (1, 0)]
    rule = money.percent_text("part", "whole")
    formatted = evaluate_rules(
        spark, "part decimal(20,2), whole decimal(20,2)", rows, rule
    )
    assert formatted == ["0.13%", "-0.13%", "0.50%", "2500.00%", "0.00%", "0.00%", None]


@pytest.mark.parametrize("listed", [[], [None], [1], [1, None]])
def test_isin_null_safe_matches_python_membership(spark, spread_spark, listed):
    cases = {value: value in listed for value in (None, 1, 2)}
    for session in (spark, spread_spark):
        assert_maps(session, nulls.isin_null_safe(col("value"), listed), cases, "int")


def test_band_labels_at_boundaries(spark):
    value = col("value")
    costs = {
        "-1": "Below 100",
        "99.99": "Below 100",
        "100": "100-500",
        "500": "100-500",
    }
    costs |= {"500.01": "500-1000", "1000": "500-1000", "1000.01": "Above 1000"}
    assert_maps(spark, bands.COST_RANGES.label(value), costs, "decimal(10,2)")
    groups = {
        19: "Under 20",
        20: "20-29",
        35: "30-49",
        49: "40-49",
        50: "Over 50",
        None: "Over 50",
    }
    assert_maps(spark, bands.AGE_GROUPS.label(value), groups, "int")
    stages = {
        9: "Child",
        10: "Teenager",
        18: "Young Adult",
        50: "Middle Age",
        66: "Retired",
    }
    assert_maps(
        spark,
        bands.LIFE_STAGES.label(value),
        {**stages, 65: "Close to Retirement"},
        "int",
    )


def test_vip_and_regular_tiers_require_twelve_calendar_months_and_valid_spending(spark):
    twelve_month_span = ("2020-01-31", "2021-01-01")
    cases = {
        (*twelve_month_span, "5000.01"): "VIP",
        (*twelve_month_span, 5000): "Regular",
        (*twelve_month_span, 0): "Regular",
        (*twelve_month_span, -1): "New",
        (*twelve_month_span, None): "New",
        ("2020-01-01", "2020-12-31", 9000): "New",
        (None, None, 9000): "New",
    }
    rule = bands.SPENDING_TIERS.label("first", "last", "spent")
    schema = "first date, last date, spent decimal(20,2)"
    assert evaluate_rules(spark, schema, cases, rule) == list(cases.values())


def test_product_levels_use_unrounded_monthly_revenue(spark):
    rows = [("74999.99", 3), (75000, 3), (180000, 3), (None, 1)]
    rule = bands.PRODUCT_LEVELS.label(col("sales"), col("months"))
    levels = evaluate_rules(spark, "sales decimal(20,2), months int", rows, rule)
    assert levels == ["Low-Performer", "Mid-Range", "High-Performer", "High-Performer"]
