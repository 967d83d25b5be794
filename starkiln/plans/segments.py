"""Segmentation of sales, customers and products."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit

from starkiln.functions.bands import (
    COST_RANGES,
    LIFE_STAGES,
    SPENDING_TIERS,
    Bands,
    SpendingTiers,
)
from starkiln.functions.dates import calendar_years
from starkiln.functions.money import percent_text, ratio
from starkiln.operators.distinct import totals_with_key_counts
from starkiln.operators.joins import Lookup, attach_all
from starkiln.operators.subtotals import compute_subtotals
from starkiln.plans.exploration import count_by
from starkiln.plans.star import Star
from starkiln.session import materialize, run_concurrently


def category_share(star: Star) -> DataFrame:
    """Return sales per category, descending, with the share of the total as a percentage string."""
    return (
        star.totals("category", total_sales="sales_amount")
        .withColumn("_whole", _grand_total_sales())
        .withColumn("part_of_whole", percent_text("total_sales", "_whole"))
        .drop("_whole")
        .orderBy(desc("total_sales"))
    )


def age_segments(
    star: Star, as_of: date, age_bands: Bands = LIFE_STAGES, distinct: bool = False
) -> DataFrame:
    """Count order lines per customer age band, or unique customers if ``distinct`` is set."""
    group_by = ["customer_key", "birth_date"] if distinct else ["birth_date"]
    line_counts = star.totals(*group_by, lines=lit(1)).where(isnotnull("birth_date"))
    age_band = age_bands.label(calendar_years("birth_date", lit(as_of)))
    return (
        line_counts.groupBy(age_band.alias("age_category"))
        .agg((count("*") if distinct else F.sum("lines")).alias("total_customers"))
        .orderBy(desc("total_customers"))
    )


def cost_segments(products: DataFrame, ranges: Bands = COST_RANGES) -> DataFrame:
    """Count products per cost band."""
    return count_by(
        products, ranges.label(col("cost")).alias("cost_range"), "product_count"
    )


def spend_segments(star: Star, tiers: SpendingTiers = SPENDING_TIERS) -> DataFrame:
    """Count customers per spending tier. Unmatched lines are assigned a tier but not counted."""
    return (
        star.order_spans("customer_key")
        .groupBy(
            tiers.label("first_order", "last_order", "spending").alias("cust_level")
        )
        .agg(count("customer_key").alias("total_customers"))
    )


def sales_subtotals(star: Star) -> DataFrame:
    """Total sales, units, orders and customers by year, country and category with all subtotals."""
    group_by = ["order_year", "country", "category"]
    sum_columns = {"total_sales": "sales_amount", "total_qty": "quantity"}
    distinct_columns = {
        "total_orders": "order_number",
        "total_customers": "customer_key",
    }
    sales = star.sales_for_reuse(
        *group_by, *sum_columns.values(), *distinct_columns.values()
    )
    return compute_subtotals(sales, group_by, sum_columns, distinct_columns)


def segment_revenue_matrix(
    star: Star, customer_report: DataFrame, product_report: DataFrame
) -> DataFrame:
    """Aggregate sales by customer tier, age group and product performance level."""

    def build_lookup(report: DataFrame, key: str, *columns: str) -> Lookup:
        return Lookup(materialize(report.select(key, *columns)), key)

    customer_lookup, product_lookup = run_concurrently(
        star.lines.sparkSession,
        [
            partial(
                build_lookup,
                customer_report,
                "customer_key",
                "customer_status",
                "age_category",
            ),
            partial(build_lookup, product_report, "product_key", "product_level"),
        ],
    )
    keys = ["customer_key", "product_key"]
    matched = star.dated().sales(*keys).dropna(subset=keys)
    segment_columns = ["customer_status", "age_category", "product_level"]
    segment_totals = totals_with_key_counts(
        attach_all(
            matched, [product_lookup, customer_lookup], salt_by=[*keys, "sales_amount"]
        ),
        by=segment_columns,
        sums={"line_count": lit(1), "total_sales": "sales_amount"},
        keys={"total_customers": "customer_key", "total_products": "product_key"},
    )
    share = ratio("total_sales", _grand_total_sales()).alias("sales_share")
    return segment_totals.select(
        *segment_columns,
        "line_count",
        "total_customers",
        "total_products",
        "total_sales",
        share
    )


def _grand_total_sales() -> Column:
    """Sum sales with a global window over the small result, avoiding a second fact table scan."""
    return F.sum("total_sales").over(Window.partitionBy())
