"""Customer and product reports over order lines with a non-null order date.

Each report aggregates the fact table by key before joining dimension attributes, so names are not
shuffled with the fact rows. Lines without a match in the dimension form one row with a null key.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from starkiln.functions.bands import (
    AGE_GROUPS,
    PRODUCT_LEVELS,
    SPENDING_TIERS,
    Bands,
    ProductLevels,
    SpendingTiers,
)
from starkiln.functions.dates import calendar_months, calendar_years
from starkiln.functions.money import ratio
from starkiln.functions.text import full_name
from starkiln.plans.star import Dimension, Star


def customer_report(
    star: Star,
    as_of: date,
    tiers: SpendingTiers = SPENDING_TIERS,
    age_groups: Bands = AGE_GROUPS,
    detail: bool = False,
) -> DataFrame:
    """Report orders, spending, age group, tier and recency per customer.

    Set ``detail`` to include the customer's lifespan in months.
    """
    age = calendar_years("birth_date", lit(as_of))
    status = tiers.label("first_order_date", "last_order_date", "total_sales")
    return _aggregate_sales_by_dimension(
        star, star.customers, as_of, counterpart=star.products
    ).select(
        "customer_key",
        "customer_number",
        full_name("first_name", "last_name").alias("full_name"),
        age.alias("age"),
        age_groups.label(age).alias("age_category"),
        "total_orders",
        "total_sales",
        col("total_qty").alias("total_qty_purchased"),
        col("counterparts").alias("total_products"),
        "first_order_date",
        "last_order_date",
        status.alias("customer_status"),
        "months_since_last_order",
        _sales_per_order().alias("avg_order_value"),
        ratio("total_sales", _active_months()).alias("avg_monthly_spend"),
        *(["lifespan_months"] if detail else []),
    )


def product_report(
    star: Star,
    as_of: date,
    levels: ProductLevels = PRODUCT_LEVELS,
    detail: bool = False,
) -> DataFrame:
    """Report recency, average order and monthly revenue, and performance level per product.

    Set ``detail`` to include cost, totals, last order date and lifespan.
    """
    detail_columns = [
        "cost",
        "total_orders",
        expr("counterparts AS total_unique_customers"),
        "total_sales",
        expr("total_qty AS total_qty_sold"),
        "last_order_date",
        "lifespan_months",
    ]
    return _aggregate_sales_by_dimension(
        star, star.products, as_of, star.customers if detail else None
    ).select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "months_since_last_order",
        _sales_per_order().alias("avg_order_revenue"),
        ratio("total_sales", _active_months()).alias("avg_monthly_revenue"),
        levels.label(col("total_sales"), _active_months()).alias("product_level"),
        *(detail_columns if detail else []),
    )


def _aggregate_sales_by_dimension(
    star: Star, dimension: Dimension, as_of: date, counterpart: Dimension | None
) -> DataFrame:
    """Aggregate sales per member of ``dimension`` and join its attributes.

    The other dimension is keyed and joined only if passed as ``counterpart``, in which case its
    distinct keys are counted in ``counterparts``.
    """
    measures = {
        "total_sales": (F.sum, "sales_amount"),
        "total_qty": (F.sum, "quantity"),
        "first_order_date": (F.min, "order_date"),
        "last_order_date": (F.max, "order_date"),
    }
    distinct_columns = {"total_orders": "order_number"}
    if counterpart:
        distinct_columns["counterparts"] = counterpart.key
    totals = star.dated().member_totals(dimension, measures, distinct_columns)
    return totals.join(dimension.keyed, dimension.key, "left").withColumns(
        {
            "lifespan_months": calendar_months("first_order_date", "last_order_date"),
            "months_since_last_order": calendar_months("last_order_date", lit(as_of)),
        }
    )


def _sales_per_order() -> Column:
    return when(
        col("total_orders") > 0, ratio("total_sales", "total_orders")
    ).otherwise(0.0)


def _active_months() -> Column:
    """Return the lifespan in months, or 1 if all sales fall within one calendar month."""
    return greatest("lifespan_months", lit(1))
