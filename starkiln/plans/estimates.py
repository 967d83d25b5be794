"""Sketch-based approximate aggregations for tables where exact distinct counts are too costly."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from starkiln.functions.dates import month_of
from starkiln.functions.text import is_padded
from starkiln.plans.customers import customer_revenue
from starkiln.plans.star import Star
from starkiln.schemas import MONEY_TOTAL, SOURCES
from starkiln.sources.layers import Layer

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a mergeable HLL sketch, hashing them to support any type."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)


def approx_sales_trend(sales: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per month, per year and overall.

    Sales are scanned once to build monthly sketches, which are merged for the coarser grains.
    """
    distinct_columns = {
        "approx_orders": "sls_ord_num",
        "approx_customers": "sls_cust_id",
        "approx_products": "sls_prd_key",
    }
    monthly_sketches = (
        sales.where(isnotnull("sls_order_dt"))
        .groupBy(month_of("sls_order_dt").alias("month"))
        .agg(
            count("*").alias("lines"),
            F.sum("sls_sales").alias("sales"),
            *[
                distinct_sketch(column).alias(name)
                for name, column in distinct_columns.items()
            ],
        )
    )
    periods_expr = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', NULL)"
    return (
        monthly_sketches.selectExpr(f"{periods_expr} AS (grain, period_start)", "*")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("sales").cast(MONEY_TOTAL).alias("total_sales"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ],
        )
    )


def approx_spend_percentiles(
    star: Star, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate customer spending percentiles per country without a full sort."""
    fractions = [pct / 100 for pct in percentiles]
    country_stats = (
        customer_revenue(star, "country")
        .groupBy("country")
        .agg(
            count("*").alias("total_customers"),
            percentile_approx("total_revenue", fractions, PERCENTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return country_stats.select(
        "*", percentile_entries.alias("pct", "spending")
    ).select("country", "pct", "total_customers", "spending")


def profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Return exact row, null and padded-value counts and estimated cardinality per column."""

    def profile_column(field: StructField) -> Column:
        padded = (
            is_padded(field.name)
            if isinstance(field.dataType, StringType)
            else lit(False)
        )
        return struct(
            lit(table_name),
            lit(field.name),
            count("*"),
            count_if(isnull(field.name)),
            count_if(padded),
            hll_sketch_estimate(distinct_sketch(field.name)),
        )

    profiles = df.agg(array(*map(profile_column, df.schema)).alias("columns"))
    return profiles.select(inline("columns")).toDF(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        "padded_count",
        "approx_distinct",
    )


def approx_source_profile(bronze: Layer) -> DataFrame:
    """Profile every bronze column, scanning each table once."""
    return reduce(
        DataFrame.union, [profile_table(table, bronze[table]) for table in SOURCES]
    )
