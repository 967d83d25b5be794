"""Margins at historical cost, computed from silver because gold keeps only current versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, when, year
from pyspark.sql.types import DecimalType

from starkiln.functions.money import total_or_zero
from starkiln.operators.versions import join_as_of

COST_TOTAL_TYPE = DecimalType(30, 2)


def cost_changes(products: DataFrame) -> DataFrame:
    """Return the unit cost per product number and effective date.

    Versions superseded on their start date are excluded. If several take effect on the same day,
    the highest cost is used. The remaining versions end only when a later one starts, so end
    dates are not needed.
    """
    return (
        products.where("prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt")
        .groupBy("prd_key", "prd_start_dt")
        .agg(F.max("prd_cost"))
        .toDF("product_number", "day", "unit_cost")
    )


def margin_at_order_date(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute yearly margin per product, using the unit cost as of each order date.

    Totals include only lines with a cost, an amount and a quantity; ``costed_lines`` counts them.
    Lines are pre-aggregated by product and day so that best-sellers do not skew the as-of join.
    """
    is_complete = expr("sls_sales IS NOT NULL AND sls_quantity IS NOT NULL")
    daily_sales = (
        sales.where(isnotnull("sls_order_dt"))
        .groupBy(
            col("sls_prd_key").alias("product_number"), col("sls_order_dt").alias("day")
        )
        .agg(
            count("*").alias("lines"),
            count_if(is_complete).alias("complete_lines"),
            F.sum(when(is_complete, col("sls_sales"))).alias("sales"),
            F.sum(when(is_complete, col("sls_quantity"))).alias("units"),
        )
    )
    has_cost = isnotnull("unit_cost")
    return (
        join_as_of(
            daily_sales, cost_changes(products), "product_number", "day", "unit_cost"
        )
        .groupBy("product_number", year("day").alias("order_year"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum(when(has_cost, col("complete_lines")).otherwise(0)).alias(
                "costed_lines"
            ),
            total_or_zero(when(has_cost, col("sales"))).alias("total_sales"),
            total_or_zero(expr("units * unit_cost"), COST_TOTAL_TYPE).alias(
                "total_cost"
            ),
        )
        .withColumn("margin", expr("total_sales - total_cost").cast(COST_TOTAL_TYPE))
    )
