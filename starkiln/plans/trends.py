"""Sales trends. Order lines with a null order date are excluded, and gaps are not filled.

All window functions run over aggregates with one row per period, which bounds the window size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, lag, month, year

from starkiln.functions.bands import segment
from starkiln.functions.money import percent, ratio
from starkiln.operators.distinct import totals_with_key_counts
from starkiln.plans.star import Star
from starkiln.schemas import MONEY_TOTAL


def sales_by_year(star: Star) -> DataFrame:
    """Return sales, distinct customer and product counts, quantity and average price per year."""
    return _aggregate_sales_by_period(star, "order_year")


def sales_by_month(star: Star) -> DataFrame:
    """Return the ``sales_by_year`` measures per month, keyed by start date, year and month."""
    monthly = _aggregate_sales_by_period(star, "order_month").withColumnRenamed(
        "order_month", "order_date"
    )
    return monthly.select(
        "order_date",
        year("order_date").alias("order_year"),
        month("order_date").alias("order_month"),
        *monthly.columns[1:],
    )


def running_sales_ytd(star: Star) -> DataFrame:
    """Return monthly sales with a year-to-date running total."""
    monthly = star.dated().totals("order_month", total_sales="sales_amount")
    ytd_window = Window.partitionBy(year("order_date")).orderBy("order_date")
    return monthly.withColumnRenamed("order_month", "order_date").withColumn(
        "running_total_sales", F.sum("total_sales").over(ytd_window).cast(MONEY_TOTAL)
    )


def running_sales_all_time(star: Star) -> DataFrame:
    """Return yearly sales with a running total and a cumulative average of yearly average prices.

    The cumulative average, ``moving_avg``, weights each year equally regardless of sales volume.
    """
    yearly = star.dated().totals(
        "order_year", total_sales="sales_amount", **_price_sums()
    )
    cumulative_window = Window.orderBy("order_year")
    return yearly.select(
        expr("make_date(order_year, 1, 1) AS order_date"),
        "total_sales",
        F.sum("total_sales")
        .over(cumulative_window)
        .cast(MONEY_TOTAL)
        .alias("running_total_sales"),
        avg(_mean_price()).over(cumulative_window).alias("moving_avg"),
    )


def product_yoy_performance(star: Star) -> DataFrame:
    """Compare each product name's yearly sales to its previous year with sales and its average."""
    yearly = star.dated().totals(
        "order_year", "product_name", current_sales="sales_amount"
    )
    product_window = Window.partitionBy("product_name")
    with_stats = yearly.withColumns(
        {
            "prev_year_sales": lag("current_sales").over(
                product_window.orderBy("order_year")
            ),
            "_sales": F.sum("current_sales").over(product_window),
            "_years": count("current_sales").over(product_window).cast("int"),
        }
    )
    yoy_change = col("current_sales") - col("prev_year_sales")
    # Scale the deviation from the mean by the year count to keep it exact; the mean itself is not.
    scaled_deviation = col("current_sales") * col("_years") - col("_sales")
    return with_stats.select(
        *yearly.columns,
        "prev_year_sales",
        yoy_change.cast(MONEY_TOTAL).alias("diff_prev_year_sales"),
        percent(yoy_change, "prev_year_sales").alias("yoy_pct_change"),
        _label_by_sign(yoy_change, "Increase", "Decrease", "No Change").alias(
            "prev_year_change"
        ),
        ratio("_sales", "_years").alias("product_sales_avg"),
        ratio(scaled_deviation, "_years").alias("diff_avg_sales"),
        _label_by_sign(scaled_deviation, "Above Avg", "Below Avg", "Hit Avg").alias(
            "hit_avg"
        ),
    ).orderBy("product_name", "order_year")


def _aggregate_sales_by_period(star: Star, period: str) -> DataFrame:
    totals = totals_with_key_counts(
        star.dated().sales("customer_key", "product_key"),
        by=[period],
        sums={"total_sales": "sales_amount", "total_qty": "quantity", **_price_sums()},
        keys={"total_customer": "customer_key", "total_products": "product_key"},
    )
    measures = ["total_sales", "total_customer", "total_products", "total_qty"]
    return totals.select(period, *measures, _mean_price().alias("avg_price")).orderBy(
        period
    )


def _price_sums() -> dict[str, str | Column]:
    return {"price_sum": "price", "priced_lines": isnotnull("price").cast("int")}


def _mean_price() -> Column:
    """Compute the mean price as sum / count, since decimal ``avg`` would round to six places."""
    return ratio("price_sum", "priced_lines")


def _label_by_sign(
    value: Column, positive: str, negative: str, otherwise: str
) -> Column:
    return segment([(value > 0, positive), (value < 0, negative)], otherwise)
