"""Approximate and ML-based queries. Only the forecast has an exact SQL reference implementation."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.plans import estimates, models, reports
from starkiln.queries.inputs import (
    REPORTING_DATE,
    build_silver_layer,
    build_star_schema,
)
from starkiln.queries.sql import REPORTING_DATE_SQL
from starkiln.queries.star_schema import with_star_ctes
from starkiln.schemas import SALES
from starkiln.sources.layers import read_bronze


def approx_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and product counts per month, per year and overall."""
    return estimates.approx_sales_trend(build_silver_layer(spark, data_dir)[SALES])


def approx_spend_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer spending percentiles per country, for setting spending tier thresholds."""
    return estimates.approx_spend_percentiles(build_star_schema(spark, data_dir))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column with null, padded value and approximate distinct counts."""
    return estimates.approx_source_profile(read_bronze(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, order count and spending (RFM)."""
    report = reports.customer_report(build_star_schema(spark, data_dir), REPORTING_DATE)
    return models.customer_clusters(report)


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's repeat purchase probability as of a year ago, with the outcome."""
    cutoff_date = REPORTING_DATE.replace(year=REPORTING_DATE.year - 1)
    return models.repeat_purchase_scores(
        build_star_schema(spark, data_dir), cutoff=cutoff_date
    )


CATEGORY_SALES_FORECAST_SQL = with_star_ctes(
    f"""
    SELECT category, ({REPORTING_DATE_SQL} + to_months(step - 48))::DATE AS forecast_month,
        season_mean + slope * (step + 12 - season_middle) AS forecast_sales,
        sold::DECIMAL(20, 2) AS last_year_sales
    FROM (
        SELECT *, regr_slope(sold - season_mean, step - season_middle)
            OVER (PARTITION BY category) AS slope
        FROM centred)
    WHERE step >= 48
    """,
    history=f"""
    SELECT category, 60 - date_diff('month', order_date, {REPORTING_DATE_SQL}) AS step, sales_amount
    FROM dated_sales WHERE step BETWEEN 0 AND 59
    """,
    series="""
    SELECT category, step, sum(sales_amount) AS sold
    FROM (
        FROM history
        UNION ALL
        SELECT category, unnest(range(60)), 0 FROM (SELECT DISTINCT category FROM history))
    GROUP BY ALL
    """,
    centred="""
    SELECT *, mean(sold) OVER season AS season_mean, mean(step) OVER season AS season_middle
    FROM series WINDOW season AS (PARTITION BY category, step % 12)
    """,
)


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 12 months of sales per category from five years of trend and seasonality."""
    return models.category_sales_forecast(
        build_star_schema(spark, data_dir), REPORTING_DATE
    )
