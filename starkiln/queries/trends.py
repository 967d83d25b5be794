"""Sales and margin trend queries."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.plans import margins, trends
from starkiln.queries.cleansing import SILVER_PRODUCTS_SQL, SILVER_SALES_SQL
from starkiln.queries.inputs import build_silver_layer, build_star_schema
from starkiln.queries.sql import exact_quotient, with_ctes
from starkiln.queries.star_schema import with_star_ctes
from starkiln.schemas import PRODUCTS, SALES

TREND_MEASURES_SQL = """
    sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
    list_unique(list(customer_key))::BIGINT AS total_customer,
    list_unique(list(product_key))::BIGINT AS total_products,
    sum(quantity)::BIGINT AS total_qty, mean(price)::DOUBLE AS avg_price
"""
SALES_BY_YEAR_SQL = with_star_ctes(
    f"SELECT order_year, {TREND_MEASURES_SQL} FROM dated_sales GROUP BY ALL"
)


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales, customer and product counts, quantity and average price."""
    return trends.sales_by_year(build_star_schema(spark, data_dir))


SALES_BY_MONTH_SQL = with_star_ctes(f"""
    SELECT period AS order_date, year(period)::INT AS order_year,
        month(period)::INT AS order_month, * EXCLUDE (period)
    FROM (SELECT order_month AS period, {TREND_MEASURES_SQL} FROM dated_sales GROUP BY ALL)
""")


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, customer and product counts, quantity and average price."""
    return trends.sales_by_month(build_star_schema(spark, data_dir))


SALES_BY_YEAR_MONTH_SQL = f"SELECT * EXCLUDE (order_date) FROM ({SALES_BY_MONTH_SQL})"


def sales_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend keyed by year and month number only."""
    return sales_by_month(spark, data_dir).drop("order_date")


RUNNING_SALES_YTD_SQL = with_star_ctes(
    """
    SELECT this.order_month AS order_date, this.sold AS total_sales,
        sum(earlier.sold)::DECIMAL(20, 2) AS running_total_sales
    FROM monthly AS this JOIN monthly AS earlier
        ON earlier.order_year = this.order_year AND earlier.order_month <= this.order_month
    GROUP BY ALL
    """,
    monthly="""
    SELECT order_year, order_month, sum(sales_amount)::DECIMAL(20, 2) AS sold
    FROM dated_sales GROUP BY ALL
    """,
)


def running_sales_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales with a year-to-date running total."""
    return trends.running_sales_ytd(build_star_schema(spark, data_dir))


RUNNING_SALES_ALL_TIME_SQL = with_star_ctes(
    """
    SELECT make_date(this.order_year, 1, 1) AS order_date, this.sold AS total_sales,
        sum(earlier.sold)::DECIMAL(20, 2) AS running_total_sales,
        mean(earlier.mean_price) AS moving_avg
    FROM yearly AS this JOIN yearly AS earlier ON earlier.order_year <= this.order_year
    GROUP BY ALL
    """,
    yearly="""
    SELECT order_year, sum(sales_amount)::DECIMAL(20, 2) AS sold, mean(price) AS mean_price
    FROM dated_sales GROUP BY ALL
    """,
)


def running_sales_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales with a running total and the cumulative mean of yearly mean prices."""
    return trends.running_sales_all_time(build_star_schema(spark, data_dir))


PRODUCT_YOY_PERFORMANCE_SQL = with_star_ctes(
    f"""
    SELECT order_year, product_name, sold AS current_sales, previous AS prev_year_sales,
        (sold - previous)::DECIMAL(20, 2) AS diff_prev_year_sales,
        {exact_quotient("100 * (sold - previous)", "previous", 2)}::DECIMAL(20, 2)
            AS yoy_pct_change,
        ['Decrease', 'No Change', 'Increase'][2 + ifnull(sign(sold - previous), 0)]
            AS prev_year_change,
        lifetime::DOUBLE / n AS product_sales_avg,
        (sold * n - lifetime)::DOUBLE / n AS diff_avg_sales,
        ['Below Avg', 'Hit Avg', 'Above Avg'][2 + ifnull(sign(sold * n - lifetime), 0)] AS hit_avg
    FROM compared
    """,
    yearly="""
    SELECT order_year, product_name, sum(sales_amount)::DECIMAL(20, 2) AS sold
    FROM dated_sales GROUP BY ALL
    """,
    compared="""
    SELECT *, lag(sold) OVER (same_name ORDER BY order_year) AS previous,
        sum(sold) OVER same_name AS lifetime, (count(sold) OVER same_name)::INT AS n
    FROM yearly WINDOW same_name AS (PARTITION BY product_name)
    """,
)


def product_yoy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly sales with its previous year and its own yearly average."""
    return trends.product_yoy_performance(build_star_schema(spark, data_dir))


MARGIN_AT_ORDER_DATE_SQL = with_ctes(
    """
    SELECT sls_prd_key AS product_number, year(sls_order_dt)::INT AS order_year,
        count(*) AS line_count, count(line_cost) AS costed_lines,
        ifnull(sum(sls_sales) FILTER (line_cost NOT NULL), 0)::DECIMAL(20, 2) AS total_sales,
        ifnull(sum(line_cost), 0)::DECIMAL(30, 2) AS total_cost,
        (total_sales - total_cost)::DECIMAL(30, 2) AS margin
    FROM costed GROUP BY 1, 2
    """,
    lines=f"SELECT *, row_number() OVER () AS line FROM ({SILVER_SALES_SQL})",
    costed=f"""
    SELECT *, if(sls_sales NOT NULL, prd_cost::DECIMAL(24, 2) * sls_quantity, NULL) AS line_cost
    FROM lines LEFT JOIN ({SILVER_PRODUCTS_SQL}) ON prd_key = sls_prd_key
        AND sls_order_dt BETWEEN prd_start_dt AND ifnull(prd_end_dt, DATE 'infinity')
    WHERE sls_order_dt NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY prd_start_dt DESC, prd_cost DESC) = 1
    """,
)


def margin_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's yearly margin, using the cost in effect on each order date."""
    silver_tables = build_silver_layer(spark, data_dir)
    return margins.margin_at_order_date(silver_tables[SALES], silver_tables[PRODUCTS])
