"""Sales share, segmentation and subtotal queries."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.plans import gold, reports, segments
from starkiln.queries.inputs import (
    REPORTING_DATE,
    read_product_attributes,
    build_star_schema,
)
from starkiln.queries.sql import exact_quotient, spending_tier
from starkiln.queries.star_schema import (
    CUSTOMER_REPORT_SQL,
    PRODUCT_REPORT_SQL,
    with_star_ctes,
)

CATEGORY_SHARE_SQL = with_star_ctes(f"""
    SELECT category, sold::DECIMAL(20, 2) AS total_sales,
        {exact_quotient("100 * sold", "sum(sold) OVER ()", 2)} || '%' AS part_of_whole
    FROM (SELECT category, sum(sales_amount) AS sold FROM sales GROUP BY ALL)
""")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of total sales, in descending order."""
    return segments.category_share(build_star_schema(spark, data_dir))


AGE_SEGMENTS_SQL = with_star_ctes("""
    SELECT age_category, count(*) AS total_customers
    FROM (FROM sales WHERE age NOT NULL)
    ASOF JOIN (VALUES (0, 'Child'), (10, 'Teenager'), (18, 'Young Adult'), (30, 'Middle Age'),
        (51, 'Close to Retirement'), (66, 'Retired')) AS stages(from_age, age_category)
        ON age >= from_age
    GROUP BY ALL
""")


def age_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines per customer age group, sorted by descending count."""
    return segments.age_segments(build_star_schema(spark, data_dir), REPORTING_DATE)


COST_SEGMENTS_SQL = with_star_ctes("""
    SELECT ['Below 100', '100-500', '500-1000', 'Above 1000']
        [1 + (cost >= 100)::INT + (cost > 500)::INT + (cost > 1000)::INT] AS cost_range,
        count(*) AS product_count
    FROM products GROUP BY ALL
""")


def cost_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current products per cost range, sorted by descending count."""
    return segments.cost_segments(read_product_attributes(spark, data_dir))


SPEND_SEGMENTS_SQL = with_star_ctes(f"""
    SELECT cust_level, count(customer_key) AS total_customers
    FROM (
        SELECT customer_key,
            {spending_tier("min(order_date)", "max(order_date)", "sum(sales_amount)")} AS cust_level
        FROM sales GROUP BY customer_key)
    GROUP BY ALL
""")


def spend_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per spending tier: VIP, Regular or New."""
    return segments.spend_segments(build_star_schema(spark, data_dir))


SALES_SUBTOTALS_SQL = with_star_ctes("""
    SELECT grouping(order_year, country, category)::INT AS rollup_level,
        order_year, country, category, sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
        sum(quantity)::BIGINT AS total_qty, count(DISTINCT order_number) AS total_orders,
        count(DISTINCT customer_key) AS total_customers
    FROM sales GROUP BY CUBE (order_year, country, category) HAVING count(*) > 0
""")


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of sales measures by year, country and category, for dashboards."""
    return segments.sales_subtotals(build_star_schema(spark, data_dir))


SEGMENT_REVENUE_MATRIX_SQL = with_star_ctes(
    "SELECT *, total_sales::DOUBLE / nullif(sum(total_sales) OVER (), 0) AS sales_share FROM cells",
    buyers=f"SELECT customer_key, customer_status, age_category FROM ({CUSTOMER_REPORT_SQL})",
    levels=f"SELECT product_key, product_level FROM ({PRODUCT_REPORT_SQL})",
    cells="""
    SELECT customer_status, age_category, product_level, count(*) AS line_count,
        count(DISTINCT customer_key) AS total_customers,
        count(DISTINCT product_key) AS total_products,
        sum(sales_amount)::DECIMAL(20, 2) AS total_sales
    FROM dated_sales JOIN buyers USING (customer_key) JOIN levels USING (product_key) GROUP BY ALL
    """,
)


def segment_revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer tier, age group and product performance level."""
    star = gold.resolve_surrogate_keys(build_star_schema(spark, data_dir))
    customer_report_df = reports.customer_report(star, REPORTING_DATE)
    product_report_df = reports.product_report(star, REPORTING_DATE)
    return segments.segment_revenue_matrix(star, customer_report_df, product_report_df)
