"""Queries that build and publish the star schema and the customer and product reports."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.jobs import gold as publishing
from starkiln.plans import gold, reports
from starkiln.queries import cleansing
from starkiln.queries.inputs import (
    REPORTING_DATE,
    create_scratch_warehouse,
    build_silver_layer,
    build_star_schema,
)
from starkiln.queries.sql import REPORTING_DATE_SQL, spending_tier, with_ctes
from starkiln.sources.warehouse import Warehouse

DIM_CUSTOMERS_SQL = with_ctes(
    f"""
    SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, country NULLS FIRST, gender,
        birth_date NULLS FIRST) AS customer_key, *
    FROM (
        SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
            {cleansing.RESOLVED_GENDER_SQL}, bdate, cst_create_date
        FROM crm LEFT JOIN people ON people.cid = cst_key LEFT JOIN places ON places.cid = cst_key
    ) AS members(customer_id, customer_number, first_name, last_name, country, marital_status,
        gender, birth_date, create_date)
    """,
    crm=cleansing.SILVER_CUSTOMERS_SQL,
    people=cleansing.SILVER_DEMOGRAPHICS_SQL,
    places=cleansing.SILVER_LOCATIONS_SQL,
)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: CRM customers with ERP attributes and dense surrogate keys."""
    return gold.customer_dimension(build_silver_layer(spark, data_dir)).keyed


DIM_PRODUCTS_SQL = with_ctes(
    """
    SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
        product_id NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST,
        category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST, cost,
        product_line) AS product_key, *
    FROM (
        SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line,
            prd_start_dt
        FROM (FROM versions WHERE prd_end_dt IS NULL) LEFT JOIN categories ON id = cat_id
    ) AS members(product_id, product_number, product_name, category_id, category, subcategory,
        maintenance, cost, product_line, start_date)
    """,
    versions=cleansing.SILVER_PRODUCTS_SQL,
    categories=cleansing.SILVER_CATEGORIES_SQL,
)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: current versions with categories and dense surrogate keys."""
    return gold.product_dimension(build_silver_layer(spark, data_dir)).keyed


DENORMALIZED_SALES_SQL = f"""
    SELECT *, year(order_date)::INT AS order_year,
        date_trunc('month', order_date)::DATE AS order_month,
        first_name || ' ' || last_name AS full_name, (year({REPORTING_DATE_SQL}) - year(birth_date))::INT AS age
    FROM ({cleansing.SILVER_SALES_SQL}) AS lines(order_number, product_number, customer_id,
        order_date, ship_date, due_date, sales_amount, quantity, price)
    LEFT JOIN products USING (product_number) LEFT JOIN customers USING (customer_id)
"""


def with_star_ctes(statement: str, **ctes: str) -> str:
    """Wrap a statement with the dimension and denormalized sales CTEs, plus any extra ``ctes``."""
    return with_ctes(
        statement,
        customers=DIM_CUSTOMERS_SQL,
        products=DIM_PRODUCTS_SQL,
        sales=DENORMALIZED_SALES_SQL,
        dated_sales="FROM sales WHERE order_date NOT NULL",
        **ctes,
    )


FACT_SALES_SQL = with_star_ctes("""
    SELECT order_number, product_key, customer_key, order_date, ship_date, due_date, sales_amount,
        quantity, price
    FROM sales
""")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact: all cleansed order lines with product and customer surrogate keys."""
    return gold.fact_sales(build_star_schema(spark, data_dir))


CUSTOMER_REPORT_SQL = with_star_ctes(f"""
    SELECT customer_key, customer_number, full_name, age,
        if(age < 50, ['Under 20', '20-29', '30-49', '40-49'][greatest(age // 10, 1)], 'Over 50')
            AS age_category,
        count(DISTINCT order_number) AS total_orders,
        sum(sales_amount)::DECIMAL(20, 2) AS total_sales,
        sum(quantity)::BIGINT AS total_qty_purchased, count(DISTINCT product_key) AS total_products,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        {spending_tier("first_order_date", "last_order_date", "total_sales")} AS customer_status,
        date_diff('month', last_order_date, {REPORTING_DATE_SQL})::INT AS months_since_last_order,
        if(total_orders > 0, total_sales::DOUBLE / total_orders, 0) AS avg_order_value,
        total_sales::DOUBLE / greatest(date_diff('month', first_order_date, last_order_date), 1)
            AS avg_monthly_spend
    FROM dated_sales GROUP BY 1, 2, 3, 4
""")


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order metrics, spend, age group, spending tier and recency."""
    return reports.customer_report(build_star_schema(spark, data_dir), REPORTING_DATE)


PRODUCT_REPORT_SQL = with_star_ctes(
    f"""
    SELECT product_key, product_name, category, subcategory,
        date_diff('month', latest, {REPORTING_DATE_SQL})::INT AS months_since_last_order,
        if(orders > 0, revenue::DOUBLE / orders, 0) AS avg_order_revenue,
        revenue::DOUBLE / active_months AS avg_monthly_revenue,
        if(revenue < 60000 * active_months,
           if(revenue < 25000 * active_months, 'Low-Performer', 'Mid-Range'),
           'High-Performer') AS product_level
    FROM sold LEFT JOIN products USING (product_key)
    """,
    sold="""
    SELECT product_key, sum(sales_amount) AS revenue, count(DISTINCT order_number) AS orders,
        max(order_date) AS latest,
        greatest(date_diff('month', min(order_date), latest), 1) AS active_months
    FROM dated_sales GROUP BY product_key
    """,
)


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's recency, average order and monthly revenue, and performance level."""
    return reports.product_report(build_star_schema(spark, data_dir), REPORTING_DATE)


PRODUCT_REPORT_DETAIL_SQL = with_star_ctes(
    f"""
    SELECT * EXCLUDE (sold_key) FROM ({PRODUCT_REPORT_SQL})
    JOIN details ON product_key IS NOT DISTINCT FROM sold_key
    """,
    details="""
    SELECT product_key AS sold_key, cost, count(DISTINCT order_number) AS total_orders,
        count(DISTINCT customer_key) AS total_unique_customers,
        sum(sales_amount)::DECIMAL(20, 2) AS total_sales, sum(quantity)::BIGINT AS total_qty_sold,
        max(order_date) AS last_order_date,
        date_diff('month', min(order_date), last_order_date)::INT AS lifespan_months
    FROM dated_sales GROUP BY 1, 2
    """,
)


def product_report_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product report extended with cost, totals, customer count and lifespan."""
    return reports.product_report(
        build_star_schema(spark, data_dir), REPORTING_DATE, detail=True
    )


def _build_published_warehouse(
    spark: SparkSession, data_dir: str, **options
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, with_sql_names=True)
    publishing.publish_gold(
        warehouse, REPORTING_DATE, build_silver_layer(spark, data_dir), **options
    )
    return warehouse


PUBLISH_GOLD_SQL = with_star_ctes(f"""
    SELECT 'dim_customers' AS view_name, count(*) AS row_count,
        count(DISTINCT customer_key) AS customers, NULL::BIGINT AS products,
        NULL::DECIMAL(20, 2) AS total_sales
    FROM customers
    UNION ALL SELECT 'dim_products', count(*), NULL, count(DISTINCT product_key), NULL FROM products
    UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT customer_key),
        count(DISTINCT product_key), sum(sales_amount)::DECIMAL(20, 2) FROM sales
    UNION ALL SELECT 'customer_report', count(*), count(DISTINCT customer_key), NULL,
        sum(total_sales)::DECIMAL(20, 2) FROM ({CUSTOMER_REPORT_SQL})
    UNION ALL SELECT 'product_report', count(*), NULL, count(DISTINCT product_key), NULL
        FROM ({PRODUCT_REPORT_SQL})
""")


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and both reports to the catalog, and summarize each table."""
    return publishing.gold_summary(_build_published_warehouse(spark, data_dir))


def publish_gold_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and summarize gold tables using a collation that ignores case and trailing spaces."""
    warehouse = _build_published_warehouse(
        spark, data_dir, collation="UTF8_LCASE_RTRIM"
    )
    return publishing.gold_summary(warehouse, text_matching=True)


PUBLISH_VIEW_SQL = with_star_ctes(f"""
    SELECT country, customer_status, count(*) AS total_customers
    FROM ({CUSTOMER_REPORT_SQL}) JOIN customers USING (customer_key) GROUP BY ALL
""")


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read a SQL view of customer tiers by country over the published gold tables."""
    view_sql = """
        SELECT country, customer_status, count(*) AS total_customers
        FROM {gold}.customer_report JOIN {gold}.dim_customers USING (customer_key)
        GROUP BY country, customer_status
    """
    return publishing.publish_view(
        _build_published_warehouse(spark, data_dir), "tiers_by_country", view_sql
    )
