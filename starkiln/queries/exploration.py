"""Exploratory queries: dimension values, key metrics, grouped aggregates and rankings."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.plans import exploration
from starkiln.queries.inputs import (
    read_customer_attributes,
    read_product_attributes,
    build_star_schema,
)
from starkiln.queries.sql import exact_quotient
from starkiln.queries.star_schema import with_star_ctes

DISTINCT_COUNTRIES_SQL = with_star_ctes("SELECT country FROM customers GROUP BY ALL")


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer countries in ascending order."""
    return exploration.distinct_countries(read_customer_attributes(spark, data_dir))


PRODUCT_HIERARCHY_SQL = with_star_ctes(
    "SELECT category, subcategory, product_name FROM products GROUP BY ALL"
)


def product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current product hierarchy: category, subcategory and product name."""
    return exploration.product_hierarchy(read_product_attributes(spark, data_dir))


TOTAL_SALES_SQL = with_star_ctes(
    "SELECT sum(sales_amount)::DECIMAL(20, 2) AS total_sales FROM sales"
)


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total sales amount."""
    return exploration.sales_measures(build_star_schema(spark, data_dir)).select(
        "total_sales"
    )


ITEMS_SOLD_SQL = with_star_ctes("SELECT sum(quantity)::BIGINT AS items_sold FROM sales")


def items_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of units sold."""
    return exploration.sales_measures(build_star_schema(spark, data_dir)).select(
        "items_sold"
    )


AVG_PRICE_SQL = with_star_ctes(f"""
    SELECT {exact_quotient("sum(price)", "count(price)", 6)}::DECIMAL(38, 6) AS avg_price FROM sales
""")


def avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price per order line, not weighted by quantity."""
    return exploration.sales_measures(build_star_schema(spark, data_dir)).select(
        "avg_price"
    )


TOTAL_ORDERS_SQL = (
    """SELECT count(DISTINCT sls_ord_num) AS total_orders FROM crm_sales_details"""
)


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders."""
    return exploration.total_orders(build_star_schema(spark, data_dir))


TOTAL_PRODUCTS_SQL = with_star_ctes(
    "SELECT count(*) AS total_products FROM products WHERE product_name NOT NULL"
)


def total_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the product dimension that have a non-null product name."""
    return exploration.total_products(read_product_attributes(spark, data_dir))


TOTAL_CUSTOMERS_SQL = with_star_ctes(
    "SELECT count(*) AS total_customers FROM customers"
)


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the customer dimension."""
    return exploration.total_customers(read_customer_attributes(spark, data_dir))


ORDERING_CUSTOMERS_SQL = with_star_ctes("""
    SELECT count(*) AS total_cust_with_orders FROM customers SEMI JOIN sales USING (customer_key)
""")


def ordering_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with at least one order."""
    return exploration.ordering_customers(build_star_schema(spark, data_dir))


KEY_METRICS_SQL = with_star_ctes(f"""
    SELECT measure_name, measure_value::DECIMAL(38, 6) AS measure_value
    FROM (VALUES
        ('Total Sales', ({TOTAL_SALES_SQL})),
        ('Total Quantity', ({ITEMS_SOLD_SQL})),
        ('Average Price', ({AVG_PRICE_SQL})),
        ('Total Num. Orders', ({TOTAL_ORDERS_SQL})),
        ('Total Num. Products', (FROM products SELECT count(DISTINCT product_name))),
        ('Total Num. Customers', ({TOTAL_CUSTOMERS_SQL}))
    ) AS measures(measure_name, measure_value)
""")


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics: sales, quantity, average price, orders, products and customers."""
    return exploration.key_metrics(build_star_schema(spark, data_dir))


CUSTOMERS_BY_COUNTRY_SQL = with_star_ctes(
    "SELECT country, count(*) AS total_customers FROM customers GROUP BY ALL"
)


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count per country, highest first."""
    return exploration.customers_by_country(read_customer_attributes(spark, data_dir))


CUSTOMERS_BY_GENDER_SQL = with_star_ctes(
    "SELECT gender, count(*) AS total_customers FROM customers GROUP BY ALL"
)


def customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count per resolved gender, highest first."""
    return exploration.customers_by_gender(read_customer_attributes(spark, data_dir))


PRODUCTS_BY_CATEGORY_SQL = with_star_ctes(
    "SELECT category, count(*) AS total_products FROM products GROUP BY ALL"
)


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of current products per category, highest first."""
    return exploration.products_by_category(read_product_attributes(spark, data_dir))


AVG_COST_BY_CATEGORY_SQL = with_star_ctes(f"""
    SELECT category, {exact_quotient("sum(cost)", "count(*)", 2)}::DECIMAL(10, 2) AS avg_cost
    FROM products GROUP BY ALL
""")


def avg_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average cost of current products per category, highest first."""
    return exploration.avg_cost_by_category(read_product_attributes(spark, data_dir))


def _revenue_sql(group_by: str, alias: str) -> str:
    return f"SELECT {group_by}, sum(sales_amount)::DECIMAL(20, 2) AS {alias} FROM sales GROUP BY ALL"


REVENUE_BY_CATEGORY_SQL = with_star_ctes(_revenue_sql("category", "total_revenue"))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product category, highest first."""
    return exploration.revenue_by_category(build_star_schema(spark, data_dir))


REVENUE_BY_CUSTOMER_SQL = with_star_ctes(
    _revenue_sql("customer_key, first_name, last_name, full_name", "total_revenue")
)


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per customer, highest first."""
    return exploration.revenue_by_customer(build_star_schema(spark, data_dir))


QUANTITY_BY_COUNTRY_SQL = with_star_ctes(
    "SELECT country, sum(quantity)::BIGINT AS quantity_sold FROM sales GROUP BY ALL"
)


def quantity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per country, highest first."""
    return exploration.quantity_by_country(build_star_schema(spark, data_dir))


QUANTITY_BY_COUNTRY_PRODUCT_SQL = with_star_ctes(
    "SELECT country, product_name, sum(quantity)::BIGINT AS quantity_sold FROM sales GROUP BY ALL"
)


def quantity_by_country_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per country and product name."""
    return exploration.quantity_by_country_product(build_star_schema(spark, data_dir))


TOP_PRODUCTS_SQL = with_star_ctes(f"""
    SELECT *, row_number() OVER best_first AS rnk_products
    FROM ({_revenue_sql("product_name", "total_sales")})
    WINDOW best_first AS (ORDER BY total_sales DESC NULLS LAST, product_name NULLS FIRST)
    QUALIFY rnk_products <= 5
""")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by revenue, with their ranks."""
    return exploration.top_products(build_star_schema(spark, data_dir))


BOTTOM_PRODUCTS_SQL = with_star_ctes(f"""
    {_revenue_sql("product_name", "total_sales")}
    ORDER BY total_sales NULLS FIRST, product_name NULLS FIRST LIMIT 5
""")


def bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom five product names by revenue, excluding unsold products."""
    return exploration.bottom_products(build_star_schema(spark, data_dir))


TOP_CUSTOMERS_SQL = f"""
    SELECT * FROM ({REVENUE_BY_CUSTOMER_SQL})
    ORDER BY total_revenue DESC NULLS LAST, customer_key NULLS FIRST LIMIT 10
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return exploration.top_customers(build_star_schema(spark, data_dir))


FEWEST_ORDERS_CUSTOMERS_SQL = with_star_ctes("""
    SELECT customer_key, first_name, last_name, count(order_number) AS total_orders
    FROM (SELECT DISTINCT customer_key, first_name, last_name, order_number FROM sales)
    GROUP BY ALL ORDER BY total_orders, customer_key NULLS FIRST LIMIT 3
""")


def fewest_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three customers with the fewest orders among those who bought."""
    return exploration.fewest_orders_customers(build_star_schema(spark, data_dir))


TOP_PRODUCTS_PER_COUNTRY_SQL = with_star_ctes(f"""
    SELECT country, (row_number() OVER best_first)::INT AS sales_rank, product_name, total_sales,
        total_sales::DOUBLE / nullif(sum(total_sales) OVER in_country, 0) AS country_share
    FROM ({_revenue_sql("country, product_name", "total_sales")})
    WINDOW in_country AS (PARTITION BY country),
        best_first AS (in_country ORDER BY total_sales DESC NULLS LAST, product_name NULLS FIRST)
    QUALIFY sales_rank <= 5
""")


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top five product names by revenue, with their share of its sales."""
    return exploration.top_products_per_country(build_star_schema(spark, data_dir))
