"""Shipping performance and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.plans import orders
from starkiln.queries.inputs import build_silver_layer, build_star_schema
from starkiln.queries.sql import with_ctes
from starkiln.queries.star_schema import with_star_ctes
from starkiln.schemas import SALES

SHIPPING_PERFORMANCE_SQL = with_star_ctes("""
    SELECT order_month, country, count(took) AS shipped_lines,
        count(*) - count(ship_date) AS unshipped_lines,
        count(ship_date) - count(took) AS misdated_lines,
        count(took) FILTER (ship_date > due_date) AS late_lines,
        ifnull(sum(sales_amount) FILTER (took NOT NULL AND ship_date > due_date), 0)::DECIMAL(20, 2)
            AS late_sales,
        avg(took) AS avg_days_to_ship,
        list_sort(list(took))[(95 * count(took) + 99) // 100]::INT AS p95_days_to_ship
    FROM (
        SELECT *, if(ship_date >= order_date, ship_date - order_date, NULL) AS took
        FROM dated_sales)
    GROUP BY 1, 2
""")


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping lead times and late order line counts per month and country."""
    return orders.shipping_performance(build_star_schema(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = with_ctes(
    """
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
        a.orders AS orders_a, b.orders AS orders_b,
        pair_orders * (SELECT count(DISTINCT basket) FROM items) / (orders_a * orders_b) AS lift
    FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product < b.product
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
    """,
    items="""
    SELECT sls_ord_num AS basket, sls_prd_key AS product,
        count(*) OVER (PARTITION BY sls_prd_key) AS orders
    FROM crm_sales_details WHERE basket NOT NULL AND product NOT NULL GROUP BY 1, 2
    """,
)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    return orders.products_bought_together(build_silver_layer(spark, data_dir)[SALES])
