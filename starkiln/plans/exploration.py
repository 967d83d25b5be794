"""Exploratory queries on the star schema: dimension values, totals and rankings."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    equal_null,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from starkiln.functions.money import ratio, rounded_ratio
from starkiln.functions.text import full_name
from starkiln.operators.ordering import top_n, top_n_per_group
from starkiln.plans.star import Star
from starkiln.schemas import MONEY

MEASURE_VALUE_TYPE = DecimalType(38, 6)

# Key metric columns mapped to their display names, in report order.
KEY_METRICS = {
    "total_sales": "Total Sales",
    "items_sold": "Total Quantity",
    "avg_price": "Average Price",
    "total_orders": "Total Num. Orders",
    "product_names": "Total Num. Products",
    "total_customers": "Total Num. Customers",
}


def distinct_countries(customers: DataFrame) -> DataFrame:
    """Return distinct customer countries, including null for customers without a location."""
    return _sorted_distinct(customers, "country")


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Return the distinct combinations of category, subcategory and product name, sorted."""
    return _sorted_distinct(products, "category", "subcategory", "product_name")


def total_products(products: DataFrame) -> DataFrame:
    """Count products with a non-null name, without deduplicating names."""
    return products.agg(count("product_name").alias("total_products"))


def total_customers(customers: DataFrame) -> DataFrame:
    """Count customer dimension rows, including customers without orders."""
    return customers.agg(count("*").alias("total_customers"))


def sales_measures(star: Star) -> DataFrame:
    """Return one row with ``total_sales``, ``items_sold`` and ``avg_price`` across order lines.

    Spark prunes any measures that the caller does not select.
    """
    return star.sales().agg(*_sales_aggregations())


def total_orders(star: Star) -> DataFrame:
    """Count distinct orders, skipping the dimension joins since they cannot affect the result."""
    return star.lines.agg(count_distinct("order_number").alias("total_orders"))


def ordering_customers(star: Star) -> DataFrame:
    """Count customer dimension members with at least one order."""
    join_key = star.customers.link
    member_counts = star.customers.members.groupBy(join_key).count()
    buyers = member_counts.join(
        star.lines.select(join_key).distinct(), join_key, "left_semi"
    )
    return buyers.agg(zeroifnull(F.sum("count")).alias("total_cust_with_orders"))


def key_metrics(star: Star) -> DataFrame:
    """Return the six key metrics as rows, with one pass over the fact table and each dimension."""
    order_count = count_distinct("order_number").alias("total_orders")
    sales_metrics = star.sales("product_name").agg(*_sales_aggregations(), order_count)
    products = star.products.lookup(["product_name"]).table
    measures = [
        sales_metrics,
        products.agg(count_distinct("product_name").alias("product_names")),
        total_customers(star.customers.links),
    ]
    return reduce(DataFrame.union, map(_unpivot_measures, measures))


def count_by(df: DataFrame, group_by: str | Column, count_column: str) -> DataFrame:
    """Count rows per group, sorted by descending count."""
    return (
        df.groupBy(group_by)
        .agg(count("*").alias(count_column))
        .orderBy(desc(count_column))
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Count customer rows per country, descending. Null (no location) differs from ``Unknown``."""
    return count_by(customers, "country", "total_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    """Count customer rows per resolved gender, sorted by descending count."""
    return count_by(customers, "gender", "total_customers")


def products_by_category(products: DataFrame) -> DataFrame:
    """Count current products per category, including unsold ones, sorted by descending count."""
    return count_by(products, "category", "total_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    """Return mean cost per category to the cent, descending. Includes zero-filled missing costs."""
    means = products.groupBy("category").agg(
        _rounded_mean("cost", MONEY).alias("avg_cost")
    )
    return means.orderBy(desc("avg_cost"))


def revenue_by_category(star: Star) -> DataFrame:
    """Sum revenue per category, descending. The null category is kept so totals reconcile."""
    return star.totals("category", total_revenue="sales_amount").orderBy(
        desc("total_revenue")
    )


def revenue_by_customer(star: Star) -> DataFrame:
    """Sum revenue per customer with orders, descending. Unmatched lines form one null-key row."""
    name_columns = ("first_name", "last_name")
    revenue = star.totals("customer_key", *name_columns, total_revenue="sales_amount")
    return revenue.select(
        "customer_key",
        *name_columns,
        full_name(*name_columns).alias("full_name"),
        "total_revenue"
    ).orderBy(desc("total_revenue"), "customer_key")


def quantity_by_country(star: Star) -> DataFrame:
    """Sum units sold per country, descending. Negative quantities are included."""
    return star.totals("country", quantity_sold="quantity").orderBy(
        desc("quantity_sold")
    )


def quantity_by_country_product(star: Star) -> DataFrame:
    """Sum units sold per country and product name, combining products with the same name."""
    units = star.totals("country", "product_name", quantity_sold="quantity")
    return units.orderBy("country", desc("quantity_sold"), "product_name")


def top_products(star: Star, n: int = 5) -> DataFrame:
    """Rank the top ``n`` product names by revenue, breaking ties by name."""
    sales = star.totals("product_name", total_sales="sales_amount")
    return top_n(sales, [desc("total_sales"), "product_name"], n, "rnk_products")


def bottom_products(star: Star, n: int = 5) -> DataFrame:
    """Return the bottom ``n`` product names by revenue, nulls first, excluding unsold products."""
    sales = star.totals("product_name", total_sales="sales_amount")
    return sales.orderBy("total_sales", "product_name").limit(n)


def top_customers(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue, breaking ties by customer key."""
    return revenue_by_customer(star).limit(n)


def fewest_orders_customers(star: Star, n: int = 3) -> DataFrame:
    """The buying customers with the fewest orders; ties go by key."""
    order_counts = (
        star.sales("customer_key")
        .groupBy("customer_key")
        .agg(count_distinct("order_number").alias("total_orders"))
    )
    return (
        order_counts.join(star.customers.keyed, "customer_key", "left")
        .select("customer_key", "first_name", "last_name", "total_orders")
        .orderBy("total_orders", "customer_key")
        .limit(n)
    )


def top_products_per_country(star: Star, n: int = 5) -> DataFrame:
    """Return each country's top ``n`` product names by sales, with their share of its total.

    Country totals use an aggregation because a window would send each country to a single task.
    """
    sales = star.totals("country", "product_name", total_sales="sales_amount")
    order_by = [desc("total_sales"), "product_name"]
    top_ranked = top_n_per_group(sales, "country", order_by, n, "sales_rank")
    country_totals = (
        sales.groupBy("country").agg(F.sum("total_sales")).toDF("_country", "_whole")
    )
    share = ratio("total_sales", "_whole").alias("country_share")
    return top_ranked.join(country_totals, equal_null("country", "_country")).select(
        "country", "sales_rank", "product_name", "total_sales", share
    )


def _sorted_distinct(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns).distinct().orderBy(*columns)


def _rounded_mean(column: str, data_type: DecimalType) -> Column:
    return rounded_ratio(F.sum(column), count(column), data_type)


def _unpivot_measures(measures: DataFrame) -> DataFrame:
    values = [
        col(name).cast(MEASURE_VALUE_TYPE).alias(KEY_METRICS[name])
        for name in measures.columns
    ]
    return measures.select(*values).unpivot([], None, "measure_name", "measure_value")


def _sales_aggregations() -> list[Column]:
    return [
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("items_sold"),
        _rounded_mean("price", MEASURE_VALUE_TYPE).alias("avg_price"),
    ]
