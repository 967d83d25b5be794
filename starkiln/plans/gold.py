"""Silver-to-gold transformations for the star schema's two dimensions and sales fact table."""

from pyspark.sql import DataFrame

from starkiln.functions.codes import resolve_attribute
from starkiln.operators.joins import Lookup, left_join_large_tables
from starkiln.operators.versions import filter_current_versions
from starkiln.plans.star import DerivedDimension, Star, StoredDimension
from starkiln.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starkiln.sources.layers import Layer

# Gold columns mapped to their silver source columns, in output order.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": "cst_gender",
    "birth_date": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
ORDER_LINE_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_number": "sls_prd_key",
    "customer_id": "sls_cust_id",
    "order_date": "sls_order_dt",
    "ship_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}

SURROGATE_KEYS = {"product_number": "product_key", "customer_id": "customer_key"}
FACT_COLUMNS = tuple(SURROGATE_KEYS.get(name, name) for name in ORDER_LINE_COLUMNS)


def join_erp_tables(customers: DataFrame, *erp_tables: DataFrame) -> DataFrame:
    """Left join customers to the ERP tables on customer number, keeping every match."""
    renamed_tables = [erp.withColumnRenamed("cid", "cst_key") for erp in erp_tables]
    return left_join_large_tables(customers, renamed_tables, "cst_key")


def build_customer_attributes(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich CRM customers with ERP birth date and country. CRM gender takes precedence."""
    enriched = join_erp_tables(customers, demographics, locations)
    resolved = enriched.withColumn("cst_gender", resolve_attribute("cst_gender", "gen"))
    return _select_gold_columns(resolved, CUSTOMER_COLUMNS)


def build_product_attributes(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the current version of each product, enriched with its category."""
    lookup = Lookup(categories.withColumnRenamed("id", "cat_id"), "cat_id")
    return _select_gold_columns(
        lookup.attach(filter_current_versions(products, "prd_end_dt")), PRODUCT_COLUMNS
    )


def customer_dimension(silver: Layer) -> DerivedDimension:
    """Build the customer dimension, assigning surrogate keys in customer ID order.

    Rows with the same ID can differ only in their ERP attributes, so those break ties.
    """
    return DerivedDimension(
        lambda: build_customer_attributes(
            silver[CUSTOMERS], silver[DEMOGRAPHICS], silver[LOCATIONS]
        ),
        CUSTOMER_COLUMNS,
        key="customer_key",
        link="customer_id",
        key_order=["customer_id", "country", "gender", "birth_date"],
    )


def product_dimension(silver: Layer) -> DerivedDimension:
    """Build the product dimension.

    Surrogate keys are ordered by start date and product number, with all other columns as
    tiebreakers.
    """
    return DerivedDimension(
        lambda: build_product_attributes(silver[PRODUCTS], silver[CATEGORIES]),
        PRODUCT_COLUMNS,
        key="product_key",
        link="product_number",
        key_order=list(
            dict.fromkeys(["start_date", "product_number", *PRODUCT_COLUMNS])
        ),
    )


def build_order_lines(sales: DataFrame) -> DataFrame:
    """Rename silver sales columns to their gold names, keeping the natural keys."""
    return _select_gold_columns(sales, ORDER_LINE_COLUMNS)


def build_star_from_silver(silver: Layer) -> Star:
    """Build the star schema as a view over silver, so it can be queried without a gold refresh."""
    return Star(
        build_order_lines(silver[SALES]),
        customer_dimension(silver),
        product_dimension(silver),
    )


def build_star_from_tables(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> Star:
    """Build the star schema from three stored tables, which must come from the same build."""
    return Star(
        fact,
        StoredDimension(customers, "customer_key"),
        StoredDimension(products, "product_key"),
    )


def resolve_surrogate_keys(star: Star) -> Star:
    """Resolve a derived star's surrogate keys once, for workloads that reuse the fact table."""
    fact = star.sales_for_reuse(*FACT_COLUMNS)
    return build_star_from_tables(fact, star.customers.keyed, star.products.keyed)


def fact_sales(star: Star) -> DataFrame:
    """Return all order lines with surrogate keys, which are null where a dimension has no match."""
    return star.sales("product_key", "customer_key").select(*FACT_COLUMNS)


def _select_gold_columns(df: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    return df.select(*column_mapping.values()).toDF(*column_mapping)
