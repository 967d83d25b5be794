"""Cross-layer reconciliation and audits of cleansing rules and joins."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.plans import audits
from starkiln.plans.gold import build_star_from_silver
from starkiln.queries import cleansing
from starkiln.queries.inputs import REPORTING_DATE, build_silver_layer
from starkiln.queries.sql import union_all, with_ctes
from starkiln.queries.star_schema import with_star_ctes
from starkiln.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
)
from starkiln.sources.layers import read_bronze

LAYER_RECONCILIATION_SQL = with_star_ctes(
    """
    SELECT raw.order_year, bronze_rows, gold_rows, COLUMNS('_total$')::DECIMAL(20, 2),
        (silver_total - bronze_total)::DECIMAL(20, 2) AS repair_delta,
        (gold_total - silver_total)::DECIMAL(20, 2) AS join_delta
    FROM raw JOIN fact ON raw.order_year IS NOT DISTINCT FROM fact.order_year
    """,
    raw=with_ctes(
        f"""
        SELECT year(sls_order_dt)::INT AS order_year, count(*) AS bronze_rows,
            sum(ifnull(raw_sales, 0)) AS bronze_total, sum(ifnull(sls_sales, 0)) AS silver_total
        FROM ({cleansing.SILVER_SALES_SQL}) GROUP BY ALL
        """,
        crm_sales_details="SELECT *, sls_sales AS raw_sales FROM crm_sales_details",
    ),
    fact="""
    SELECT order_year, count(*) AS gold_rows, sum(ifnull(sales_amount, 0)) AS gold_total,
        ifnull(sum(sales_amount) FILTER (product_key + customer_key IS NULL), 0) AS orphan_total
    FROM sales GROUP BY ALL
    """,
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly row counts and sales from bronze to gold, with repair and join deltas."""
    silver = build_silver_layer(spark, data_dir)
    raw_sales = read_bronze(spark, data_dir)[SALES]
    return audits.layer_reconciliation(
        raw_sales, silver[SALES], build_star_from_silver(silver)
    )


def _rule_changes_sql(table: str, column: str, rule: str) -> str:
    change_predicate = "false" if column in SALES_DATE_COLUMNS else "was <> became"
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name,
            count(became) FILTER (was IS NULL) AS filled,
            count(was) FILTER (became IS NULL) AS nulled,
            count(*) FILTER ({change_predicate}) AS changed,
            count(*) - filled - nulled - changed AS unchanged
        FROM (SELECT {column} AS was, {rule} AS became FROM {table})
    """


CLEANSING_AUDIT_SQL = union_all(
    _rule_changes_sql(*rule_spec)
    for rule_spec in [
        (PRODUCTS, "prd_cost", cleansing.COST_SQL),
        (PRODUCTS, "prd_line", cleansing.PRODUCT_LINE_SQL),
        *[
            (SALES, column, cleansing.INT_DATE_SQL.format(column))
            for column in SALES_DATE_COLUMNS
        ],
        (SALES, "sls_sales", cleansing.SALES_AMOUNT_SQL),
        (SALES, "sls_price", cleansing.UNIT_PRICE_SQL),
        (DEMOGRAPHICS, "cid", cleansing.UNPREFIXED_ID_SQL),
        (DEMOGRAPHICS, "bdate", cleansing.BIRTH_DATE_SQL),
        (DEMOGRAPHICS, "gen", cleansing.ERP_GENDER_SQL),
        (LOCATIONS, "cid", cleansing.UNDASHED_ID_SQL),
        (LOCATIONS, "cntry", cleansing.COUNTRY_SQL),
    ]
)


def cleansing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values filled, nulled or changed by the silver cleansing rules, per column."""
    return audits.cleansing_audit(read_bronze(spark, data_dir), REPORTING_DATE)


def _join_key_violations_sql(
    name: str, left: str, left_key: str, right: str, right_key: str
) -> str:
    return f"""
        SELECT '{name}' AS link_name, key::VARCHAR AS key_value, left_rows, right_rows,
            if(right_rows = 0, 'orphan', 'fan_out') AS problem
        FROM (
            SELECT *, (SELECT count(*) FROM {right} WHERE {right_key} = key) AS right_rows
            FROM (SELECT {left_key} AS key, count(*) AS left_rows FROM {left} GROUP BY ALL))
        WHERE right_rows <> 1
    """


JOIN_KEY_AUDIT_SQL = with_star_ctes(
    union_all(
        _join_key_violations_sql(*join_spec)
        for join_spec in [
            ("customer_demographics", "crm", "cst_key", "people", "cid"),
            ("customer_location", "crm", "cst_key", "places", "cid"),
            ("product_category", "open_versions", "cat_id", "erp_px_cat_g1v2", "id"),
            (
                "sale_product",
                "crm_sales_details",
                "sls_prd_key",
                "products",
                "product_number",
            ),
            (
                "sale_customer",
                "crm_sales_details",
                "sls_cust_id",
                "customers",
                "customer_id",
            ),
        ]
    ),
    crm=cleansing.SILVER_CUSTOMERS_SQL,
    people=cleansing.SILVER_DEMOGRAPHICS_SQL,
    places=cleansing.SILVER_LOCATIONS_SQL,
    open_versions=f"FROM ({cleansing.SILVER_PRODUCTS_SQL}) WHERE prd_end_dt IS NULL",
)


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find join keys that cause orphan rows or fan-out in the five star schema joins."""
    return audits.join_key_audit(build_silver_layer(spark, data_dir))


GENDER_SOURCE_AGREEMENT_SQL = f"""
    SELECT cst_gender AS crm_gender, gen AS erp_gender,
        {cleansing.RESOLVED_GENDER_SQL} AS resolved_gender,
        concat(cst_gender, gen) IN ('MaleFemale', 'FemaleMale') AS is_conflict,
        count(*) AS pair_count
    FROM ({cleansing.SILVER_CUSTOMERS_SQL})
    LEFT JOIN ({cleansing.SILVER_DEMOGRAPHICS_SQL}) ON cid = cst_key
    GROUP BY ALL
"""


def gender_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CRM and ERP genders, reporting conflicts and the dimension's resolved value."""
    silver = build_silver_layer(spark, data_dir)
    return audits.gender_source_agreement(silver[CUSTOMERS], silver[DEMOGRAPHICS])
