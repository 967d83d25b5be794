"""Incremental loads: each query writes an initial state and then applies later changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from starkiln.jobs import incremental, stable_keys
from starkiln.jobs.bronze import require_sources
from starkiln.jobs.silver import load_silver
from starkiln.queries import cleansing
from starkiln.queries.inputs import REPORTING_DATE, create_scratch_warehouse
from starkiln.queries.loads import (
    FIRST_DELIVERY_SQL,
    LAST_DELIVERY_SQL,
    checked_lines_sql,
    valid_rows_sql,
)
from starkiln.queries.sql import with_ctes
from starkiln.schemas import CUSTOMERS, PRODUCTS, SALES
from starkiln.session import materialize, run_concurrently
from starkiln.sources.archive import (
    parse_delivery,
    delivery_numbers,
    read_archive,
    validate_source_lines,
)
from starkiln.sources.layers import Layer, read_bronze
from starkiln.sources.warehouse import BRONZE, Warehouse

# Product versions that start on or after this date form the incremental batch.
INCREMENT_START = date(2024, 1, 1)


def _full_load_silver(warehouse: Warehouse, table: str, raw_df: DataFrame) -> None:
    load_silver(warehouse, REPORTING_DATE, Layer(lambda _: raw_df), tables=[table])


def _prepare_merge(warehouse: Warehouse, data_dir: str, table: str) -> None:
    """Load the first delivery into the silver table and the latest into the bronze table."""
    archive_df = read_archive(warehouse.spark, data_dir)
    first_delivery, last_delivery = archive_df.agg(
        F.min("delivery_no"), F.max("delivery_no")
    ).first()

    def load_initial_silver() -> None:
        _full_load_silver(
            warehouse,
            table,
            materialize(parse_delivery(archive_df, table, first_delivery)),
        )

    def load_latest_bronze() -> None:
        warehouse.table(BRONZE, table).replace(
            parse_delivery(archive_df, table, last_delivery)
        )

    run_concurrently(warehouse.spark, [load_initial_silver, load_latest_bronze])


def _cleansed_delivery_sql(table: str, delivery_sql: str) -> str:
    return with_ctes(
        cleansing.SILVER_SQL[table], **{table: valid_rows_sql(table, delivery_sql)}
    )


MERGE_CUSTOMER_DELIVERY_SQL = with_ctes(
    """
    SELECT *, 'keep' AS change_type FROM (FROM after INTERSECT FROM before)
    UNION ALL
    SELECT *, if(EXISTS (FROM before WHERE cst_id IS NOT DISTINCT FROM differing.cst_id),
        'update', 'insert')
    FROM (FROM after EXCEPT FROM before) AS differing
    UNION ALL
    SELECT *, 'delete'
    FROM before ANTI JOIN after ON before.cst_id IS NOT DISTINCT FROM after.cst_id
    """,
    before=_cleansed_delivery_sql(CUSTOMERS, FIRST_DELIVERY_SQL),
    after=_cleansed_delivery_sql(CUSTOMERS, LAST_DELIVERY_SQL),
)


def merge_customer_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest customer delivery into the first and return the change log."""
    warehouse = create_scratch_warehouse(spark)
    _prepare_merge(warehouse, data_dir, CUSTOMERS)
    return incremental.merge_customers(warehouse, warehouse.read(BRONZE, CUSTOMERS))


REFRESH_CHANGED_SALES_MONTHS_SQL = with_ctes(
    """
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
        count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
        count(*) FILTER (side = 'added') AS added_rows,
        count(*) FILTER (side = 'removed') AS removed_rows,
        added_rows + removed_rows > 0 AS rewritten,
        ifnull(sum(sls_sales) FILTER (side = 'new'), 0)::DECIMAL(20, 2) AS total_sales
    FROM (
        SELECT 'old' AS side, * FROM before
        UNION ALL SELECT 'new', * FROM after
        UNION ALL SELECT 'added', * FROM (FROM after EXCEPT ALL FROM before)
        UNION ALL SELECT 'removed', * FROM (FROM before EXCEPT ALL FROM after))
    GROUP BY 1
    """,
    before=_cleansed_delivery_sql(SALES, FIRST_DELIVERY_SQL),
    after=_cleansed_delivery_sql(SALES, LAST_DELIVERY_SQL),
)


def refresh_changed_sales_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update sales from the first delivery to the latest, overwriting only the changed months."""
    warehouse = create_scratch_warehouse(spark)
    _prepare_merge(warehouse, data_dir, SALES)
    return incremental.refresh_sales_months(warehouse, warehouse.read(BRONZE, SALES))


MERGE_PRODUCT_VERSIONS_SQL = with_ctes(
    f"""
    SELECT *, 'keep' AS change_type FROM (FROM after INTERSECT ALL FROM before)
    UNION ALL
    SELECT *, if(prd_start_dt >= DATE '{INCREMENT_START}', 'insert', 'close')
    FROM (FROM after EXCEPT ALL FROM before)
    """,
    after=cleansing.SILVER_PRODUCTS_SQL,
    before=with_ctes(
        cleansing.SILVER_PRODUCTS_SQL,
        crm_prd_info=f"FROM crm_prd_info WHERE (prd_start_dt >= '{INCREMENT_START}') IS NOT TRUE",
    ),
)


def merge_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last year's product versions into the SCD Type 2 history and return it."""
    warehouse = create_scratch_warehouse(spark)
    versions_df = read_bronze(spark, data_dir)[PRODUCTS]
    is_new = coalesce(to_date("prd_start_dt") >= INCREMENT_START, lit(False))
    _full_load_silver(warehouse, PRODUCTS, versions_df.where(~is_new))
    return incremental.merge_product_versions(
        warehouse, versions_df.where(is_new), "last year"
    )


STABLE_CUSTOMER_KEYS_SQL = f"""
    SELECT cst_id, row_number() OVER (ORDER BY min(delivery_no), cst_id) AS customer_key,
        min(delivery_no) AS first_delivery_no, max(delivery_no) AS last_delivery_no
    FROM ({checked_lines_sql(CUSTOMERS)}) WHERE reason IS NULL AND cst_id NOT NULL GROUP BY cst_id
"""


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable customer surrogate keys in delivery order and return the stored key map."""
    warehouse = create_scratch_warehouse(spark)
    archive_df = read_archive(spark, data_dir)
    for delivery_no in delivery_numbers(archive_df):
        customers_df = parse_delivery(archive_df, CUSTOMERS, delivery_no)
        stable_keys.assign_keys(
            warehouse, stable_keys.CUSTOMER_KEYS, customers_df, delivery_no
        )
    return stable_keys.CUSTOMER_KEYS.table(warehouse).read()


_DELIVERED_SALES_SQL = with_ctes(
    cleansing.SILVER_SALES_SQL,
    crm_sales_details=f"FROM ({checked_lines_sql(SALES)}) WHERE reason IS NULL",
)
MERGE_FACT_SALES_SQL = f"""
    WITH customers AS ({STABLE_CUSTOMER_KEYS_SQL}),
    products AS (
        SELECT prd_key[7:] AS number, min(delivery_no) AS first_delivery_no,
            row_number() OVER (ORDER BY min(delivery_no), number) AS product_key
        FROM ({checked_lines_sql(PRODUCTS)}) WHERE reason IS NULL AND prd_key NOT NULL GROUP BY 1),
    facts AS (
        SELECT delivery_no, date_trunc('month', sls_order_dt) AS month,
            sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date,
            sls_ship_dt AS ship_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
            sls_quantity AS quantity, sls_price AS price
        FROM ({_DELIVERED_SALES_SQL})
        LEFT JOIN products ON number = sls_prd_key AND products.first_delivery_no <= delivery_no
        LEFT JOIN customers ON cst_id = sls_cust_id AND customers.first_delivery_no <= delivery_no),
    successors AS (
        SELECT delivery_no, lead(delivery_no) OVER (ORDER BY delivery_no) AS successor
        FROM extract_lines GROUP BY delivery_no),
    carried AS (
        SELECT successor AS delivery_no, facts.* EXCLUDE (delivery_no)
        FROM facts JOIN successors USING (delivery_no)),
    written AS (
        SELECT month AS written_month, max(delivery_no) AS written_delivery_no
        FROM ((FROM facts EXCEPT ALL FROM carried) UNION ALL (FROM carried EXCEPT ALL FROM facts))
        GROUP BY month)
    SELECT * EXCLUDE (delivery_no, month, written_month)
    FROM facts JOIN written ON month IS NOT DISTINCT FROM written_month
    WHERE delivery_no = {LAST_DELIVERY_SQL}
"""


def merge_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries in order into a fact table with stable surrogate keys and return it."""
    warehouse = create_scratch_warehouse(spark)
    archive_df = read_archive(spark, data_dir)
    for delivery_no in delivery_numbers(archive_df):
        lines_df = archive_df.where(col("delivery_no") == delivery_no)
        require_sources(
            lines_df, [CUSTOMERS, PRODUCTS, SALES], f"delivery {delivery_no}"
        )
        delivery = Layer(
            lambda table: materialize(validate_source_lines(lines_df, table).accepted())
        )
        stable_keys.merge_fact(warehouse, delivery, delivery_no)
    return stable_keys.get_or_create_stable_fact(warehouse).read()
