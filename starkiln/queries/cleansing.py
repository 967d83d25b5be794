"""Queries that load and read back each of the six silver tables, plus the full silver rebuild."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.jobs import silver
from starkiln.jobs.runs import LoadError
from starkiln.queries.inputs import REPORTING_DATE, create_scratch_warehouse
from starkiln.queries.sql import REPORTING_DATE_SQL, union_all
from starkiln.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
)
from starkiln.sources.layers import read_bronze
from starkiln.sources.warehouse import AUDIT, SILVER

MARITAL_STATUS_SQL = "coalesce(MAP {'s': 'Single', 'm': 'Married'}[lower(trim(cst_marital_status, ' '))], 'Unknown')"
CRM_GENDER_SQL = "coalesce(MAP {'m': 'Male', 'f': 'Female'}[lower(trim(cst_gender, ' '))], 'Unknown')"
ERP_GENDER_SQL = """
    if(regexp_full_match(gen, ' *m(ale)? *', 'i'), 'Male',
       if(regexp_full_match(gen, ' *f(emale)? *', 'i'), 'Female', 'Unknown'))
"""
PRODUCT_LINE_SQL = """
    coalesce(MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}
             [lower(trim(prd_line, ' '))], 'N/A')
"""
COUNTRY_SQL = """
    coalesce(MAP {'de': 'Germany', 'us': 'United States', 'usa': 'United States', '': 'Unknown'}
             [lower(trim(coalesce(cntry, ''), ' '))], cntry)
"""
SALES_AMOUNT_SQL = """
    TRY_CAST(if(sls_sales > 0 AND (sls_quantity IS NULL OR sls_price IS NULL), sls_sales,
                abs(sls_price)::DECIMAL(24, 2) * sls_quantity) AS DECIMAL(10, 2))
"""
UNIT_PRICE_SQL = """
    if(sls_price <> 0, abs(sls_price),
       sign(sls_sales) * sign(sls_quantity) * 0.01
       * ((abs(sls_sales * 200)::BIGINT + abs(sls_quantity::BIGINT))
          // nullif(2 * abs(sls_quantity::BIGINT), 0)))::DECIMAL(10, 2)
"""
RESOLVED_GENDER_SQL = "if(cst_gender = 'Unknown' AND gen NOT NULL, gen, cst_gender)"
CATEGORY_ID_SQL = "translate(left(prd_key, 5), '-', '_')"
PRODUCT_NUMBER_SQL = "substr(prd_key, 7)"
COST_SQL = "ifnull(prd_cost, 0)::DECIMAL(10, 2)"
UNPREFIXED_ID_SQL = "regexp_replace(cid, '^nas', '', 'i')"
UNDASHED_ID_SQL = "translate(cid, '-', '')"
BIRTH_DATE_SQL = f"if(bdate <= {REPORTING_DATE_SQL}, bdate, NULL)"
INT_DATE_SQL = "if({0} BETWEEN 10000000 AND 99999999, try_strptime({0}::VARCHAR, '%Y%m%d')::DATE, NULL)"


def _load_and_read_silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    raw_df = read_bronze(spark, data_dir)[table]
    silver.stage_silver_table(warehouse, table, raw_df, REPORTING_DATE).commit()
    return warehouse.layer(SILVER)[table]


LATEST_CUSTOMER_RECORDS_SQL = """
    SELECT DISTINCT ON (cst_id) * FROM crm_cust_info
    ORDER BY cst_id, cst_create_date DESC NULLS LAST, cst_key NULLS FIRST,
        cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
        cst_marital_status NULLS FIRST, cst_gender NULLS FIRST
"""
SILVER_CUSTOMERS_SQL = f"""
    SELECT * REPLACE (
        trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
        {MARITAL_STATUS_SQL} AS cst_marital_status, {CRM_GENDER_SQL} AS cst_gender)
    FROM ({LATEST_CUSTOMER_RECORDS_SQL})
"""


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest CRM record per customer ID, with trimmed names and decoded codes."""
    return _load_and_read_silver(spark, data_dir, CUSTOMERS)


VERSION_END_SQL = """
    lead(prd_start_dt::DATE - 1) OVER (
        PARTITION BY prd_key
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
            prd_cost NULLS FIRST, prd_line NULLS FIRST)
"""
VALIDITY_RANGES_SQL = (
    f"SELECT * REPLACE ({VERSION_END_SQL} AS prd_end_dt) FROM crm_prd_info"
)
SILVER_PRODUCTS_SQL = f"""
    SELECT prd_id, {CATEGORY_ID_SQL} AS cat_id, {PRODUCT_NUMBER_SQL} AS prd_key,
        prd_nm, {COST_SQL} AS prd_cost, {PRODUCT_LINE_SQL} AS prd_line,
        prd_start_dt::DATE AS prd_start_dt, prd_end_dt
    FROM ({VALIDITY_RANGES_SQL})
"""


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions with category ID, product number, cost and validity range."""
    return _load_and_read_silver(spark, data_dir, PRODUCTS)


SILVER_SALES_SQL = f"""
    SELECT * REPLACE (
        {INT_DATE_SQL.format("sls_order_dt")} AS sls_order_dt,
        {INT_DATE_SQL.format("sls_ship_dt")} AS sls_ship_dt,
        {INT_DATE_SQL.format("sls_due_dt")} AS sls_due_dt,
        {SALES_AMOUNT_SQL} AS sls_sales, {UNIT_PRICE_SQL} AS sls_price)
    FROM crm_sales_details
"""


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with parsed dates and repaired amounts and unit prices."""
    return _load_and_read_silver(spark, data_dir, SALES)


SILVER_DEMOGRAPHICS_SQL = f"""
    SELECT {UNPREFIXED_ID_SQL} AS cid, {BIRTH_DATE_SQL} AS bdate, {ERP_GENDER_SQL} AS gen
    FROM erp_cust_az12
"""


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP birth dates and genders, with IDs conformed to CRM customer numbers."""
    return _load_and_read_silver(spark, data_dir, DEMOGRAPHICS)


SILVER_LOCATIONS_SQL = f"""
    SELECT {UNDASHED_ID_SQL} AS cid, {COUNTRY_SQL} AS cntry FROM erp_loc_a101
"""


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized ERP country names, with IDs conformed to CRM customer numbers."""
    return _load_and_read_silver(spark, data_dir, LOCATIONS)


SILVER_CATEGORIES_SQL = "SELECT * FROM erp_px_cat_g1v2"


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver category lookup table for review."""
    return _load_and_read_silver(spark, data_dir, CATEGORIES)


SILVER_SQL = {
    CUSTOMERS: SILVER_CUSTOMERS_SQL,
    PRODUCTS: SILVER_PRODUCTS_SQL,
    SALES: SILVER_SALES_SQL,
    DEMOGRAPHICS: SILVER_DEMOGRAPHICS_SQL,
    LOCATIONS: SILVER_LOCATIONS_SQL,
    CATEGORIES: SILVER_CATEGORIES_SQL,
}
LOAD_SILVER_SQL = union_all(f"""
    SELECT {step} AS step_no, '{table}' AS table_name, 'loaded' AS status,
        (SELECT count(*) FROM {table}) AS rows_read, count(*) AS rows_written,
        coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
    FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM ({query})))
    """ for step, (table, query) in enumerate(SILVER_SQL.items(), start=1))


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all six silver tables and return the run log with their read-back counts."""
    run_log = silver.load_silver(
        create_scratch_warehouse(spark), REPORTING_DATE, read_bronze(spark, data_dir)
    )
    return run_log.where("table_name IS NOT NULL").select(
        "step_no", "table_name", "status", "rows_read", "rows_written", "null_cells"
    )


_INVALID_DATE_SQL = """
    WHEN length({0}::VARCHAR) = 8 AND try_strptime({0}::VARCHAR, '%Y%m%d') IS NULL THEN '{0}'
"""
SALES_LOAD_GATE_SQL = f"""
    SELECT *, CASE {"".join(map(_INVALID_DATE_SQL.format, SALES_DATE_COLUMNS))}
        WHEN abs(sls_quantity::DECIMAL(20, 0) * sls_price) >= 100000000 THEN 'sls_sales'
    END AS bad_column
    FROM crm_sales_details WHERE bad_column NOT NULL
"""


def sales_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver sales in strict mode and return any rejected rows that failed the load."""
    warehouse = create_scratch_warehouse(spark)
    bronze = read_bronze(spark, data_dir)
    try:
        silver.load_silver(
            warehouse, REPORTING_DATE, bronze, tables=[SALES], strict=True
        )
    except LoadError as error:
        if not isinstance(error.__cause__, silver.UnrepairableSalesError):
            raise
    return warehouse.read(AUDIT, silver.REJECTED_SALES_TABLE)
