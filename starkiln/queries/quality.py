"""Standard data quality checks and profiles, run individually or as a suite."""

from pyspark.sql import DataFrame, SparkSession

from starkiln.jobs.quality import run_quality_checks
from starkiln.plans.quality import build_quality_checks
from starkiln.queries.cleansing import (
    ERP_GENDER_SQL,
    SILVER_CATEGORIES_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_SALES_SQL,
)
from starkiln.queries.inputs import (
    REPORTING_DATE,
    create_scratch_warehouse,
    build_silver_layer,
)
from starkiln.queries.sql import REPORTING_DATE_SQL, union_all
from starkiln.sources.layers import read_bronze

BAD_DATE_ORDER_SQL = "least(sls_ship_dt, sls_due_dt) < sls_order_dt"
BAD_DUE_DATE_SQL = "NOT regexp_full_match(sls_due_dt::VARCHAR, '[0-9]{8}')"
BAD_AMOUNT_SQL = """
    (least(sls_sales, sls_quantity, sls_price) > 0
     AND sls_price::DECIMAL(24, 2) * sls_quantity = sls_sales) IS NOT TRUE
"""


def _run_check(spark: SparkSession, data_dir: str, check_name: str) -> DataFrame:
    check = build_quality_checks(REPORTING_DATE)[check_name]
    return check.findings(
        read_bronze(spark, data_dir), build_silver_layer(spark, data_dir)
    )


CHECK_PRIMARY_KEY_SQL = """
    SELECT * FROM (SELECT cid, count(*) AS cnt FROM erp_cust_az12 GROUP BY ALL)
    WHERE cnt > (cid NOT NULL)::INT
"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null customer IDs in raw ERP demographics."""
    return _run_check(spark, data_dir, "check_primary_key")


CHECK_UNTRIMMED_NAMES_SQL = (
    "SELECT prd_nm FROM crm_prd_info WHERE regexp_matches(prd_nm, '^ | $')"
)


def check_untrimmed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names in silver that have leading or trailing spaces."""
    return _run_check(spark, data_dir, "check_untrimmed_names")


CHECK_PRODUCT_COSTS_SQL = f"""
    SELECT prd_cost FROM ({SILVER_PRODUCTS_SQL}) WHERE (prd_cost >= 0) IS NOT TRUE
"""


def check_product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative or null product costs in silver."""
    return _run_check(spark, data_dir, "check_product_costs")


PROFILE_PRODUCT_LINES_SQL = f"SELECT prd_line FROM ({SILVER_PRODUCTS_SQL}) GROUP BY ALL"


def profile_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product lines in silver."""
    return _run_check(spark, data_dir, "profile_product_lines")


CHECK_DATE_ORDER_SQL = f"SELECT * FROM ({SILVER_SALES_SQL}) WHERE {BAD_DATE_ORDER_SQL}"


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleansed order lines whose order date is after their ship date or due date."""
    return _run_check(spark, data_dir, "check_date_order")


CHECK_INT_DATES_SQL = f"""
    SELECT if(sls_due_dt <> 0, sls_due_dt, NULL) AS sls_due_dt
    FROM (FROM crm_sales_details WHERE {BAD_DUE_DATE_SQL})
"""


def check_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw due dates that do not match the yyyymmdd integer format."""
    return _run_check(spark, data_dir, "check_int_dates")


CHECK_SALES_CONSISTENCY_SQL = f"""
    SELECT sls_sales, sls_quantity, sls_price FROM ({SILVER_SALES_SQL})
    WHERE {BAD_AMOUNT_SQL} GROUP BY ALL
"""


def check_sales_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount, quantity and price combinations that are still inconsistent after cleansing."""
    return _run_check(spark, data_dir, "check_sales_consistency")


CHECK_BIRTH_DATES_SQL = f"""
    SELECT bdate FROM erp_cust_az12 WHERE bdate NOT BETWEEN DATE '1924-01-01' AND {REPORTING_DATE_SQL}
    GROUP BY ALL
"""


def check_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausibly old or future birth dates in raw ERP demographics."""
    return _run_check(spark, data_dir, "check_birth_dates")


PROFILE_GENDER_CODES_SQL = f"""
    SELECT gen, {ERP_GENDER_SQL} AS gen_clean FROM erp_cust_az12 GROUP BY ALL
"""


def profile_gender_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from raw ERP gender values to standardized values."""
    return _run_check(spark, data_dir, "profile_gender_codes")


CHECK_UNTRIMMED_CATEGORIES_SQL = """
    SELECT * FROM erp_px_cat_g1v2
    WHERE list_bool_or([regexp_matches(value, '^ | $') FOR value IN [cat, subcat, maintenance]])
    GROUP BY ALL
"""


def check_untrimmed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category lookup rows in silver that have leading or trailing spaces."""
    return _run_check(spark, data_dir, "check_untrimmed_categories")


PROFILE_SUBCATEGORIES_SQL = "SELECT subcat FROM erp_px_cat_g1v2 GROUP BY ALL"


def profile_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subcategories in the raw category lookup."""
    return _run_check(spark, data_dir, "profile_subcategories")


QUALITY_CHECK_SUITE_SQL = union_all(
    f"""
    SELECT '{check_name}' AS check_name, '{layer}' AS layer, count(*) AS result_rows,
        if('{check_name}' LIKE 'check%', if(count(*) = 0, 'pass', 'fail'), 'review') AS status
    FROM ({check_sql})
    """
    for check_name, layer, check_sql in [
        ("check_primary_key", "bronze", CHECK_PRIMARY_KEY_SQL),
        ("check_int_dates", "bronze", CHECK_INT_DATES_SQL),
        ("check_birth_dates", "bronze", CHECK_BIRTH_DATES_SQL),
        ("profile_gender_codes", "bronze", PROFILE_GENDER_CODES_SQL),
        ("profile_subcategories", "bronze", PROFILE_SUBCATEGORIES_SQL),
        ("check_untrimmed_names", "silver", CHECK_UNTRIMMED_NAMES_SQL),
        ("check_product_costs", "silver", CHECK_PRODUCT_COSTS_SQL),
        ("check_date_order", "silver", CHECK_DATE_ORDER_SQL),
        ("check_sales_consistency", "silver", CHECK_SALES_CONSISTENCY_SQL),
        ("check_untrimmed_categories", "silver", CHECK_UNTRIMMED_CATEGORIES_SQL),
        ("profile_product_lines", "silver", PROFILE_PRODUCT_LINES_SQL),
        ("silver_categories", "silver", SILVER_CATEGORIES_SQL),
    ]
)


def quality_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all twelve checks and profiles, store their findings, and report which fail."""
    bronze = read_bronze(spark, data_dir)
    silver = build_silver_layer(spark, data_dir)
    return run_quality_checks(
        create_scratch_warehouse(spark), REPORTING_DATE, bronze, silver
    )
