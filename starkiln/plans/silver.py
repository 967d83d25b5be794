"""Bronze-to-silver cleansing transformations for the six source tables."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    to_date,
    to_timestamp_ntz,
    when,
)

from starkiln.functions import codes
from starkiln.functions.dates import null_future_date, parse_int_date
from starkiln.functions.money import (
    fill_missing,
    repair_sales_amount,
    repair_unit_price,
)
from starkiln.functions.text import conform_keys, split_composite_key, trim_text
from starkiln.operators.versions import dedup_latest, derive_validity_ranges
from starkiln.schemas import (
    CATEGORIES,
    CLOSED_BY,
    CUSTOMERS,
    DEMOGRAPHICS,
    HIDDEN_SILVER_COLUMNS,
    INSERTED_BY,
    LOAD_TIME_COLUMN,
    LOCATIONS,
    MONEY,
    PRODUCTS,
    RAW,
    SALES,
    SALES_DATE_COLUMNS,
    SILVER_SCHEMAS,
)
from starkiln.sources.layers import Layer

Rules = dict[str, Column]

SALES_AMOUNTS = ("sls_sales", "sls_quantity", "sls_price")

# Raw columns used to break ties between product versions with the same start timestamp.
PRODUCT_VERSION_TIEBREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line")


def customer_rules() -> Rules:
    """Return rules that trim names and decode single-letter CRM codes."""
    return {
        "cst_firstname": trim_text("cst_firstname"),
        "cst_lastname": trim_text("cst_lastname"),
        "cst_marital_status": codes.decode_marital_status("cst_marital_status"),
        "cst_gender": codes.standardize_gender("cst_gender", codes.CRM_GENDERS),
    }


def product_rules() -> Rules:
    """Return rules that split the key, fill null costs, decode product lines and cast dates."""
    category_id, product_number = split_composite_key("prd_key")
    return {
        "cat_id": category_id,
        "prd_key": product_number,
        "prd_cost": fill_missing("prd_cost"),
        "prd_line": codes.decode_product_line("prd_line"),
        "prd_start_dt": to_date("prd_start_dt"),
    }


def sales_rules(strict_dates: bool = False) -> Rules:
    """Return rules that parse integer dates and repair amount and price; quantity is trusted."""
    return {
        **{
            column: parse_int_date(column, strict_dates)
            for column in SALES_DATE_COLUMNS
        },
        "sls_sales": repair_sales_amount(*SALES_AMOUNTS),
        "sls_price": repair_unit_price(*SALES_AMOUNTS),
    }


def demographic_rules(as_of: date) -> Rules:
    """Return rules that strip the ERP ID prefix, null future birth dates and standardize gender."""
    return {
        "cid": conform_keys("cid", prefix="NAS"),
        "bdate": null_future_date("bdate", as_of),
        "gen": codes.standardize_gender("gen"),
    }


def location_rules() -> Rules:
    """Return rules that remove dashes from ERP IDs and standardize country names."""
    return {
        "cid": conform_keys("cid", remove="-"),
        "cntry": codes.standardize_country("cntry"),
    }


def apply_rules(
    df: DataFrame, table: str, rules: Rules, *extra_columns: str
) -> DataFrame:
    """Apply ``rules`` and select the silver columns of ``table`` plus ``extra_columns``.

    Every rule is evaluated against the input row, not the output of other rules.
    """
    columns = [*business_columns(table), *extra_columns]
    return df.select(*[rules.get(name, name) for name in columns]).toDF(*columns)


def business_columns(table: str) -> list[str]:
    """Return a silver table's column names, excluding the load timestamp."""
    return [name for name in SILVER_SCHEMAS[table].names if name != LOAD_TIME_COLUMN]


def get_latest_customer_records(records: DataFrame) -> DataFrame:
    """Return the latest raw record per customer ID; the CRM appends a record on every edit."""
    return dedup_latest(
        records.select(*business_columns(CUSTOMERS)), ["cst_id"], "cst_create_date"
    )


def silver_customers(records: DataFrame, *hidden: str) -> DataFrame:
    """Return the latest record per customer ID, with trimmed names and decoded codes."""
    rules = {**customer_rules(), RAW: raw_record(CUSTOMERS)}
    return apply_rules(get_latest_customer_records(records), CUSTOMERS, rules, *hidden)


def raw_record(table: str) -> Column:
    """Build the struct of raw values stored with a customer or product version for later merges."""
    return struct(*HIDDEN_SILVER_COLUMNS[table][RAW].names)


def derive_product_end_dates(
    versions: DataFrame, *extra_tiebreakers: Column
) -> DataFrame:
    """Replace the unreliable source end date with the day before the next version starts."""
    tiebreakers = [*PRODUCT_VERSION_TIEBREAKERS, *extra_tiebreakers]
    return derive_validity_ranges(
        versions, ["prd_key"], "prd_start_dt", "prd_end_dt", tiebreakers
    )


def silver_products(versions: DataFrame, *hidden: str) -> DataFrame:
    """Return all product versions with split keys, filled costs and derived validity ranges."""
    lineage = dict.fromkeys([INSERTED_BY, CLOSED_BY], lit(None).cast("string"))
    rules = {**product_rules(), RAW: raw_record(PRODUCTS), **lineage}
    return apply_rules(derive_product_end_dates(versions), PRODUCTS, rules, *hidden)


def silver_sales(lines: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse dates and repair amounts in the order lines, the largest table, without a shuffle."""
    return apply_rules(lines, SALES, sales_rules(strict_dates))


def find_unrepairable_sales(lines: DataFrame) -> DataFrame:
    """Return the raw order lines containing a value that cleansing can only set to null.

    A value is unrepairable if it is an invalid eight-character date or an amount that overflows
    its type. ``bad_column`` names the first such column.
    """

    def is_invalid_date(column: str) -> Column:
        return (length(col(column).cast("string")) == 8) & isnull(
            parse_int_date(column)
        )

    limit = 10 ** (MONEY.precision - MONEY.scale)
    overflow = when(F.abs(col("sls_quantity") * col("sls_price")) >= limit, "sls_sales")
    bad_column = coalesce(
        *[when(is_invalid_date(c), c) for c in SALES_DATE_COLUMNS], overflow
    )
    return lines.withColumn("bad_column", bad_column).where(isnotnull("bad_column"))


def silver_demographics(demographics: DataFrame, as_of: date) -> DataFrame:
    """Conform ERP IDs to CRM customer numbers, null future birth dates and standardize gender."""
    return apply_rules(demographics, DEMOGRAPHICS, demographic_rules(as_of))


def silver_locations(locations: DataFrame) -> DataFrame:
    """Conform ERP IDs to CRM customer numbers and standardize country names."""
    return apply_rules(locations, LOCATIONS, location_rules())


def silver_categories(categories: DataFrame) -> DataFrame:
    """Return the category lookup table with its values unchanged."""
    return apply_rules(categories, CATEGORIES, {})


def cleanse_table(
    table: str, raw_df: DataFrame, as_of: date, hidden: bool = False
) -> DataFrame:
    """Cleanse the raw rows of ``table``, including its hidden columns if ``hidden`` is set."""
    cleansers = {
        CUSTOMERS: silver_customers,
        PRODUCTS: silver_products,
        SALES: silver_sales,
        DEMOGRAPHICS: lambda df: silver_demographics(df, as_of),
        LOCATIONS: silver_locations,
        CATEGORIES: silver_categories,
    }
    return cleansers[table](
        raw_df, *(HIDDEN_SILVER_COLUMNS.get(table, ()) if hidden else ())
    )


def cleanse(bronze: Layer, as_of: date) -> Layer:
    """Build the silver layer as lazy transformations of ``bronze``, without persisting it."""
    return Layer(lambda table: cleanse_table(table, bronze[table], as_of))


def add_load_timestamp(df: DataFrame, loaded_at: datetime) -> DataFrame:
    """Add ``dwh_create_date`` as the given wall-clock time, regardless of the session time zone."""
    timestamp = loaded_at.replace(tzinfo=None).isoformat()
    return df.withColumn(LOAD_TIME_COLUMN, to_timestamp_ntz(lit(timestamp)))
