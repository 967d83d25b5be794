"""Queries that preview each cleansing rule in isolation, comparing raw and cleansed values."""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from starkiln.functions import codes, dates, money, text
from starkiln.operators import ordering, versions
from starkiln.plans import gold, silver
from starkiln.queries import cleansing
from starkiln.queries.inputs import REPORTING_DATE, build_silver_layer
from starkiln.queries.sql import REPORTING_DATE_SQL
from starkiln.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SALES_DATE_COLUMNS,
)
from starkiln.sources.layers import read_bronze


def _profile_rule(df: DataFrame, *raw_columns: str, **rules: Column) -> DataFrame:
    """Return each distinct combination of ``raw_columns`` with its rule outputs and row count."""
    counts_df = df.groupBy(*raw_columns).agg(count("*").alias("row_count"))
    return counts_df.withColumns(rules).select(*raw_columns, *rules, "row_count")


def _profile_rule_sql(table: str, *raw_columns: str, **rules: str) -> str:
    columns = [*raw_columns, *[f"{rule} AS {name}" for name, rule in rules.items()]]
    return (
        f"SELECT {', '.join(columns)}, count(*) AS row_count FROM {table} GROUP BY ALL"
    )


DEDUP_LATEST_SQL = cleansing.LATEST_CUSTOMER_RECORDS_SQL


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw CRM record for each customer id."""
    return silver.get_latest_customer_records(read_bronze(spark, data_dir)[CUSTOMERS])


TRIM_TEXT_SQL = _profile_rule_sql(
    CUSTOMERS,
    "cst_firstname",
    "cst_lastname",
    first_name="trim(cst_firstname, ' ')",
    last_name="trim(cst_lastname, ' ')",
)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer names with their trimmed values."""
    return _profile_rule(
        read_bronze(spark, data_dir)[CUSTOMERS],
        "cst_firstname",
        "cst_lastname",
        first_name=text.trim_text("cst_firstname"),
        last_name=text.trim_text("cst_lastname"),
    )


DECODE_MARITAL_STATUS_SQL = _profile_rule_sql(
    CUSTOMERS, "cst_marital_status", marital_status=cleansing.MARITAL_STATUS_SQL
)


def decode_marital_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw marital status codes with their decoded labels."""
    label = codes.decode_marital_status("cst_marital_status")
    customers_df = read_bronze(spark, data_dir)[CUSTOMERS]
    return _profile_rule(customers_df, "cst_marital_status", marital_status=label)


STANDARDIZE_GENDER_SQL = _profile_rule_sql(
    CUSTOMERS, "cst_gender", gender=cleansing.CRM_GENDER_SQL
)


def standardize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw CRM gender codes with their standardized labels."""
    label = codes.standardize_gender("cst_gender", codes.CRM_GENDERS)
    return _profile_rule(
        read_bronze(spark, data_dir)[CUSTOMERS], "cst_gender", gender=label
    )


DECODE_PRODUCT_LINE_SQL = _profile_rule_sql(
    PRODUCTS, "prd_line", product_line=cleansing.PRODUCT_LINE_SQL
)


def decode_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product line codes with their decoded names."""
    name = codes.decode_product_line("prd_line")
    return _profile_rule(
        read_bronze(spark, data_dir)[PRODUCTS], "prd_line", product_line=name
    )


STANDARDIZE_COUNTRY_SQL = _profile_rule_sql(
    LOCATIONS, "cntry", country=cleansing.COUNTRY_SQL
)


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw countries with their standardized names, to help find unmapped spellings."""
    name = codes.standardize_country("cntry")
    return _profile_rule(read_bronze(spark, data_dir)[LOCATIONS], "cntry", country=name)


SPLIT_COMPOSITE_KEY_SQL = _profile_rule_sql(
    PRODUCTS,
    "prd_key",
    category_id=cleansing.CATEGORY_ID_SQL,
    product_number=cleansing.PRODUCT_NUMBER_SQL,
)


def split_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product keys with the extracted category id and product number."""
    category_id, product_number = text.split_composite_key("prd_key")
    products_df = read_bronze(spark, data_dir)[PRODUCTS]
    return _profile_rule(
        products_df, "prd_key", category_id=category_id, product_number=product_number
    )


FILL_MISSING_SQL = _profile_rule_sql(PRODUCTS, "prd_cost", cost=cleansing.COST_SQL)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product costs with their silver values, where nulls default to 0."""
    cost = money.fill_missing("prd_cost")
    return _profile_rule(read_bronze(spark, data_dir)[PRODUCTS], "prd_cost", cost=cost)


DERIVE_VALIDITY_RANGES_SQL = cleansing.VALIDITY_RANGES_SQL


def derive_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product versions, each end-dated the day before the next version starts."""
    return silver.derive_product_end_dates(read_bronze(spark, data_dir)[PRODUCTS])


PARSE_INT_DATES_SQL = _profile_rule_sql(
    f"{SALES} UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({', '.join(SALES_DATE_COLUMNS)}))",
    "column_name",
    "raw_value",
    parsed_date=cleansing.INT_DATE_SQL.format("raw_value"),
)


def parse_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integers in the three sales date columns with their dates (null if invalid)."""
    sales_df = read_bronze(spark, data_dir)[SALES]
    unpivoted_df = sales_df.unpivot(
        [], list(SALES_DATE_COLUMNS), "column_name", "raw_value"
    )
    return _profile_rule(
        unpivoted_df,
        *unpivoted_df.columns,
        parsed_date=dates.parse_int_date("raw_value"),
    )


REPAIR_SALES_AMOUNT_SQL = _profile_rule_sql(
    SALES, *silver.SALES_AMOUNTS, sales_amount=cleansing.SALES_AMOUNT_SQL
)


def repair_sales_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw amounts, quantities and prices with the repaired silver sales amount."""
    amount = money.repair_sales_amount(*silver.SALES_AMOUNTS)
    return _profile_rule(
        read_bronze(spark, data_dir)[SALES], *silver.SALES_AMOUNTS, sales_amount=amount
    )


REPAIR_UNIT_PRICE_SQL = _profile_rule_sql(
    SALES, *silver.SALES_AMOUNTS, price=cleansing.UNIT_PRICE_SQL
)


def repair_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw amounts, quantities and prices with the repaired silver unit price."""
    price = money.repair_unit_price(*silver.SALES_AMOUNTS)
    return _profile_rule(
        read_bronze(spark, data_dir)[SALES], *silver.SALES_AMOUNTS, price=price
    )


CONFORM_KEYS_SQL = f"""
    SELECT '{DEMOGRAPHICS}' AS table_name, *
    FROM ({_profile_rule_sql(DEMOGRAPHICS, "cid", customer_number=cleansing.UNPREFIXED_ID_SQL)})
    UNION ALL
    SELECT '{LOCATIONS}', *
    FROM ({_profile_rule_sql(LOCATIONS, "cid", customer_number=cleansing.UNDASHED_ID_SQL)})
"""


def conform_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids from both ERP tables with their conformed CRM customer numbers."""
    bronze = read_bronze(spark, data_dir)

    def profile_keys(table: str, rules: silver.Rules) -> DataFrame:
        ids_df = _profile_rule(bronze[table], "cid", customer_number=rules["cid"])
        return ids_df.select(lit(table).alias("table_name"), "*")

    demographics_df = profile_keys(
        DEMOGRAPHICS, silver.demographic_rules(REPORTING_DATE)
    )
    return demographics_df.union(profile_keys(LOCATIONS, silver.location_rules()))


NULL_FUTURE_DATES_SQL = _profile_rule_sql(
    DEMOGRAPHICS, "bdate", birth_date=cleansing.BIRTH_DATE_SQL
)


def null_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw birth dates with their silver values, where future dates are set to null."""
    birth_date = dates.null_future_date("bdate", REPORTING_DATE)
    return _profile_rule(
        read_bronze(spark, data_dir)[DEMOGRAPHICS], "bdate", birth_date=birth_date
    )


STAMP_LOAD_TIME_SQL = f"""
    SELECT *, {REPORTING_DATE_SQL}::TIMESTAMP AS dwh_create_date FROM ({cleansing.SILVER_LOCATIONS_SQL})
"""


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver locations with the load timestamp set to the start of the reporting date."""
    loaded_at = datetime.combine(REPORTING_DATE, time.min)
    return silver.add_load_timestamp(
        build_silver_layer(spark, data_dir)[LOCATIONS], loaded_at
    )


SURROGATE_KEYS_SQL = """
    SELECT row_number() OVER (ORDER BY cst_id NULLS FIRST) AS surrogate_key, cst_id
    FROM crm_cust_info GROUP BY cst_id
"""


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dense surrogate key for each customer id, assuming no duplicate ERP rows."""
    ids_df = build_silver_layer(spark, data_dir)[CUSTOMERS].select("cst_id")
    return ordering.add_surrogate_keys(ids_df, ["cst_id"], "surrogate_key")


RESOLVE_ATTRIBUTE_SQL = f"""
    SELECT cst_id, cst_gender, gen, {cleansing.RESOLVED_GENDER_SQL} AS gender
    FROM ({cleansing.SILVER_CUSTOMERS_SQL})
    LEFT JOIN ({cleansing.SILVER_DEMOGRAPHICS_SQL}) ON cid = cst_key
"""


def resolve_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's CRM and ERP gender with the resolved value."""
    silver_tables = build_silver_layer(spark, data_dir)
    gender = codes.resolve_attribute("cst_gender", "gen").alias("gender")
    joined_df = gold.join_erp_tables(
        silver_tables[CUSTOMERS], silver_tables[DEMOGRAPHICS]
    )
    return joined_df.select("cst_id", "cst_gender", "gen", gender)


CURRENT_VERSIONS_SQL = (
    f"SELECT * FROM ({cleansing.SILVER_PRODUCTS_SQL}) WHERE prd_end_dt IS NULL"
)


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current silver product versions (those with no end date)."""
    return versions.filter_current_versions(
        build_silver_layer(spark, data_dir)[PRODUCTS], "prd_end_dt"
    )
