"""Schemas for the six source extracts and their bronze and silver tables.

The source systems enforce no constraints, so every column is nullable and keys may be duplicated.
"""

from collections.abc import Mapping

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

ColumnTypes = Mapping[str, DataType]

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
LOAD_TIME_COLUMN = "dwh_create_date"

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

DIM_CUSTOMERS = "dim_customers"
DIM_PRODUCTS = "dim_products"
FACT_SALES = "fact_sales"
CUSTOMER_REPORT = "customer_report"
PRODUCT_REPORT = "product_report"
GOLD_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, CUSTOMER_REPORT, PRODUCT_REPORT)

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

# Source tables in load order, with columns in file order and string length limits.
SOURCES: Mapping[str, ColumnTypes] = {
    CUSTOMERS: {
        "cst_id": LongType(),
        "cst_key": VarcharType(50),
        "cst_firstname": VarcharType(50),
        "cst_lastname": VarcharType(50),
        "cst_marital_status": VarcharType(50),
        "cst_gender": VarcharType(50),
        "cst_create_date": DateType(),
    },
    PRODUCTS: {
        "prd_id": LongType(),
        "prd_key": VarcharType(50),
        "prd_nm": VarcharType(50),
        "prd_cost": MONEY,
        "prd_line": VarcharType(50),
        "prd_start_dt": TimestampNTZType(),
        "prd_end_dt": TimestampNTZType(),
    },
    SALES: {
        "sls_ord_num": VarcharType(50),
        "sls_prd_key": VarcharType(50),
        "sls_cust_id": LongType(),
        "sls_order_dt": IntegerType(),
        "sls_ship_dt": IntegerType(),
        "sls_due_dt": IntegerType(),
        "sls_sales": MONEY,
        "sls_quantity": IntegerType(),
        "sls_price": MONEY,
    },
    DEMOGRAPHICS: {"cid": VarcharType(50), "bdate": DateType(), "gen": VarcharType(20)},
    LOCATIONS: {"cid": VarcharType(50), "cntry": VarcharType(30)},
    CATEGORIES: {
        "id": VarcharType(10),
        "cat": VarcharType(30),
        "subcat": VarcharType(50),
        "maintenance": VarcharType(10),
    },
}


def to_storage_schema(columns: ColumnTypes) -> StructType:
    """Build the storage schema, mapping VARCHAR to STRING; lengths are validated separately."""
    return StructType(
        [
            StructField(
                name, StringType() if isinstance(data_type, VarcharType) else data_type
            )
            for name, data_type in columns.items()
        ]
    )


# Cleansing derives a category id and converts raw timestamps and integer dates to dates.
_CLEANSED_COLUMNS: Mapping[str, ColumnTypes] = {
    **SOURCES,
    PRODUCTS: {
        "prd_id": LongType(),
        "cat_id": StringType(),
        **SOURCES[PRODUCTS],
        "prd_start_dt": DateType(),
        "prd_end_dt": DateType(),
    },
    SALES: {**SOURCES[SALES], **dict.fromkeys(SALES_DATE_COLUMNS, DateType())},
}

BRONZE_SCHEMAS = {
    table: to_storage_schema(columns) for table, columns in SOURCES.items()
}
SILVER_SCHEMAS = {
    table: to_storage_schema({**columns, LOAD_TIME_COLUMN: TimestampNTZType()})
    for table, columns in _CLEANSED_COLUMNS.items()
}

# Tie-breaking uses values that are lost in cleansing, so merges need each stored row's raw
# record. Product versions also track the increments that inserted and closed them.
RAW = "_raw"
INSERTED_BY = "_inserted_by"
CLOSED_BY = "_closed_by"
HIDDEN_SILVER_COLUMNS: Mapping[str, ColumnTypes] = {
    CUSTOMERS: {RAW: BRONZE_SCHEMAS[CUSTOMERS]},
    PRODUCTS: {
        RAW: StructType(
            [field for field in BRONZE_SCHEMAS[PRODUCTS] if field.name != "prd_end_dt"]
        ),
        INSERTED_BY: StringType(),
        CLOSED_BY: StringType(),
    },
}
STORED_SILVER_SCHEMAS = {
    table: StructType(
        [*schema, *to_storage_schema(HIDDEN_SILVER_COLUMNS.get(table, {}))]
    )
    for table, schema in SILVER_SCHEMAS.items()
}

ARCHIVE = "extract_lines"
ARCHIVE_SCHEMA = to_storage_schema(
    {
        "file_id": LongType(),
        "line_no": LongType(),
        "delivery_no": IntegerType(),
        "source_table": StringType(),
        "line_text": StringType(),
    }
)
