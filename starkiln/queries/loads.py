"""Ingestion of archived CSV deliveries, from single-file loads to a full warehouse refresh."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType, VarcharType

from starkiln.jobs import bronze, runs, setup
from starkiln.jobs.refresh import refresh_warehouse
from starkiln.queries.cleansing import SILVER_SQL
from starkiln.queries.inputs import (
    REPORTING_DATE,
    restore_latest_delivery,
    restore_deliveries,
    create_scratch_warehouse,
)
from starkiln.queries.sql import union_all, with_ctes
from starkiln.queries.star_schema import PUBLISH_GOLD_SQL
from starkiln.schemas import ARCHIVE_SCHEMA, BRONZE_SCHEMAS, CUSTOMERS, SALES, SOURCES
from starkiln.sources.archive import read_archive
from starkiln.sources.extracts import ingest_csv, find_extract_paths
from starkiln.sources.layers import check_bronze_columns
from starkiln.sources.literals import create_literal_df
from starkiln.sources.warehouse import BRONZE, Warehouse

FIRST_DELIVERY_SQL = "(SELECT min(delivery_no) FROM extract_lines)"
LAST_DELIVERY_SQL = "(SELECT max(delivery_no) FROM extract_lines)"

# Maps each declared Spark type to its DuckDB type and the regex its CSV values must match.
_FIELD_FORMATS = {
    "bigint": ("BIGINT", r"-?\d+"),
    "int": ("INT", r"-?\d+"),
    "decimal(10,2)": ("DECIMAL(10, 2)", r"-?\d{1,8}(\.\d\d?)?"),
    "date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?"),
}


def checked_lines_sql(table: str) -> str:
    """Build SQL that parses a source's archived lines and sets ``reason`` on invalid ones."""
    typed_columns = []
    type_checks = ["true"]
    length_checks = ["true"]
    for position, (name, data_type) in enumerate(SOURCES[table].items(), start=1):
        field = f"fields[{position}]"
        if isinstance(data_type, VarcharType):
            typed_columns.append(f"nullif({field}, '') AS {name}")
            length_checks.append(f"length({field}) <= {data_type.length}")
        else:
            duckdb_type, pattern = _FIELD_FORMATS[data_type.simpleString()]
            typed_columns.append(
                f"TRY_CAST(regexp_extract({field}, '^{pattern}$') AS {duckdb_type}) AS {name}"
            )
            type_checks.append(f"({field} = '' OR {name} NOT NULL)")
    return f"""
        SELECT * EXCLUDE (fields), {", ".join(typed_columns)},
            CASE WHEN len(fields) <> {len(typed_columns)} THEN 'field_count'
                WHEN NOT ({" AND ".join(type_checks)}) THEN 'bad_value'
                WHEN NOT ({" AND ".join(length_checks)}) THEN 'too_long' END AS reason
        FROM (
            SELECT *, string_split(line_text, ',') AS fields FROM extract_lines
            WHERE source_table = '{table}' AND line_no <> 1 AND trim(line_text, ' ') <> '')
    """


def valid_rows_sql(table: str, delivery_sql: str) -> str:
    """Build SQL for a source's valid, typed rows in the delivery selected by ``delivery_sql``."""
    return f"""
        SELECT {", ".join(SOURCES[table])} FROM ({checked_lines_sql(table)})
        WHERE reason IS NULL AND delivery_no = {delivery_sql}
    """


VALIDATED_LINES_SQL = union_all(
    f"SELECT delivery_no, source_table, file_id, line_text, reason FROM ({lines_sql})"
    for lines_sql in map(checked_lines_sql, SOURCES)
)

CREATE_LAYERS_SQL = union_all(
    f"""
    SELECT '{layer}' AS layer, '{table}' AS table_name, (row_number() OVER ())::INT AS ordinal,
        column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE {relation})
    """
    for table, cleansed_sql in SILVER_SQL.items()
    for layer, relation in [
        ("bronze", f"SELECT * FROM {table}"),
        (
            "silver",
            f"SELECT *, NULL::TIMESTAMP AS dwh_create_date FROM ({cleansed_sql})",
        ),
    ]
)


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up an empty warehouse for the raw tables and list its columns from the catalog."""
    check_bronze_columns(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, with_sql_names=True)
    setup.create_layers(warehouse)
    return setup.describe_layers(warehouse)


CSV_REJECTS_SQL = f"SELECT * FROM ({VALIDATED_LINES_SQL}) WHERE reason NOT NULL"


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail schema validation and return them with their reject reasons."""
    return bronze.quarantine_archive(
        create_scratch_warehouse(spark), read_archive(spark, data_dir)
    )


CSV_INGEST_SALES_SQL = f"""
    SELECT delivery_no, COLUMNS('^sls_') FROM ({checked_lines_sql(SALES)}) WHERE reason IS NULL
"""


def csv_ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales CSV files of all deliveries into typed rows, quarantining invalid lines."""
    warehouse = create_scratch_warehouse(spark)
    schema = StructType([ARCHIVE_SCHEMA["delivery_no"], *BRONZE_SCHEMAS[SALES]])
    sales_dfs = [create_literal_df(spark, [], schema)]
    for delivery_no, folder in restore_deliveries(spark, data_dir, [SALES]).items():
        if paths := find_extract_paths(spark, folder, SALES):
            valid_df = bronze.read_validated_rows(
                warehouse, paths, SALES, str(delivery_no), max_errors=None
            )
            sales_dfs.append(valid_df.select(lit(delivery_no), "*"))
    return reduce(DataFrame.union, sales_dfs)


FULL_REFRESH_CUSTOMERS_SQL = valid_rows_sql(
    CUSTOMERS,
    f"(SELECT max(delivery_no) FROM extract_lines WHERE source_table = '{CUSTOMERS}')",
)


def full_refresh_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite bronze customers with each delivery in order and return the final table."""
    table = create_scratch_warehouse(spark).table(BRONZE, CUSTOMERS)
    table.create(BRONZE_SCHEMAS[CUSTOMERS])
    for folder in restore_deliveries(spark, data_dir, [CUSTOMERS]).values():
        if paths := find_extract_paths(spark, folder, CUSTOMERS):
            columns = SOURCES[CUSTOMERS]
            bronze.full_refresh(table, ingest_csv(spark, paths, columns), columns)
    return table.read()


def _try_load_delivery(
    warehouse: Warehouse, folder: str, run: runs.Run | None = None
) -> bool:
    """Load a delivery into bronze, returning False if it is rejected.

    Rejections are recorded in the run log; any other failure is raised.
    """
    try:
        bronze.load_bronze(warehouse, folder, run=run)
    except runs.LoadError as error:
        if not isinstance(error.__cause__, bronze.DeliveryError):
            raise
        return False
    return True


LOAD_BRONZE_SQL = with_ctes(
    """
    SELECT delivery_no, step_no, table_name,
        CASE sign(step_no - min(step_no) FILTER (refused) OVER (PARTITION BY delivery_no))
            WHEN 0 THEN 'failed' WHEN 1 THEN 'skipped' ELSE 'loaded' END AS status,
        if(status = 'loaded', good, NULL) AS rows_loaded,
        if(status = 'skipped', NULL, bad) AS rows_rejected
    FROM (
        SELECT delivery_no, step_no, table_name, sum(lines - rejects)::BIGINT AS good,
            ifnull(sum(rejects), 0)::BIGINT AS bad, ifnull(max(rejects) > 10, true) AS refused
        FROM steps LEFT JOIN files USING (delivery_no, table_name) GROUP BY ALL)
    """,
    steps=f"""
    SELECT delivery_no, unnest([1, 2, 3, 4, 5, 6]) AS step_no, unnest({list(SOURCES)}) AS table_name
    FROM (SELECT DISTINCT delivery_no FROM extract_lines)
    """,
    files=f"""
    SELECT delivery_no, source_table AS table_name, file_id, count(line_text) AS lines,
        count(reason) AS rejects
    FROM (SELECT DISTINCT delivery_no, source_table, file_id FROM extract_lines)
    LEFT JOIN ({VALIDATED_LINES_SQL}) USING (delivery_no, source_table, file_id) GROUP BY ALL
    """,
)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries in order, stopping each at its first failure, and return the run log."""
    warehouse = create_scratch_warehouse(spark)
    for delivery_no, folder in restore_deliveries(spark, data_dir).items():
        _try_load_delivery(warehouse, folder, runs.Run(run_id=str(delivery_no)))
    return (
        runs.run_log(warehouse)
        .where("table_name IS NOT NULL")
        .selectExpr(
            "int(run_id) AS delivery_no",
            "step_no",
            "table_name",
            "status",
            "rows_written AS rows_loaded",
            "rows_rejected",
        )
    )


LOAD_BRONZE_RESTART_SQL = with_ctes(
    """
    SELECT table_name, if(status = 'loaded', 1, 2) AS attempt, row_count, distinct_rows,
        tables.rows_rejected
    FROM tables JOIN first_attempt USING (table_name)
    """,
    first_attempt=f"FROM ({LOAD_BRONZE_SQL}) WHERE delivery_no = {LAST_DELIVERY_SQL}",
    tables=union_all(f"""
        SELECT '{table}' AS table_name, count(*) - count(reason) AS row_count,
            count(DISTINCT row({", ".join(columns)})) FILTER (reason IS NULL) AS distinct_rows,
            count(reason) AS rows_rejected
        FROM ({checked_lines_sql(table)}) WHERE delivery_no = {LAST_DELIVERY_SQL}
        """ for table, columns in SOURCES.items()),
)


def load_bronze_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest delivery and, if it is rejected, resume the load without an error limit.

    Returns, per table, the attempt that loaded it and its loaded and quarantined row counts.
    """
    warehouse = create_scratch_warehouse(spark)
    if not _try_load_delivery(warehouse, restore_latest_delivery(spark, data_dir)):
        reopened_warehouse = Warehouse(spark, warehouse.location)
        bronze.restart_bronze(reopened_warehouse, max_errors=None)
    return bronze.load_summary(warehouse)


def _layer_totals_sql(layer: str, table: str, relation: str) -> str:
    total_sales_expr = "sum(sls_sales)" if table == SALES else "NULL"
    return f"""
        SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS row_count,
            {total_sales_expr}::DECIMAL(20, 2) AS total_sales
        FROM ({relation})
    """


WAREHOUSE_REFRESH_SQL = with_ctes(
    union_all(
        [
            *[_layer_totals_sql("bronze", table, f"FROM {table}") for table in SOURCES],
            *[
                _layer_totals_sql("silver", table, SILVER_SQL[table])
                for table in SOURCES
            ],
            f"SELECT 'gold', view_name, row_count, total_sales FROM ({PUBLISH_GOLD_SQL})",
        ]
    ),
    **{table: valid_rows_sql(table, LAST_DELIVERY_SQL) for table in SOURCES},
)


def _build_refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, with_sql_names=True)
    refresh_warehouse(
        warehouse,
        restore_latest_delivery(spark, data_dir),
        REPORTING_DATE,
        max_errors=None,
    )
    return warehouse


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the latest delivery and return totals for all seventeen tables."""
    return setup.row_counts(_build_refreshed_warehouse(spark, data_dir))


LOAD_RUN_LOG_SQL = f"""
    SELECT layer, table_name, 'loaded' AS status,
        if(grouping(table_name) = 0, max(row_count), NULL) AS rows_written, true AS is_timed
    FROM ({WAREHOUSE_REFRESH_SQL}) GROUP BY layer, ROLLUP (table_name)
"""


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return its run log, with one entry per table and one per layer."""
    return runs.run_log(_build_refreshed_warehouse(spark, data_dir)).selectExpr(
        "layer", "table_name", "status", "rows_written", "seconds > 0 AS is_timed"
    )


LOAD_ROW_COUNTS_SQL = union_all(
    f"SELECT '{table}' AS table_name, count(*) AS row_count "
    f"FROM ({valid_rows_sql(table, LAST_DELIVERY_SQL)})"
    for table in SOURCES
)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest delivery into bronze and count the rows of each stored table."""
    warehouse = create_scratch_warehouse(spark)
    bronze.load_bronze(
        warehouse, restore_latest_delivery(spark, data_dir), max_errors=None
    )
    return setup.row_counts(warehouse, [BRONZE]).select("table_name", "row_count")
