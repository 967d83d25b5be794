"""Load the silver layer by rebuilding all six cleansed tables from bronze."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import month_of
from starkiln.jobs.runs import FAILED, StepResult, Run, load_layer, utc_now
from starkiln.plans.silver import (
    cleanse_table,
    add_load_timestamp,
    find_unrepairable_sales,
)
from starkiln.schemas import SALES, SOURCES, STORED_SILVER_SCHEMAS
from starkiln.sources.layers import Layer
from starkiln.sources.tables import StagedWrite, Partitioning, Table
from starkiln.sources.warehouse import AUDIT, BRONZE, SILVER, Warehouse

REJECTED_SALES_TABLE = "refused_sales_lines"


class UnrepairableSalesError(ValueError):
    """A strict load found order lines with invalid dates or amounts that overflow their type."""


def load_silver(
    warehouse: Warehouse,
    as_of: date,
    bronze: Layer | None = None,
    tables: Iterable[str] = tuple(SOURCES),
    run: Run | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the silver tables from bronze and return the run log entries.

    ``bronze`` defaults to the warehouse's bronze layer. All rows in a load get the same
    ``dwh_create_date``, in UTC. The first failure raises ``LoadError`` and leaves that table and
    all later ones unchanged.

    By default, invalid order dates (such as 20230230) and overflowing amounts become null. With
    ``strict``, the sales load fails instead and writes those rows to ``audit.refused_sales_lines``.
    """
    bronze = bronze or warehouse.layer(BRONZE)
    rebuild = partial(_rebuild_table, warehouse, bronze, as_of, utc_now(), strict)
    steps = {table: partial(rebuild, table) for table in tables}
    return load_layer(warehouse, run or Run(), SILVER, steps)


def get_or_create_silver_table(warehouse: Warehouse, table: str) -> Table:
    """Return a silver table, creating an empty one if it does not exist."""
    silver_table = warehouse.table(SILVER, table)
    silver_table.create(STORED_SILVER_SCHEMAS[table])
    return silver_table


def sales_month_partitioning() -> Partitioning:
    """Return the partitioning for silver sales, which lets each month be overwritten separately.

    Rows arrive roughly sorted by date, so each task writes to few months and no shuffle is needed.
    """
    return Partitioning("order_month", "date", month_of("sls_order_dt"), presorted=True)


def to_storage_schema(
    table: str, cleansed_df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the load timestamp and order columns for storage. Input must include hidden columns."""
    timestamped_df = add_load_timestamp(cleansed_df, loaded_at or utc_now())
    return timestamped_df.select(STORED_SILVER_SCHEMAS[table].names)


def stage_silver_table(
    warehouse: Warehouse,
    table: str,
    raw_df: DataFrame,
    as_of: date,
    loaded_at: datetime | None = None,
) -> StagedWrite:
    """Cleanse and timestamp raw rows, then stage them to overwrite a silver table."""
    df = to_storage_schema(
        table, cleanse_table(table, raw_df, as_of, hidden=True), loaded_at
    )
    return warehouse.table(SILVER, table).draft(
        df, sales_month_partitioning() if table == SALES else None
    )


def _reject_unrepairable_sales(
    warehouse: Warehouse, sales_df: DataFrame
) -> StepResult | None:
    rejects_table = warehouse.table(AUDIT, REJECTED_SALES_TABLE)
    rejects_table.replace(find_unrepairable_sales(sales_df))
    if count := rejects_table.read().count():
        error = UnrepairableSalesError(
            f"{count} lines are at fault; see {AUDIT}.{REJECTED_SALES_TABLE}"
        )
        return StepResult(status=FAILED, rows_rejected=count, error=error)
    return None


def _rebuild_table(
    warehouse: Warehouse,
    bronze: Layer,
    as_of: date,
    loaded_at: datetime,
    strict: bool,
    table: str,
) -> StepResult:
    if (
        strict
        and table == SALES
        and (failure := _reject_unrepairable_sales(warehouse, bronze[table]))
    ):
        return failure
    staged = stage_silver_table(warehouse, table, bronze[table], as_of, loaded_at)
    staged_df = staged.read()
    row_count, *non_null_counts = staged_df.agg(
        F.count("*"), *map(F.count, staged_df.columns)
    ).first()
    return StepResult(
        [staged],
        rows_read=bronze[table].count(),
        rows_written=row_count,
        null_cells=row_count * len(non_null_counts) - sum(non_null_counts),
    )
