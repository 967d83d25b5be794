"""Bronze layer ingestion. Each delivery is a full extract that overwrites all six raw tables."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    raise_error,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, VarcharType

from starkiln.jobs.runs import (
    FAILED,
    KEPT,
    LOADED,
    StepResult,
    Run,
    last_run,
    load_layer,
    run_log,
)
from starkiln.schemas import SOURCES, ColumnTypes, to_storage_schema
from starkiln.session import run_concurrently
from starkiln.sources.archive import rejected_lines
from starkiln.sources.extracts import SOURCE_FILE, find_extract_paths, read_extract
from starkiln.sources.folders import create_scratch_folder
from starkiln.sources.tables import Table
from starkiln.sources.warehouse import AUDIT, BRONZE, Warehouse

QUARANTINE_TABLE = "rejected_lines"
ARCHIVE_QUARANTINE_TABLE = "rejected_archive_lines"
DEFAULT_MAX_ERRORS = 10

logger = logging.getLogger(__name__)


class DeliveryError(ValueError):
    """Raised when a source is missing from a delivery or has too many bad lines."""


def load_bronze(
    warehouse: Warehouse,
    source_dir: str,
    max_errors: int | None = DEFAULT_MAX_ERRORS,
    run: Run | None = None,
) -> DataFrame:
    """Overwrite the six raw tables from the CSV extracts in ``source_dir`` and return the run log.

    Bad lines are quarantined. A source fails if it has no file, or if one of its files has more
    than ``max_errors`` bad lines; ``None`` disables the limit. The first failure raises
    ``LoadError`` and leaves that table and all subsequent tables unchanged.
    """
    run = replace(run or Run(), source_dir=str(source_dir))
    # Sources after a missing one go into a new batch, which never runs because the load fails first.
    batches = [{}]
    for table in SOURCES:
        target = warehouse.table(BRONZE, table)
        if target.version().mark == run.run_id:
            batches[-1][table] = partial(StepResult, status=KEPT)
        elif paths := find_extract_paths(warehouse.spark, run.source_dir, table):
            batches[-1][table] = partial(
                _validate_and_stage, warehouse, target, paths, table, run, max_errors
            )
        else:
            error = DeliveryError(f"{run.source_dir} has no file for {table}")
            batches[-1][table] = partial(
                StepResult, status=FAILED, rows_rejected=0, error=error
            )
            batches.append({})
    try:
        return load_layer(warehouse, run, BRONZE, *batches)
    finally:
        warehouse.table(AUDIT, QUARANTINE_TABLE).discard_drafts()


def restart_bronze(
    warehouse: Warehouse, max_errors: int | None = DEFAULT_MAX_ERRORS
) -> DataFrame:
    """Resume the latest bronze load from its saved state, skipping tables it already loaded."""
    previous_run = last_run(warehouse, BRONZE)
    retry_run = replace(previous_run, attempt=previous_run.attempt + 1)
    return load_bronze(warehouse, previous_run.source_dir, max_errors, retry_run)


def read_validated_rows(
    warehouse: Warehouse,
    paths: str | Sequence[str],
    table: str,
    name: str,
    max_errors: int | None = DEFAULT_MAX_ERRORS,
) -> DataFrame:
    """Read a source's CSV files as typed rows, applying load validation without writing to bronze.

    Bad lines are quarantined under the run id ``name``. Raises ``DeliveryError`` if a file has
    more than ``max_errors`` bad lines.
    """
    staging = Table(warehouse.spark, create_scratch_folder(warehouse.spark))
    result = _validate_and_stage(
        warehouse, staging, paths, table, Run(run_id=name), max_errors
    )
    for staged_write in result.drafts:
        staged_write.commit()
    logger.info("%s of %s: %s bad lines quarantined", table, name, result.rows_rejected)
    if result.error:
        raise result.error
    return staging.read()


def require_sources(lines: DataFrame, tables: Collection[str], delivery: str) -> None:
    """Raise ``DeliveryError`` if any of ``tables`` is missing from the ``source_table`` column."""
    sources_df = (
        lines.select("source_table").where(col("source_table").isin(*tables)).distinct()
    )
    if missing := set(tables) - {row.source_table for row in sources_df.collect()}:
        raise DeliveryError(f"{delivery} has no file for {', '.join(sorted(missing))}")


def _validate_and_stage(
    warehouse: Warehouse,
    target: Table,
    paths: str | Sequence[str],
    table: str,
    run: Run,
    max_errors: int | None,
) -> StepResult:
    """Validate an extract and stage its valid rows and rejected lines for commit.

    The target table is tagged with the run id, and a retry overwrites that run's quarantined lines.
    """
    lines = read_extract(warehouse.spark, paths, SOURCES[table]).judged(SOURCE_FILE)
    staged_rows, bad_lines = target.draft_sifted(lines, "reject", mark=run.run_id)
    audit_cols = [lit(run.run_id).alias("run_id"), lit(table).alias("source_table")]
    quarantine = warehouse.table(AUDIT, QUARANTINE_TABLE)
    staged_rejects, (n_rejected, worst_file_errors, worst_file), n_written = (
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    quarantine.draft_part,
                    bad_lines.select(*audit_cols, "*"),
                    f"{run.run_id}-{table}",
                ),
                partial(_count_bad_lines, bad_lines),
                staged_rows.read().count,
            ],
        )
    )
    if n_rejected and max_errors is not None and worst_file_errors > max_errors:
        error = DeliveryError(
            f"{worst_file} has {worst_file_errors} bad lines; {max_errors} are allowed"
        )
        return StepResult(
            [staged_rejects], FAILED, rows_rejected=n_rejected, error=error
        )
    return StepResult(
        [staged_rejects, staged_rows],
        rows_read=n_written + n_rejected,
        rows_written=n_written,
        rows_rejected=n_rejected,
    )


def _count_bad_lines(bad_lines: DataFrame) -> Row:
    """Return the total bad line count, the highest per-file count, and the file with that count."""
    counts_df = bad_lines.groupBy(SOURCE_FILE).count()
    agg_exprs = zeroifnull(F.sum("count")), F.max("count"), max_by(SOURCE_FILE, "count")
    return counts_df.agg(*agg_exprs).first()


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize the latest load per table: successful attempt and total, distinct, rejected rows."""
    is_latest_run = col("run_id") == last_run(warehouse, BRONZE).run_id

    def count_row_occurrences(table: str) -> DataFrame:
        df = warehouse.read(BRONZE, table)
        counts_df = df.groupBy(*df.columns).count()
        return counts_df.selectExpr(f"'{table}' AS table_name", "count AS copies")

    log = run_log(warehouse).where(is_latest_run & (col("layer") == BRONZE))
    rejected_df = warehouse.read(AUDIT, QUARANTINE_TABLE).where(is_latest_run)
    metric_dfs = [
        log.where(col("status") == LOADED).select("table_name", "attempt").dropna(),
        rejected_df.selectExpr("source_table AS table_name", "reason"),
        *map(count_row_occurrences, SOURCES),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("table_name")
        .agg(
            F.max("attempt").alias("attempt"),
            zeroifnull(F.sum("copies")).alias("row_count"),
            count("copies").alias("distinct_rows"),
            count("reason").alias("rows_rejected"),
        )
    )


def quarantine_archive(warehouse: Warehouse, archive_df: DataFrame) -> DataFrame:
    """Validate all archived deliveries, then quarantine and return the rejected lines."""
    quarantine = warehouse.table(AUDIT, ARCHIVE_QUARANTINE_TABLE)
    quarantine.replace(rejected_lines(archive_df))
    return quarantine.read()


def full_refresh(table: Table, rows: DataFrame, column_types: ColumnTypes) -> None:
    """Overwrite a table with ``rows``, matching columns by name and casting to the declared types.

    A failed cast or a string over its length limit fails the job and leaves the table unchanged.
    """
    conformed_cols = [
        _cast_and_validate(rows, field, column_types)
        for field in to_storage_schema(column_types)
    ]
    table.replace(rows.select(*conformed_cols).toDF(*column_types))


def _cast_and_validate(
    rows: DataFrame, field: StructField, column_types: ColumnTypes
) -> Column:
    declared_type = column_types[field.name]
    raw_value = rows[field.name]
    value = raw_value.try_cast(field.dataType)
    is_varchar = isinstance(declared_type, VarcharType)
    is_invalid = (
        length(value) > declared_type.length
        if is_varchar
        else isnotnull(raw_value) & isnull(value)
    )
    error_message = (
        f"{field.name} has a value that does not fit {declared_type.simpleString()}"
    )
    return when(is_invalid, raise_error(error_message)).otherwise(value)
