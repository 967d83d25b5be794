"""The delivery archive: a single table storing the raw lines of every delivered CSV file."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    when,
)

from starkiln.schemas import ARCHIVE, ARCHIVE_SCHEMA, SOURCES
from starkiln.sources.extracts import (
    ValidatedLines,
    reject_reason,
    is_valid_line,
    validate_lines,
)
from starkiln.sources.layers import table_path

LINES_PER_CHUNK = 1_000_000

_DATA_LINE_FILTER = "line_no <> 1 AND trim(line_text) <> ''"


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive table, stored alongside the raw tables in ``data_dir``."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(data_dir, ARCHIVE))


def delivery_numbers(archive: DataFrame) -> list[int]:
    """Return the delivery numbers in arrival order. Each delivery corresponds to one load."""
    return sorted(
        row.delivery_no for row in archive.select("delivery_no").distinct().collect()
    )


def validate_source_lines(archive: DataFrame, table: str) -> ValidatedLines:
    """Validate one source's lines directly from the archive, skipping headers and blank lines."""
    lines_df = archive.where(col("source_table") == table)
    return validate_lines(lines_df.where(_DATA_LINE_FILTER), SOURCES[table])


def parse_delivery(archive: DataFrame, table: str, delivery_no: int) -> DataFrame:
    """Parse the valid lines for one source and delivery into typed raw rows."""
    return validate_source_lines(
        archive.where(col("delivery_no") == delivery_no), table
    ).accepted()


def rejected_lines(archive: DataFrame) -> DataFrame:
    """Return invalid lines from all six sources with their delivery, source, file and reason."""
    reject_reasons = [
        when(
            (col("source_table") == table) & ~is_valid_line(columns),
            reject_reason(columns),
        )
        for table, columns in SOURCES.items()
    ]
    # Use explode to keep only rejected lines without evaluating the validation twice per line.
    reason = explode(array_compact(array(*reject_reasons))).alias("reason")
    lines_df = archive.where(_DATA_LINE_FILTER)
    return lines_df.select(
        "delivery_no", "source_table", "file_id", "line_text", reason
    )


def restore_files(
    archive: DataFrame,
    folder: str,
    tables: Iterable[str] = tuple(SOURCES),
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Restore archived lines as CSV files in a new ``folder`` so that they can be reloaded.

    Large files are split into chunks so that no single task has to write the whole file. Chunks
    without the original header line use the source table name as a placeholder header.
    """
    chunk_name = expr(f"concat(file_id, '.piece', abs(line_no div {lines_per_piece}))")
    partition_columns = ["delivery_no", "source_table", "file"]
    lines_df = archive.where(col("source_table").isin(*tables)).withColumn(
        "file", chunk_name
    )
    original_header = expr("max(line_text) FILTER (WHERE line_no = 1)")
    headers_df = lines_df.groupBy(*partition_columns).agg(
        coalesce(original_header, "source_table").alias("line_text")
    )
    # Use a CRLF line ending when the text ends in a carriage return, or it would be lost on read.
    ends_with_cr = col("line_text").endswith("\r")
    (
        lines_df.where("line_no <> 1")
        .unionByName(headers_df, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(
            *partition_columns,
            concat("line_text", when(ends_with_cr, "\r").otherwise("")),
        )
        .write.partitionBy(*partition_columns)
        .text(folder)
    )


def delivery_folder(folder: str, delivery_no: int | None) -> str:
    """Return the partition path under ``folder`` where ``restore_files`` writes a delivery."""
    return f"{folder}/delivery_no={delivery_no}"
