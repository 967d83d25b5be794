"""Streaming ingestion of CSV lines as they arrive, without waiting for a complete delivery."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starkiln.jobs.bronze import require_sources
from starkiln.jobs.gold import publish_gold
from starkiln.jobs.incremental import merge_silver
from starkiln.schemas import ARCHIVE_SCHEMA, BRONZE_SCHEMAS, SOURCES
from starkiln.session import run_concurrently
from starkiln.sources import extracts
from starkiln.sources.archive import rejected_lines, validate_source_lines
from starkiln.sources.tables import Table
from starkiln.sources.warehouse import AUDIT, BRONZE, Warehouse
from starkiln.streaming.runner import append_once, feed_table, file_reader

FEED_QUARANTINE = "rejected_feed_lines"
FEED_ARRIVALS = "feed_arrivals"

_ARRIVALS_SCHEMA = StructType(
    [ARCHIVE_SCHEMA["delivery_no"], ARCHIVE_SCHEMA["source_table"]]
)
_QUARANTINE_SCHEMA = StructType(
    [
        ARCHIVE_SCHEMA[name]
        for name in ("delivery_no", "source_table", "file_id", "line_text")
    ]
).add("reason", "string")


def get_bronze_feed_table(warehouse: Warehouse, table: str) -> Table:
    """Return the bronze table holding a source's rows from all deliveries, not just the latest."""
    return warehouse.table(BRONZE, f"{table}_feed")


def read_landing_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """The lines of CSV files as they land in ``<folder>/delivery_no=<n>/source_table=<table>/``.

    They have the archive's columns, and a file's id is a hash of its path. Only a batch can tell
    which line is a file's first, so they have ``in_first_split`` in place of ``line_no``.
    """
    reader = file_reader(extracts.single_split_session(spark), files_per_batch)
    return extracts.read_file_lines(
        reader, f"{landing_dir}/delivery_no=*/source_table=*"
    ).select(
        xxhash64(extracts.logical_file_path()).alias("file_id"),
        extracts.IN_FIRST_SPLIT,
        expr("int(regexp_extract(file_path, '.*/delivery_no=([^/]+)')) AS delivery_no"),
        expr("regexp_extract(file_path, '.*/source_table=([^/]+)') AS source_table"),
        "line_text",
    )


def start_bronze_ingest(
    warehouse: Warehouse, lines_df: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends valid lines to bronze and quarantines invalid ones.

    Valid lines are parsed into typed rows and tagged with their delivery number. ``lines_df`` is
    a stream of the delivery archive or the output of ``read_landing_stream``. Once a delivery is
    complete, ``refresh_from_feed`` propagates it to silver and gold.
    """
    arrivals_table = warehouse.table(AUDIT, FEED_ARRIVALS)
    arrivals_table.create(_ARRIVALS_SCHEMA)
    quarantine_table = warehouse.table(AUDIT, FEED_QUARANTINE)
    quarantine_table.create(_QUARANTINE_SCHEMA)
    for table, schema in BRONZE_SCHEMAS.items():
        get_bronze_feed_table(warehouse, table).create(
            StructType([ARCHIVE_SCHEMA["delivery_no"], *schema])
        )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if extracts.IN_FIRST_SPLIT in batch_df.columns:
            batch_df = batch_df.withColumn("line_no", extracts.is_header().cast("long"))

        def append_valid_rows(table: str) -> None:
            valid_df = validate_source_lines(batch_df, table).accepted("delivery_no")
            append_once(get_bronze_feed_table(warehouse, table), valid_df, batch_name)

        def quarantine_invalid_lines() -> None:
            append_once(quarantine_table, rejected_lines(batch_df), batch_name)

        batch_df.persist()
        try:
            run_concurrently(
                batch_df.sparkSession,
                [
                    quarantine_invalid_lines,
                    *[partial(append_valid_rows, t) for t in SOURCES],
                ],
            )
            append_once(
                arrivals_table,
                batch_df.select(_ARRIVALS_SCHEMA.names).distinct(),
                batch_name,
            )
        finally:
            batch_df.unpersist()

    return feed_table(lines_df, quarantine_table, write_batch, every=trigger_interval)


def refresh_from_feed(
    warehouse: Warehouse, as_of: date, delivery_no: int | None = None, **gold_options
) -> DataFrame:
    """Refresh the warehouse from a streamed delivery, by default the latest.

    Overwrites the six bronze tables, merges the changes into silver, publishes gold with any
    ``gold_options`` and returns the gold run log. Raises ``DeliveryError`` without changing
    anything if a source is missing; a header-only file counts as present. Safe to rerun after an
    interruption.
    """
    arrivals_df = warehouse.read(AUDIT, FEED_ARRIVALS)
    if delivery_no is None:
        delivery_no = arrivals_df.agg(F.max("delivery_no")).first()[0]
    in_delivery = col("delivery_no") == delivery_no
    require_sources(arrivals_df.where(in_delivery), SOURCES, f"delivery {delivery_no}")

    def overwrite_bronze_table(table: str) -> None:
        delivery_df = (
            get_bronze_feed_table(warehouse, table)
            .read()
            .where(in_delivery)
            .drop("delivery_no")
        )
        warehouse.table(BRONZE, table).replace(
            delivery_df, mark=f"delivery-{delivery_no}"
        )

    run_concurrently(
        warehouse.spark, [partial(overwrite_bronze_table, table) for table in SOURCES]
    )
    merge_silver(warehouse, as_of)
    return publish_gold(warehouse, as_of, **gold_options)


def summarize_ingest(warehouse: Warehouse) -> DataFrame:
    """Count loaded, distinct and quarantined rows per delivery and source."""

    def count_loaded_rows(table: str) -> DataFrame:
        feed_df = get_bronze_feed_table(warehouse, table).read()
        row_counts_df = feed_df.groupBy(*feed_df.columns).count()
        return row_counts_df.select("delivery_no", lit(table), "count", lit(1), lit(0))

    count_columns = ["rows_loaded", "distinct_rows", "rows_rejected"]
    rejected_df = warehouse.read(AUDIT, FEED_QUARANTINE).select(
        "delivery_no", "source_table", lit(0), lit(0), lit(1)
    )
    return (
        reduce(DataFrame.union, map(count_loaded_rows, SOURCES), rejected_df)
        .toDF("delivery_no", "source_table", *count_columns)
        .groupBy("delivery_no", "source_table")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )
