"""The command line: ``python -m starkiln --warehouse LOCATION COMMAND``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from starkiln.analyses import ANALYSES, run_analysis
from starkiln.jobs import (
    bronze,
    gold,
    incremental,
    quality,
    refresh,
    runs,
    setup,
    silver,
    stable_keys,
)
from starkiln.schemas import BRONZE_SCHEMAS, CUSTOMERS, PRODUCTS, SALES, SOURCES
from starkiln.session import build_session
from starkiln.sources.warehouse import BRONZE, Warehouse
from starkiln.streaming import customers, ingest, sales
from starkiln.streaming.runner import read_stream

Options = argparse.Namespace

# Each stream with the schema of the Parquet files that it watches for.
STREAMS = {
    "customer-upsert": (customers.start_customer_upsert, BRONZE_SCHEMAS[CUSTOMERS]),
    "customer-tiers": (customers.start_customer_tiers, BRONZE_SCHEMAS[SALES]),
    "fact-sales": (sales.start_fact_sales, BRONZE_SCHEMAS[SALES]),
    "monthly-sales": (sales.start_monthly_sales, BRONZE_SCHEMAS[SALES]),
    "quality-monitor": (sales.start_quality_monitor, BRONZE_SCHEMAS[SALES]),
}

_LOG_COLUMNS = (
    "layer",
    "table_name",
    "status",
    "rows_written",
    "rows_rejected",
    "seconds",
)


class ChecksFailed(Exception):
    """A quality check has found offending rows."""


_USER_FACING_ERRORS = (
    runs.LoadError,
    bronze.DeliveryError,
    quality.ChecksNotRun,
    ChecksFailed,
    FileNotFoundError,
    LookupError,
)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command; the exit status is 1 if a load or a required check fails."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starkiln").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(options.master), options.warehouse, options.name
    )
    try:
        result = options.run(warehouse, options)
    except _USER_FACING_ERRORS as error:
        print(f"starkiln: {error}", file=sys.stderr)
        return 1
    if result is not None:
        _write_or_show(result, options)
    return 0


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.format(options.format).option("header", True).save(options.output)
    else:
        result.show(options.rows, truncate=False)


def _init(warehouse: Warehouse, options: Options) -> DataFrame:
    """Create the layers and their empty tables."""
    setup.create_layers(warehouse, options.reset)
    return setup.row_counts(warehouse)


def _refresh(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load bronze, silver and gold from a folder of CSV extracts."""
    settings = dict(
        max_errors=options.max_errors, strict=options.strict, **_gold_options(options)
    )
    log = refresh.refresh_warehouse(
        warehouse, options.source, options.as_of, **settings
    )
    return log.select(*_LOG_COLUMNS)


def _load_bronze(warehouse: Warehouse, options: Options) -> DataFrame:
    """Replace the raw tables with a folder of CSV extracts."""
    return bronze.load_bronze(warehouse, options.source, options.max_errors).select(
        *_LOG_COLUMNS
    )


def _restart_bronze(warehouse: Warehouse, options: Options) -> DataFrame:
    """Finish a bronze load that stopped."""
    return bronze.restart_bronze(warehouse, options.max_errors).select(*_LOG_COLUMNS)


def _load_silver(warehouse: Warehouse, options: Options) -> DataFrame:
    """Rebuild the cleansed tables from bronze."""
    log = silver.load_silver(
        warehouse, options.as_of, tables=options.tables, strict=options.strict
    )
    return log.select(*_LOG_COLUMNS)


def _publish_gold(warehouse: Warehouse, options: Options) -> DataFrame:
    """Rebuild the star schema and both reports from silver."""
    log = gold.publish_gold(warehouse, options.as_of, **_gold_options(options))
    return log.select(*_LOG_COLUMNS)


def _merge_silver(warehouse: Warehouse, options: Options) -> None:
    """Bring all of silver up to bronze, changing only what differs."""
    incremental.merge_silver(warehouse, options.as_of)


def _merge_customers(warehouse: Warehouse, options: Options) -> DataFrame:
    """Bring silver customers up to bronze, changing only what differs."""
    return incremental.merge_customers(warehouse, warehouse.read(BRONZE, CUSTOMERS))


def _merge_sales(warehouse: Warehouse, options: Options) -> DataFrame:
    """Bring silver sales up to bronze, rewriting only the months that differ."""
    return incremental.refresh_sales_months(warehouse, warehouse.read(BRONZE, SALES))


def _merge_products(warehouse: Warehouse, options: Options) -> DataFrame:
    """Add a CSV extract of new product versions to silver products."""
    name = options.increment
    versions = bronze.read_validated_rows(
        warehouse, options.source, PRODUCTS, name, options.max_errors
    )
    return incremental.merge_product_versions(warehouse, versions, name)


def _assign_keys(warehouse: Warehouse, options: Options) -> DataFrame:
    """Give the new customers in bronze keys that never change."""
    records = warehouse.read(BRONZE, CUSTOMERS)
    keys = stable_keys.CUSTOMER_KEYS
    stable_keys.assign_keys(warehouse, keys, records, options.delivery_no)
    return keys.table(warehouse).read()


def _merge_fact(warehouse: Warehouse, options: Options) -> DataFrame:
    """Bring the fact with keys that never change up to bronze, month by month."""
    return stable_keys.merge_fact(
        warehouse, warehouse.layer(BRONZE), options.delivery_no
    )


def _refresh_from_feed(warehouse: Warehouse, options: Options) -> DataFrame:
    """Carry a delivery that stream-csv has taken in through bronze and silver to gold."""
    settings = _gold_options(options)
    log = ingest.refresh_from_feed(
        warehouse, options.as_of, options.delivery_no, **settings
    )
    return log.select(*_LOG_COLUMNS)


def _stream_csv(warehouse: Warehouse, options: Options) -> None:
    """Append CSV files to bronze as they land, and quarantine their bad lines."""
    lines = ingest.read_landing_stream(
        warehouse.spark, options.source, options.files_per_batch
    )
    ingest.start_bronze_ingest(warehouse, lines, options.every).awaitTermination()


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Keep a table current from the Parquet files that land in a folder."""
    start, schema = STREAMS[options.job]
    rows = read_stream(warehouse.spark, options.source, schema, options.files_per_batch)
    start(warehouse, rows, every=options.every).awaitTermination()


def _check(warehouse: Warehouse, options: Options) -> None:
    """Run the quality checks and store their findings in the audit layer."""
    summary = quality.run_quality_checks(warehouse, options.as_of)
    _write_or_show(summary, options)
    failed = [check.check_name for check in summary.collect() if check.status == "fail"]
    if failed and options.strict:
        raise ChecksFailed(f"not passed: {', '.join(failed)}")


def _report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run one analysis on the stored warehouse."""
    return run_analysis(warehouse, options.analysis, options.as_of)


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Query the stored tables in Spark SQL."""
    warehouse.register()
    return warehouse.spark.sql(warehouse.resolve(options.statement))


def _status(warehouse: Warehouse, options: Options) -> DataFrame:
    """Count the rows and sales of every table."""
    return setup.row_counts(warehouse)


def _log(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the run log, latest entries first."""
    return runs.run_log(warehouse).orderBy("started_at", ascending=False)


def _unused_folders(warehouse: Warehouse, options: Options) -> None:
    """Print the data folders that no table reads any longer."""
    print(*setup.unused_folders(warehouse), sep="\n")


def _gold_options(options: Options) -> dict:
    names = ("collation", "partition_fact", "replace_streamed")
    return {name: getattr(options, name) for name in names}


def _error_limit(text: str) -> int | None:
    return None if text == "none" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starkiln", description="A sales warehouse on Spark."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder or URI that holds the tables"
    )
    parser.add_argument("--name", default="", help="prefix of the SQL namespaces")
    parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), metavar="DATE"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--output", help="write the whole result to this new folder")
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        return added

    command(_init).add_argument(
        "--reset", action="store_true", help="drop all tables first"
    )
    everything = command(_refresh)
    raw = command(_load_bronze)
    restart = command(_restart_bronze)
    cleansed = command(_load_silver)
    from_feed = command(_refresh_from_feed)
    cleansed.add_argument("--tables", nargs="+", choices=SOURCES, default=SOURCES)
    from_feed.add_argument(
        "delivery_no", type=int, nargs="?", help="default: the latest"
    )
    products = command(_merge_products)
    products.add_argument("source", help="CSV file or folder with the new versions")
    products.add_argument(
        "increment", help="a name for this increment, which is applied once"
    )
    for load in (everything, cleansed):
        load.add_argument(
            "--strict", action="store_true", help="refuse unrepairable sales"
        )
    for load in (everything, raw):
        load.add_argument("source", help="folder with the six CSV extracts")
    for load in (everything, raw, restart, products):
        load.add_argument(
            "--max-errors",
            type=_error_limit,
            default=bronze.DEFAULT_MAX_ERRORS,
            help="bad lines allowed per file, or 'none' for no limit (default: %(default)s)",
        )
    for load in (everything, from_feed, command(_publish_gold)):
        load.add_argument(
            "--collation", help="compare text loosely, e.g. UTF8_LCASE_RTRIM"
        )
        load.add_argument(
            "--partition-fact", action="store_true", help="store it by order year"
        )
        load.add_argument(
            "--replace-streamed",
            action="store_true",
            help="silver now has the streamed fact lines",
        )

    for merge in (_merge_silver, _merge_customers, _merge_sales):
        command(merge)
    for keyed in (_assign_keys, _merge_fact):
        command(keyed).add_argument("delivery_no", type=int)

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    for watcher in (stream, command(_stream_csv)):
        watcher.add_argument("source", help="folder in which files land")
        watcher.add_argument(
            "--every", help="keep running at this interval, e.g. '1 minute'"
        )
        watcher.add_argument("--files-per-batch", type=int)

    command(_check).add_argument(
        "--strict", action="store_true", help="fail on any finding"
    )
    command(_report).add_argument(
        "analysis", choices=ANALYSES, metavar="NAME", help="%(choices)s"
    )
    command(_sql).add_argument("statement")
    for plain in (_status, _log, _unused_folders):
        command(plain)
    return parser
