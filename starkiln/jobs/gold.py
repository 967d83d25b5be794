"""Publish the gold layer: the star schema and the customer and product reports."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit, year

from starkiln.jobs.runs import LoadError, StepResult, Run, load_layer
from starkiln.jobs.setup import sales_total
from starkiln.plans.gold import (
    customer_dimension,
    build_star_from_silver,
    fact_sales,
    product_dimension,
    build_star_from_tables,
)
from starkiln.plans.reports import customer_report, product_report
from starkiln.plans.star import DerivedDimension, Star
from starkiln.schemas import (
    CUSTOMER_REPORT,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD_TABLES,
    PRODUCT_REPORT,
)
from starkiln.session import run_concurrently
from starkiln.sources.layers import Layer
from starkiln.sources.tables import APPEND_PARTITION_SCHEMA, Partitioning
from starkiln.sources.warehouse import GOLD, SILVER, Warehouse

STAR_TABLES = (FACT_SALES, DIM_CUSTOMERS, DIM_PRODUCTS)

# Per gold table: a string column users group by, and a column that is null for unmatched joins.
_COLLATION_SENSITIVE_COLUMNS = {
    DIM_CUSTOMERS: ("country", "country"),
    DIM_PRODUCTS: ("category", "category"),
    FACT_SALES: ("order_number", "product_key"),
    CUSTOMER_REPORT: ("full_name", "age"),
    PRODUCT_REPORT: ("product_name", "category"),
}


def publish_gold(
    warehouse: Warehouse,
    as_of: date,
    silver: Layer | None = None,
    run: Run | None = None,
    collation: str | None = None,
    partition_fact: bool = False,
    replace_streamed: bool = False,
) -> DataFrame:
    """Build the five gold tables from silver and return the run log entries.

    ``silver`` defaults to the warehouse's silver layer. Surrogate keys change when dimension
    members are added or removed, so a fact table is only valid with the dimensions it was built
    from. All five tables are therefore staged first and then committed atomically.

    If ``collation`` is set, string joins and grouping use it instead of binary comparison.
    ``partition_fact`` enables partition pruning on ``order_year`` at the cost of a shuffle;
    a stream cannot append to a fact table partitioned this way.

    Rows streamed into the fact table are not in silver and would be lost. If any exist,
    ``LoadError`` is raised unless ``replace_streamed`` confirms that silver now contains them.
    """
    has_streamed_rows = (
        warehouse.table(GOLD, FACT_SALES).version().partition_column
        == APPEND_PARTITION_SCHEMA
    )
    if has_streamed_rows and not replace_streamed:
        raise LoadError(
            "the fact holds streamed lines; once silver has them, ask to replace them"
        )
    silver, run = silver or warehouse.layer(SILVER), run or Run()
    star = build_star_from_silver(silver.collated(collation) if collation else silver)
    year_partitioning = Partitioning("order_year", "int", year("order_date"))
    partitionings = {FACT_SALES: year_partitioning} if partition_fact else {}
    staged_dfs: dict[str, DataFrame] = {}

    def make_step(
        table: str, build_df: Callable[[], DataFrame]
    ) -> dict[str, Callable[[], StepResult]]:
        def stage_table() -> StepResult:
            staged = warehouse.table(GOLD, table).draft(
                build_df(), partitionings.get(table), mark=run.run_id
            )
            staged_dfs[table] = staged.read()
            return StepResult([staged], rows_written=staged_dfs[table].count())

        return {table: stage_table}

    def build_staged_star() -> Star:
        return build_star_from_tables(*[staged_dfs[table] for table in STAR_TABLES])

    return load_layer(
        warehouse,
        run,
        GOLD,
        make_step(DIM_CUSTOMERS, lambda: star.customers.keyed)
        | make_step(DIM_PRODUCTS, lambda: star.products.keyed),
        make_step(FACT_SALES, lambda: fact_sales(star)),
        make_step(CUSTOMER_REPORT, lambda: customer_report(build_staged_star(), as_of))
        | make_step(PRODUCT_REPORT, lambda: product_report(build_staged_star(), as_of)),
        all_or_nothing=True,
    )


def publish_dimensions(warehouse: Warehouse, silver: Layer | None = None) -> None:
    """Publish only the two dimensions, for a warehouse whose fact table is loaded by a stream."""
    if warehouse.table(GOLD, FACT_SALES).exists():
        raise ValueError(
            "new dimensions would invalidate the stored fact; publish all of gold"
        )
    silver = silver or warehouse.layer(SILVER)

    def write_dimension(
        table: str, build_dimension: Callable[[Layer], DerivedDimension]
    ) -> None:
        warehouse.table(GOLD, table).replace(build_dimension(silver).keyed)

    builders = {DIM_CUSTOMERS: customer_dimension, DIM_PRODUCTS: product_dimension}
    run_concurrently(
        warehouse.spark,
        [partial(write_dimension, *entry) for entry in builders.items()],
    )


def published_star(warehouse: Warehouse) -> Star:
    """Read the published star schema, so analyses can run without repeating the load."""
    fact = warehouse.table(GOLD, FACT_SALES)
    while True:
        release = fact.version().release
        tables = [warehouse.read(GOLD, table) for table in STAR_TABLES]
        if fact.version().release == release:
            return build_star_from_tables(*tables)


def publish_view(warehouse: Warehouse, name: str, query: str) -> DataFrame:
    """Create or replace a gold view, which reflects later loads without being republished.

    In ``query``, ``{bronze}``, ``{silver}`` and ``{gold}`` are placeholders for the namespaces.
    """
    definition = warehouse.resolve(query)
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.sql_name(GOLD, name)} AS {definition}"
    )
    return warehouse.query(GOLD, name)


def gold_summary(warehouse: Warehouse, text_matching: bool = False) -> DataFrame:
    """Return row counts, distinct key counts and total sales per gold table, queried by SQL name.

    ``text_matching`` adds two collation-sensitive metrics per table: ``text_groups``, the distinct
    count of one string column, and ``null_rows``, the number of rows unmatched by one of its joins.
    """

    def summarize_table(table: str) -> DataFrame:
        df, (text_col, joined_col) = (
            warehouse.query(GOLD, table),
            _COLLATION_SENSITIVE_COLUMNS[table],
        )
        metrics = {"view_name": lit(table), "row_count": count("*")}
        for name, key in (("customers", "customer_key"), ("products", "product_key")):
            metrics[name] = count_distinct(key) if key in df.columns else lit(None)
        metrics["total_sales"] = sales_total(df)
        if text_matching:
            metrics["text_groups"] = count_distinct(text_col)
            metrics["null_rows"] = count_if(isnull(joined_col))
        return df.agg(*metrics.values()).toDF(*metrics)

    return reduce(DataFrame.union, map(summarize_table, GOLD_TABLES))
