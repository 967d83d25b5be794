"""Initialize a warehouse and inspect its contents."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starkiln.schemas import BRONZE_SCHEMAS, MONEY_TOTAL, STORED_SILVER_SCHEMAS
from starkiln.session import run_concurrently
from starkiln.sources import catalog
from starkiln.sources.literals import create_literal_df
from starkiln.sources.warehouse import BRONZE, DATA_LAYERS, LAYERS, SILVER, Warehouse

SALES_COLUMNS = ("sls_sales", "sales_amount", "total_sales")


def create_layers(warehouse: Warehouse, reset: bool = False) -> None:
    """Create the three namespaces and any missing bronze and silver tables.

    Existing tables keep their rows unless ``reset`` drops the warehouse first. Data files of
    dropped tables are not deleted; ``unused_folders`` lists them for manual cleanup.
    """
    if reset:
        _drop_all(warehouse)
    if warehouse.name is not None:
        for layer in DATA_LAYERS:
            warehouse.namespace(layer)
        warehouse.register()
    tasks = [
        partial(warehouse.table(layer, table).create, schema)
        for layer, schemas in (
            (BRONZE, BRONZE_SCHEMAS),
            (SILVER, STORED_SILVER_SCHEMAS),
        )
        for table, schema in schemas.items()
    ]
    run_concurrently(warehouse.spark, tasks)


def _drop_all(warehouse: Warehouse) -> None:
    for layer in LAYERS:
        tables = warehouse.tables(layer)
        for table in tables.values():
            table.drop()
        if warehouse.name is not None and (tables or layer in DATA_LAYERS):
            warehouse.sql_names(layer).clear()


def describe_layers(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each catalog relation in bronze, silver and gold."""
    spark = warehouse.spark
    columns = [
        dict(
            layer=layer,
            table_name=table,
            ordinal=ordinal,
            column_name=name,
            data_type=dtype,
        )
        for layer in DATA_LAYERS
        for table in catalog.list_relations(spark, warehouse.namespace(layer))
        for ordinal, (name, dtype) in enumerate(
            warehouse.query(layer, table).dtypes, start=1
        )
    ]
    schema = "layer string, table_name string, ordinal int, column_name string, data_type string"
    return create_literal_df(spark, columns, schema)


def row_counts(warehouse: Warehouse, layers: Iterable[str] = DATA_LAYERS) -> DataFrame:
    """Return the row count and, where applicable, total sales of each table in ``layers``."""
    table_dfs = {
        (layer, name): table.read()
        for layer in layers
        for name, table in warehouse.tables(layer).items()
        if table.exists()
    }
    if not table_dfs:
        raise FileNotFoundError(f"no tables are stored at {warehouse.location}")
    count_dfs = [
        df.agg(lit(layer), lit(name), count("*"), sales_total(df))
        for (layer, name), df in table_dfs.items()
    ]
    return reduce(DataFrame.union, count_dfs).toDF(
        "layer", "table_name", "row_count", "total_sales"
    )


def sales_total(df: DataFrame) -> Column:
    """Return an aggregate expression summing the sales column of ``df``, or null if it has none."""
    sales_col = next((name for name in SALES_COLUMNS if name in df.columns), None)
    return (F.sum(sales_col) if sales_col else lit(None)).cast(MONEY_TOTAL)


def unused_folders(warehouse: Warehouse) -> list[str]:
    """List data folders that no table references. They can be deleted while no job is running."""
    tables = [table for layer in LAYERS for table in warehouse.tables(layer).values()]
    return [folder for table in tables for folder in table.unused_folders()]
