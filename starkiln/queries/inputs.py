"""Shared inputs and setup helpers for the queries."""

from collections.abc import Iterable
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starkiln.plans.gold import (
    customer_dimension,
    build_star_from_silver,
    product_dimension,
)
from starkiln.plans.silver import cleanse
from starkiln.plans.star import Star
from starkiln.schemas import SOURCES
from starkiln.session import run_concurrently
from starkiln.sources.archive import (
    delivery_folder,
    delivery_numbers,
    read_archive,
    restore_files,
)
from starkiln.sources.folders import create_scratch_folder
from starkiln.sources.layers import Layer, read_bronze
from starkiln.sources.warehouse import Warehouse

# As-of date used to calculate ages and recency and to detect future dates.
REPORTING_DATE = date(2025, 1, 1)


def build_silver_layer(spark: SparkSession, data_dir: str) -> Layer:
    """Build the silver layer as lazy DataFrames over the raw tables."""
    return cleanse(read_bronze(spark, data_dir), REPORTING_DATE)


def build_star_schema(spark: SparkSession, data_dir: str) -> Star:
    """Build the star schema as lazy DataFrames over the raw tables."""
    return build_star_from_silver(build_silver_layer(spark, data_dir))


def read_customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension without surrogate keys."""
    return customer_dimension(build_silver_layer(spark, data_dir)).members


def read_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension without surrogate keys."""
    return product_dimension(build_silver_layer(spark, data_dir)).members


def create_scratch_warehouse(
    spark: SparkSession, with_sql_names: bool = False
) -> Warehouse:
    """Create an empty warehouse in the shared folder, kept for the application's lifetime."""
    name = f"scratch_{uuid4().hex[:12]}" if with_sql_names else None
    return Warehouse(spark, create_scratch_folder(spark), name)


def restore_deliveries(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = tuple(SOURCES),
    latest: bool = False,
) -> dict[int, str]:
    """Restore all archived deliveries, or only the ``latest``, and return their folders in order."""
    archive_df = read_archive(spark, data_dir)
    folder = f"{create_scratch_folder(spark)}/deliveries"
    if latest:
        archive_df = archive_df.where(
            archive_df.delivery_no == archive_df.agg({"delivery_no": "max"}).scalar()
        )
    delivery_nos, _ = run_concurrently(
        spark,
        [
            partial(delivery_numbers, archive_df),
            partial(restore_files, archive_df, folder, tables),
        ],
    )
    return {
        delivery_no: delivery_folder(folder, delivery_no)
        for delivery_no in delivery_nos
    }


def restore_latest_delivery(spark: SparkSession, data_dir: str) -> str:
    """Restore the latest delivery's CSV files and return their folder."""
    folders = restore_deliveries(spark, data_dir, latest=True)
    if not folders:
        raise FileNotFoundError(f"the archive in {data_dir} holds no delivery")
    return folders[max(folders)]
