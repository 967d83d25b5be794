"""Streaming upserts that maintain one current row per customer.

Partial aggregation combines rows for hot customer keys before the shuffle. Each micro-batch writes
only changed customers, using absolute values rather than deltas, so replays are idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from starkiln.functions.bands import SPENDING_TIERS, SpendingTiers
from starkiln.jobs.silver import get_or_create_silver_table, to_storage_schema
from starkiln.jobs.upserts import upsert
from starkiln.operators.joins import filter_by_keys
from starkiln.plans import silver
from starkiln.plans.gold import build_order_lines
from starkiln.schemas import CUSTOMERS, RAW
from starkiln.session import materialize
from starkiln.sources.warehouse import GOLD, Warehouse
from starkiln.streaming.runner import feed_table

CUSTOMER_TIERS = "customer_tiers"


def start_customer_upsert(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest raw record for each customer into silver, regardless of arrival order.

    Incoming records are deduplicated against the raw record of each existing row, whether written
    by a micro-batch or a full load, so tie-breaking matches a full load. The query is stateless.
    """
    table = get_or_create_silver_table(warehouse, CUSTOMERS)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        incoming_df = materialize(silver.get_latest_customer_records(batch_df))
        existing_df = table.read(hidden=True).select(f"{RAW}.*")
        matched_df = materialize(
            filter_by_keys(
                existing_df, incoming_df.select("cst_id"), "cst_id", "left_semi"
            )
        )
        raw_changes_df = silver.get_latest_customer_records(
            matched_df.union(incoming_df)
        ).subtract(matched_df)
        changes_df = to_storage_schema(
            CUSTOMERS, silver.silver_customers(raw_changes_df, RAW)
        )
        upsert(table, materialize(changes_df), "cst_id")

    return feed_table(records, table, write_batch, every=every)


def start_customer_tiers(
    warehouse: Warehouse,
    raw_lines: DataFrame,
    tiers: SpendingTiers = SPENDING_TIERS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each customer's spend, first and last order dates and tier in ``gold.customer_tiers``."""
    customer_tiers_df = (
        build_order_lines(silver.silver_sales(raw_lines))
        .where(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("sales_amount").alias("total_spent"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn(
            "cust_level",
            tiers.label("first_order_date", "last_order_date", "total_spent"),
        )
    )
    table = warehouse.table(GOLD, CUSTOMER_TIERS)
    table.create(customer_tiers_df.schema)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        upsert(table, materialize(batch_df), "customer_id")

    return feed_table(customer_tiers_df, table, write_batch, "update", every)
