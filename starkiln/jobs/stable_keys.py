"""Maintain stable surrogate keys and an incrementally updated fact table that uses them.

The star schema's keys are regenerated on every publish, so its fact table is always rebuilt.
Stable keys are assigned once and never reused, so this fact table changes only where sales change.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, isnull, least, lit
from pyspark.sql.types import StructType

from starkiln.functions.dates import month_of
from starkiln.jobs.incremental import replace_changed_months
from starkiln.jobs.upserts import upsert
from starkiln.operators.joins import Lookup, attach_all
from starkiln.operators.ordering import add_surrogate_keys
from starkiln.plans.gold import FACT_COLUMNS, build_order_lines
from starkiln.plans.silver import product_rules, silver_sales
from starkiln.schemas import CUSTOMERS, PRODUCTS, SALES
from starkiln.session import materialize, run_concurrently
from starkiln.sources.layers import Layer
from starkiln.sources.tables import Partitioning, Table
from starkiln.sources.warehouse import GOLD, Warehouse

STABLE_FACT = "stable_fact_sales"


class KeyMap(NamedTuple):
    """A gold table mapping each ``natural`` key, of type ``kind``, to a stable surrogate key."""

    name: str
    natural: str
    kind: str
    key: str

    def table(self, warehouse: Warehouse) -> Table:
        """Return the key map table, creating an empty one if it does not exist."""
        table = warehouse.table(GOLD, self.name)
        keys_ddl = f"{self.natural} {self.kind}, {self.key} bigint"
        table.create(
            StructType.fromDDL(
                f"{keys_ddl}, first_delivery_no int, last_delivery_no int"
            )
        )
        return table


CUSTOMER_KEYS = KeyMap("customer_key_map", "cst_id", "bigint", "customer_key")
PRODUCT_KEYS = KeyMap("product_key_map", "prd_key", "string", "product_key")


def assign_keys(
    warehouse: Warehouse, key_map: KeyMap, df: DataFrame, delivery_no: int
) -> None:
    """Assign the next surrogate keys to new natural keys in ``df``, in ascending natural key order.

    The key map also tracks the first and last delivery in which each natural key appeared.
    """
    table = key_map.table(warehouse)
    existing_df = table.read()
    delivery = lit(delivery_no)
    is_recorded = delivery.between(col("first_delivery_no"), col("last_delivery_no"))
    changes_df = materialize(
        df.select(key_map.natural)
        .dropna()
        .distinct()
        .join(existing_df, key_map.natural, "left")
        .where(~coalesce(is_recorded, lit(False)))
        .withColumns(
            {
                "first_delivery_no": least("first_delivery_no", delivery),
                "last_delivery_no": greatest("last_delivery_no", delivery),
            }
        )
    )
    new_ids_df = changes_df.where(isnull(key_map.key)).drop(key_map.key)
    inserts_df = add_surrogate_keys(
        new_ids_df, [key_map.natural], key_map.key, first=existing_df.count() + 1
    )
    updates_df = changes_df.where(isnotnull(key_map.key))
    upsert(table, updates_df.unionByName(inserts_df), key_map.natural)


def get_or_create_stable_fact(warehouse: Warehouse) -> Table:
    """Return the stable-key fact table, partitioned by order month, creating it if needed."""
    table = warehouse.table(GOLD, STABLE_FACT)
    table.create(StructType.fromDDL("""
            order_number string, product_key bigint, customer_key bigint, order_date date,
            ship_date date, due_date date, sales_amount decimal(10,2), quantity int,
            price decimal(10,2), written_delivery_no int
        """))
    return table


def merge_fact(warehouse: Warehouse, delivery: Layer, delivery_no: int) -> DataFrame:
    """Merge a delivery's raw tables into both key maps and the stable-key fact table.

    Only month partitions whose rows differ, keys included, are overwritten, with ``delivery_no``
    as their ``written_delivery_no``. Returns the old, added and removed row counts per month.
    Reapplying the latest delivery is a no-op.
    """

    def update_key_lookup(key_map: KeyMap, df: DataFrame, join_key: str) -> Lookup:
        assign_keys(warehouse, key_map, df, delivery_no)
        mapping_df = (
            key_map.table(warehouse)
            .read()
            .select(col(key_map.natural).alias(join_key), key_map.key)
        )
        return Lookup(materialize(mapping_df), join_key)

    product_numbers_df = delivery[PRODUCTS].select(
        product_rules()["prd_key"].alias("prd_key")
    )
    lookups = run_concurrently(
        warehouse.spark,
        [
            lambda: update_key_lookup(
                PRODUCT_KEYS, product_numbers_df, "product_number"
            ),
            lambda: update_key_lookup(
                CUSTOMER_KEYS, delivery[CUSTOMERS], "customer_id"
            ),
        ],
    )
    incoming_df = attach_all(
        build_order_lines(silver_sales(delivery[SALES])), lookups
    ).select(*FACT_COLUMNS)
    if not all(lookup.is_small for lookup in lookups):
        incoming_df = materialize(incoming_df)
    return replace_changed_months(
        get_or_create_stable_fact(warehouse),
        incoming_df,
        Partitioning("order_month", "date", month_of("order_date")),
        lambda df, _: df.withColumn("written_delivery_no", lit(delivery_no)),
    )
