"""Incrementally merge a new delivery into the silver tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_date,
    to_json,
    when,
    zeroifnull,
)

from starkiln.functions.money import total_or_zero
from starkiln.functions.nulls import isin_null_safe
from starkiln.jobs.runs import utc_now
from starkiln.jobs.silver import (
    sales_month_partitioning,
    get_or_create_silver_table,
    to_storage_schema,
)
from starkiln.jobs.upserts import upsert
from starkiln.operators.changes import CHANGE_TYPE, changes_by_group, pair_by_key
from starkiln.operators.joins import Lookup, filter_by_keys
from starkiln.plans import silver
from starkiln.schemas import (
    CATEGORIES,
    CLOSED_BY,
    CUSTOMERS,
    DEMOGRAPHICS,
    INSERTED_BY,
    LOAD_TIME_COLUMN,
    LOCATIONS,
    PRODUCTS,
    RAW,
    SALES,
)
from starkiln.session import materialize, run_concurrently
from starkiln.sources.tables import Partitioning, Table
from starkiln.sources.warehouse import BRONZE, Warehouse

_RAW_PRODUCT_KEY = f"{RAW}.prd_key"

# Tables with non-unique merge keys; all rows that share a key are replaced together.
_GROUP_KEYS = {
    PRODUCTS: _RAW_PRODUCT_KEY,
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
    CATEGORIES: "id",
}


def merge_silver(warehouse: Warehouse, as_of: date) -> None:
    """Merge bronze into all six silver tables, writing only the changed keys and months.

    Unchanged rows keep their ``dwh_create_date``, and new duplicates of an existing row inherit it.
    Each table is committed independently, so an interrupted job can simply be rerun.
    """
    bronze = warehouse.layer(BRONZE)

    def merge_sales() -> None:
        table = get_or_create_silver_table(warehouse, SALES)

        def add_load_times(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
            return _preserve_load_times(SALES, to_storage_schema(SALES, new_df), old_df)

        replace_changed_months(
            table,
            silver.silver_sales(bronze[SALES]),
            sales_month_partitioning(),
            add_load_times,
        )

    merges = [merge_sales, partial(merge_customers, warehouse, bronze[CUSTOMERS])]
    merges += [
        partial(_merge_groups, warehouse, name, bronze[name], as_of)
        for name in _GROUP_KEYS
    ]
    run_concurrently(warehouse.spark, merges)


def merge_customers(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Merge a full raw extract into silver customers and return one change log row per ID.

    Unchanged customers keep their ``dwh_create_date``.
    """
    table = get_or_create_silver_table(warehouse, CUSTOMERS)
    columns = silver.business_columns(CUSTOMERS)
    incoming_df = to_storage_schema(CUSTOMERS, silver.silver_customers(extract, RAW))
    pairs_df = materialize(
        pair_by_key(table.read(hidden=True), incoming_df, "cst_id", columns)
    )
    latest = coalesce("after", "before")
    is_unchanged = col(CHANGE_TYPE) == "keep"
    row = when(
        is_unchanged,
        latest.withField(LOAD_TIME_COLUMN, pairs_df.before[LOAD_TIME_COLUMN]),
    ).otherwise(latest)
    is_same_record = equal_null(f"before.{RAW}", f"after.{RAW}").alias("is_same_record")
    change_log_df = pairs_df.withColumn("row", row).select(
        "row.*", CHANGE_TYPE, is_same_record
    )
    upsert(
        table,
        change_log_df.where("NOT is_same_record"),
        "cst_id",
        col(CHANGE_TYPE) == "delete",
    )
    return change_log_df.select(*columns, CHANGE_TYPE)


def replace_changed_months(
    table: Table,
    incoming_df: DataFrame,
    partitioning: Partitioning,
    add_audit_columns: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite the month partitions that differ from ``incoming_df`` and return the change counts.

    ``add_audit_columns`` receives the new and old rows of those partitions and adds the columns
    missing from ``incoming_df``.
    """
    diff_df = materialize(
        changes_by_group(
            table.read(), incoming_df, partitioning.value.alias(partitioning.name)
        )
    )
    changed_months = [
        row[partitioning.name]
        for row in diff_df.where("added_rows + removed_rows > 0").collect()
    ]
    if changed_months:
        old_df = table.read_partitions(partitioning, changed_months)
        new_df = add_audit_columns(
            incoming_df.where(isin_null_safe(partitioning.value, changed_months)),
            old_df,
        )
        table.replace_partitions(new_df, partitioning, changed_months)
    return diff_df


def refresh_sales_months(warehouse: Warehouse, extract: DataFrame) -> DataFrame:
    """Refresh silver sales from a full raw extract, overwriting only the changed month partitions.

    Order lines have no primary key, so each changed month is replaced in full and gets a single
    load timestamp. Returns the change counts and resulting totals per month. ``extract`` is read
    twice, so pass a persisted table.
    """
    table = get_or_create_silver_table(warehouse, SALES)
    partitioning = sales_month_partitioning()
    month = partitioning.value.alias(partitioning.name)
    diff_df = replace_changed_months(
        table,
        silver.silver_sales(extract),
        partitioning,
        lambda df, _: to_storage_schema(SALES, df),
    )

    count_cols = ["old_rows", "new_rows", "added_rows", "removed_rows"]
    return (
        table.read()
        .select(month, lit(1).alias("new_rows"), "sls_sales")
        .unionByName(diff_df, allowMissingColumns=True)
        .groupBy(partitioning.name)
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in count_cols],
            expr("sum(added_rows + removed_rows) > 0 AS rewritten"),
            total_or_zero("sls_sales").alias("total_sales"),
        )
    )


def merge_product_versions(
    warehouse: Warehouse, versions_df: DataFrame, batch_id: str
) -> DataFrame:
    """Merge new raw versions into silver products and close superseded ones (SCD Type 2).

    History is recomputed only for the products in ``versions_df``, and a late-arriving version may
    fall between two existing ones. Each row retains its raw record, used for ordering in later
    merges, and the IDs of the batches that inserted and closed it. A ``batch_id`` already in the
    table is not reapplied. Returns the history with each row's change type for this batch.
    """
    table = get_or_create_silver_table(warehouse, PRODUCTS)
    lineage = {
        INSERTED_BY: lit(batch_id),
        CLOSED_BY: lit(None).cast("string"),
        "prd_end_dt": lit(None).cast("date"),
    }
    existing_df = table.read(hidden=True)
    if existing_df.where(col(INSERTED_BY) == batch_id).isEmpty():
        keys_df = materialize(versions_df.select("prd_key").distinct())
        affected_df = filter_by_keys(
            existing_df, keys_df, _RAW_PRODUCT_KEY, "left_semi"
        )
        incoming_df = silver.add_load_timestamp(
            versions_df.withColumns(lineage), utc_now()
        )
        combined_df = affected_df.select(
            f"{RAW}.*", LOAD_TIME_COLUMN, *lineage
        ).unionByName(incoming_df)
        upsert(
            table,
            materialize(_build_product_history(combined_df, batch_id)),
            _RAW_PRODUCT_KEY,
        )

    change_type = (
        when(col(INSERTED_BY) == batch_id, "insert")
        .when(col(CLOSED_BY) == batch_id, "close")
        .otherwise("keep")
    )
    history_df = table.read(hidden=True)
    return history_df.select(
        *silver.business_columns(PRODUCTS), change_type.alias(CHANGE_TYPE)
    )


def _build_product_history(versions_df: DataFrame, batch_id: str) -> DataFrame:
    """Build history from all raw versions of each product; ``prd_end_dt`` is the prior end date."""
    is_existing = ~equal_null(INSERTED_BY, lit(batch_id))
    # Tiebreaker for duplicates: existing rows sort first, ending with the previously last one.
    was_last_duplicate = ~equal_null("_old_end", date_sub(to_date("prd_start_dt"), 1))
    with_old_end_df = versions_df.withColumnRenamed("prd_end_dt", "_old_end")
    history_df = silver.derive_product_end_dates(
        with_old_end_df, ~is_existing, was_last_duplicate
    )
    is_newly_closed = is_existing & isnull("_old_end") & isnotnull("prd_end_dt")
    rules = {
        **silver.product_rules(),
        RAW: silver.raw_record(PRODUCTS),
        CLOSED_BY: when(is_newly_closed, batch_id).otherwise(col(CLOSED_BY)),
    }
    return silver.apply_rules(
        history_df, PRODUCTS, rules, LOAD_TIME_COLUMN, RAW, INSERTED_BY, CLOSED_BY
    )


def _merge_groups(
    warehouse: Warehouse, name: str, extract: DataFrame, as_of: date
) -> None:
    """Compare the table with a full extract and replace all rows of each changed key."""
    table = get_or_create_silver_table(warehouse, name)
    key = _GROUP_KEYS[name]
    existing_df = table.read(hidden=True)
    cleansed_df = silver.cleanse_table(name, extract, as_of, hidden=True)
    incoming_df = materialize(to_storage_schema(name, cleansed_df))
    comparable_df = incoming_df.drop(LOAD_TIME_COLUMN, INSERTED_BY, CLOSED_BY)
    diff_df = changes_by_group(existing_df, comparable_df, col(key).alias("key"))
    changed_keys_df = materialize(
        diff_df.where("added_rows + removed_rows > 0").select("key")
    )
    old_df, new_df = (
        filter_by_keys(df, changed_keys_df, key, "left_semi")
        for df in (existing_df, incoming_df)
    )
    changes_df = _preserve_load_times(name, new_df, old_df).withColumn(
        "is_old", lit(False)
    )
    changes_df = changes_df.unionByName(old_df.withColumn("is_old", lit(True)))
    upsert(table, materialize(changes_df), key, deleted=col("is_old"))


def _preserve_load_times(name: str, new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Give each new row the earliest load time of any old rows with the same business values."""
    row_hash = sha2(to_json(struct(*silver.business_columns(name))), 256).alias(
        "values"
    )
    load_times = Lookup(
        materialize(
            old_df.groupBy(row_hash).agg(F.min(LOAD_TIME_COLUMN).alias("since"))
        ),
        "values",
    )
    joined_df = load_times.attach(new_df.select("*", row_hash))
    return joined_df.withColumn(
        LOAD_TIME_COLUMN, coalesce("since", LOAD_TIME_COLUMN)
    ).select(new_df.columns)
