"""Test that incremental jobs match a full rebuild, minimize rewrites, and are idempotent."""

import random

import pytest
from pyspark.sql.functions import lit

from starkiln import Warehouse, load_silver, publish_gold
from starkiln.jobs import incremental, stable_keys, upserts
from starkiln.plans.silver import (
    cleanse_table,
    silver_customers,
    silver_products,
    silver_sales,
)
from starkiln.schemas import (
    CUSTOMERS,
    DIM_PRODUCTS,
    LOAD_TIME_COLUMN,
    PRODUCTS,
    SALES,
    SOURCES,
)
from starkiln.sources.tables import Table
from starkiln.sources.warehouse import BRONZE, GOLD, SILVER
from tests.builders import (
    TODAY,
    generate_edge_case_rows,
    build_bronze_layer,
    create_dataframe,
    make_sales_row,
)
from tests.comparison import assert_same_rows, sort_rows
from tests.faults import SimulatedCrash, crash_before_commit


def test_merge_customers_modifies_only_changed_rows(spark, warehouse):
    initial_rows = [(None, "none"), (1, "same"), (2, "before"), (3, "gone")]
    incoming_df = create_dataframe(
        spark, CUSTOMERS, [(None, "none"), (1, "same"), (2, "after"), *[(4, "new")] * 2]
    )
    load_silver(
        warehouse,
        TODAY,
        build_bronze_layer(spark, {CUSTOMERS: initial_rows}),
        tables=[CUSTOMERS],
    )
    table = warehouse.table(SILVER, CUSTOMERS)
    initial_load_time = table.read().first()[LOAD_TIME_COLUMN]

    with crash_before_commit(table), pytest.raises(SimulatedCrash):
        incremental.merge_customers(warehouse, incoming_df)
    change_log_df = incremental.merge_customers(warehouse, incoming_df)
    assert sort_rows(change_log_df.select("cst_id", "cst_key", "change_type")) == [
        (None, "none", "keep"),
        (1, "same", "keep"),
        (2, "after", "update"),
        (3, "gone", "delete"),
        (4, "new", "insert"),
    ]
    assert_same_rows(table.read().drop(LOAD_TIME_COLUMN), silver_customers(incoming_df))
    unchanged_ids = {
        row.cst_id
        for row in table.read().collect()
        if row[LOAD_TIME_COLUMN] == initial_load_time
    }
    assert unchanged_ids == {None, 1}

    merged_version = table.version()
    assert (
        incremental.merge_customers(warehouse, incoming_df)
        .where("change_type <> 'keep'")
        .isEmpty()
    )
    assert table.version() == merged_version


def test_small_upsert_into_large_table_writes_only_changed_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(100_000).selectExpr("id", "0 AS edits"))
    upserts.upsert(
        table, spark.range(0, 90_000, 3000).selectExpr("id", "1 AS edits"), "id"
    )
    assert spark.read.parquet(f"{tmp_path}/data/*").count() == 100_030
    assert sort_rows(table.read().groupBy("edits").count()) == [(0, 99_970), (1, 30)]


def test_compaction_rewrites_base_files_only_for_large_change_sets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "CHANGES_PER_COMPACTION", 2)
    table, expected = Table(spark, str(tmp_path)), dict.fromkeys([None, *range(99)], 0)
    table.replace(create_dataframe(spark, "id bigint, turn int", expected.items()))
    base_files = set(table.read().inputFiles())
    file_states = []
    for batch_no, keys in enumerate(
        [[None, 1, 2], [2, 3], [3, 200], range(40)], start=1
    ):
        changes_df = create_dataframe(
            spark, "id bigint, turn int", [(key, batch_no) for key in keys]
        )
        upserts.upsert(table, changes_df, "id", deleted=lit(batch_no == 2))
        expected |= dict.fromkeys(keys, batch_no)
        assert_same_rows(table.read(), [row for row in expected.items() if row[1] != 2])
        file_states.append(
            (len(table.change_parts()), base_files <= set(table.read().inputFiles()))
        )
    assert file_states == [(1, True), (1, True), (1, True), (0, False)]


def test_merge_silver_matches_full_load_and_preserves_load_times(spark, warehouse):
    initial_rows = {table: generate_edge_case_rows(table, seed=4) for table in SOURCES}
    load_silver(warehouse, TODAY, build_bronze_layer(spark, initial_rows))
    silver_before = {
        table: warehouse.read(SILVER, table).collect() for table in SOURCES
    }
    for table, rows in initial_rows.items():
        incoming_df = create_dataframe(
            spark, table, rows[3:] + generate_edge_case_rows(table, seed=5)[:4]
        )
        warehouse.table(BRONZE, table).replace(incoming_df)
    incremental.merge_silver(warehouse, TODAY)
    for table in SOURCES:
        expected_df = cleanse_table(table, warehouse.read(BRONZE, table), TODAY)
        assert_same_rows(warehouse.layer(SILVER)[table], expected_df)
        existing_rows = {row[:-1] for row in silver_before[table]}
        for row in warehouse.read(SILVER, table).collect():
            assert (
                row[LOAD_TIME_COLUMN] == silver_before[table][0][LOAD_TIME_COLUMN]
            ) == (row[:-1] in existing_rows)

    merged_versions = [warehouse.table(SILVER, table).version() for table in SOURCES]
    incremental.merge_silver(warehouse, TODAY)
    assert [
        warehouse.table(SILVER, table).version() for table in SOURCES
    ] == merged_versions


def test_refresh_sales_months_rewrites_only_changed_partitions(spark, warehouse):
    unchanged = make_sales_row(20240105, 10)
    duplicate = make_sales_row(20240205, 20)
    cancelled = make_sales_row(20240305, 30)
    initial_bronze = build_bronze_layer(
        spark,
        {SALES: [unchanged, duplicate, duplicate, cancelled, make_sales_row(0, 1)]},
    )
    incoming_df = create_dataframe(
        spark,
        SALES,
        [
            unchanged,
            *[duplicate] * 3,
            make_sales_row(20240405, 40),
            make_sales_row(0, 2),
        ],
    )
    load_silver(warehouse, TODAY, initial_bronze, tables=[SALES])
    table = warehouse.table(SILVER, SALES)
    january_files = [path for path in table.read().inputFiles() if "2024-01-01" in path]

    with crash_before_commit(table), pytest.raises(SimulatedCrash):
        incremental.refresh_sales_months(warehouse, incoming_df)
    monthly_summary = sort_rows(
        incremental.refresh_sales_months(warehouse, incoming_df)
    )
    assert [metrics for _, *metrics in monthly_summary] == [
        [1, 1, 1, 1, True, 2],
        [1, 1, 0, 0, False, 10],
        [2, 3, 1, 0, True, 60],
        [1, 0, 0, 1, True, 0],
        [0, 1, 1, 0, True, 40],
    ]
    assert_same_rows(table.read().drop(LOAD_TIME_COLUMN), silver_sales(incoming_df))
    assert january_files and set(january_files) < set(table.read().inputFiles())

    refreshed_version = table.version()
    assert (
        incremental.refresh_sales_months(warehouse, incoming_df)
        .where("rewritten")
        .isEmpty()
    )
    assert table.version() == refreshed_version


def test_out_of_order_product_batches_produce_full_history(spread_spark, tmp_path):
    warehouse = Warehouse(spread_spark, str(tmp_path))
    versions = generate_edge_case_rows(PRODUCTS, seed=2) * 2
    random.Random(0).shuffle(versions)
    for batch_no in range(3):
        batch_df = create_dataframe(spread_spark, PRODUCTS, versions[batch_no::3])
        history_df = incremental.merge_product_versions(
            warehouse, batch_df, f"part {batch_no}"
        )
    expected_df = silver_products(create_dataframe(spread_spark, PRODUCTS, versions))
    assert_same_rows(history_df.drop("change_type"), expected_df)
    assert_same_rows(
        incremental.merge_product_versions(warehouse, batch_df, "part 2"), history_df
    )


def test_new_product_version_closes_only_open_record_among_duplicates(spark, warehouse):
    def make_product_row(key, start_date):
        return (1, key, "Tent", 10, "M", start_date)

    initial_rows = [
        make_product_row("AA-BB-P1", "2020-01-01"),
        make_product_row("AA-BB-P2", None),
    ] * 2
    incoming_df = create_dataframe(
        spark, PRODUCTS, [make_product_row(f"AA-BB-P{n}", "2024-03-01") for n in (1, 2)]
    )
    load_silver(warehouse, TODAY, build_bronze_layer(spark, {PRODUCTS: initial_rows}))
    table = warehouse.table(SILVER, PRODUCTS)
    with crash_before_commit(table), pytest.raises(SimulatedCrash):
        incremental.merge_product_versions(warehouse, incoming_df, "march")
    history_df = incremental.merge_product_versions(warehouse, incoming_df, "march")
    assert sort_rows(
        history_df.selectExpr("prd_key", "change_type", "string(prd_end_dt)")
    ) == [
        ("P1", "close", "2024-02-29"),
        ("P1", "insert", None),
        ("P1", "keep", "2019-12-31"),
        ("P2", "close", "2024-02-29"),
        ("P2", "insert", None),
        ("P2", "keep", None),
    ]
    publish_gold(warehouse, TODAY)
    current_df = warehouse.read(GOLD, DIM_PRODUCTS).selectExpr(
        "product_number", "string(start_date)"
    )
    assert sort_rows(current_df) == [
        ("P1", "2024-03-01"),
        ("P2", None),
        ("P2", "2024-03-01"),
    ]


def test_customer_surrogate_keys_are_stable_and_never_reused(spark, warehouse):
    def assign_customer_keys(delivery_no, *customer_ids):
        customers_df = create_dataframe(spark, CUSTOMERS, zip(customer_ids))
        stable_keys.assign_keys(
            warehouse, stable_keys.CUSTOMER_KEYS, customers_df, delivery_no
        )

    assign_customer_keys(1, 30, 20, 20, None)
    table = stable_keys.CUSTOMER_KEYS.table(warehouse)
    with crash_before_commit(table), pytest.raises(SimulatedCrash):
        assign_customer_keys(2, 20, 40, 10)
    assign_customer_keys(2, 20, 40, 10)
    assert sort_rows(table.read()) == [
        (10, 3, 2, 2),
        (20, 1, 1, 2),
        (30, 2, 1, 1),
        (40, 4, 2, 2),
    ]
    version_before_replay = table.version()
    assign_customer_keys(1, 30, 20)
    assert table.version() == version_before_replay


def test_merge_fact_rewrites_only_where_sales_or_surrogate_keys_change(
    spark, warehouse
):
    sales_rows = [
        make_sales_row(20240105, 10, customer=20),
        make_sales_row(20240205, 10, customer=10),
    ]

    def merge_delivery(delivery_no, *customer_ids):
        tables = {
            CUSTOMERS: list(zip(customer_ids)),
            PRODUCTS: [(1, "AA-BB-P1")],
            SALES: sales_rows,
        }
        stable_keys.merge_fact(
            warehouse, build_bronze_layer(spark, tables), delivery_no
        )
        fact_df = stable_keys.get_or_create_stable_fact(warehouse).read()
        return sort_rows(
            fact_df.selectExpr(
                "month(order_date)", "customer_key", "written_delivery_no"
            )
        )

    assert merge_delivery(1, 20) == [(1, 1, 1), (2, None, 1)]
    with crash_before_commit(
        stable_keys.get_or_create_stable_fact(warehouse)
    ), pytest.raises(SimulatedCrash):
        merge_delivery(2, 10, 20)
    assert merge_delivery(2, 10, 20) == merge_delivery(3, 10) == [(1, 1, 1), (2, 2, 2)]
