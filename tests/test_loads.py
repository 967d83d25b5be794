"""Test the load jobs from CSV ingestion to the gold layer, including failures and restarts."""

import time
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from starkiln import (
    LoadError,
    Warehouse,
    create_layers,
    load_bronze,
    load_silver,
    publish_gold,
    publish_view,
    refresh_warehouse,
    restart_bronze,
    run_analysis,
    run_log,
    run_quality_checks,
)
from starkiln.jobs import bronze, gold
from starkiln.jobs.bronze import QUARANTINE_TABLE, full_refresh, load_summary
from starkiln.jobs.quality import ChecksNotRun
from starkiln.jobs.runs import StepResult, Run, load_layer
from starkiln.jobs.setup import describe_layers, row_counts, unused_folders
from starkiln.jobs.silver import REJECTED_SALES_TABLE
from starkiln.plans.silver import cleanse
from starkiln.queries.star_schema import publish_gold_collated
from starkiln.schemas import (
    CATEGORIES,
    CUSTOMERS,
    LOAD_TIME_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
    SOURCES,
)
from starkiln.sources import catalog
from starkiln.sources.tables import Table
from starkiln.sources.warehouse import AUDIT, BRONZE, GOLD, SILVER
from tests.builders import (
    VALID_DELIVERY,
    TODAY,
    build_bronze_layer,
    create_dataframe,
    make_sales_row,
    write_delivery,
    write_tables,
)
from tests.comparison import sort_rows
from tests.faults import SimulatedCrash, crash_before_commit


def get_step_statuses(log_df) -> list[str]:
    return [
        row.status for row in log_df.where("step_no > 0").orderBy("step_no").collect()
    ]


def test_refresh_runs_end_to_end_and_view_reflects_latest_load(
    named_warehouse, tmp_path
):
    log_df = refresh_warehouse(
        named_warehouse, write_delivery(tmp_path / "first"), TODAY
    )
    assert log_df.where("status = 'loaded' AND seconds > 0").count() == 17 + 3
    view_sql = "SELECT full_name, age, total_sales FROM {gold}.customer_report"
    view_df = publish_view(named_warehouse, "spending", view_sql)
    assert sort_rows(view_df) == [
        ("Ada Ash", 35, Decimal(20)),
        ("Bo Birch", 45, Decimal(31)),
    ]

    second_source_dir = write_delivery(
        tmp_path / "second", **{SALES: VALID_DELIVERY[SALES][:1]}
    )
    refresh_warehouse(named_warehouse, second_source_dir, TODAY)
    assert sort_rows(named_warehouse.query(GOLD, "spending")) == [
        ("Ada Ash", 35, Decimal(20))
    ]
    assert run_log(named_warehouse).count() == 2 * (17 + 3)

    create_layers(named_warehouse)
    assert named_warehouse.query(BRONZE, CUSTOMERS).count() == 2
    create_layers(named_warehouse, reset=True)
    assert [row.row_count for row in row_counts(named_warehouse).collect()] == [0] * 12
    assert describe_layers(named_warehouse).where("layer = 'gold'").isEmpty()
    assert (
        named_warehouse.query(BRONZE, CUSTOMERS).isEmpty()
        and run_log(named_warehouse).isEmpty()
    )
    assert unused_folders(named_warehouse)


def test_error_limit_applies_per_file(warehouse, tmp_path):
    source_dir = write_delivery(
        tmp_path / "delivery", **{LOCATIONS: ["C1,DE", *["torn"] * 10]}
    )
    (tmp_path / "delivery" / f"{LOCATIONS}.2.csv").write_text(
        "header\n" + "torn\n" * 10
    )
    log_entry = (
        load_bronze(warehouse, source_dir).where(f"table_name = '{LOCATIONS}'").first()
    )
    assert (log_entry.status, log_entry.rows_written, log_entry.rows_rejected) == (
        "loaded",
        1,
        20,
    )


def test_failed_and_skipped_tables_keep_existing_rows_until_restart(
    warehouse, tmp_path
):
    load_bronze(warehouse, write_delivery(tmp_path / "first"))
    overrides = {
        CUSTOMERS: [],
        SALES: [VALID_DELIVERY[SALES][0]] * 3 + ["torn"] * 11,
        LOCATIONS: ["torn"],
    }
    with pytest.raises(LoadError, match="has 11 bad lines; 10 are allowed"):
        load_bronze(warehouse, write_delivery(tmp_path / "second", **overrides))

    log_df = run_log(warehouse).where("source_dir LIKE '%second'")
    assert get_step_statuses(log_df) == [
        "loaded",
        "loaded",
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert log_df.where("error LIKE '%11 bad lines%'").count() == 1
    assert [warehouse.read(BRONZE, table).count() for table in overrides] == [0, 2, 2]

    products_version = warehouse.table(BRONZE, PRODUCTS).version()
    reopened = Warehouse(warehouse.spark, warehouse.location)
    assert (
        get_step_statuses(restart_bronze(reopened, max_errors=None))
        == ["kept"] * 2 + ["loaded"] * 4
    )
    assert reopened.table(BRONZE, PRODUCTS).version() == products_version
    summary = {table: metrics for table, *metrics in load_summary(reopened).collect()}
    assert [summary[table] for table in overrides] == [
        [1, 0, 0, 0],
        [2, 3, 1, 11],
        [2, 0, 0, 1],
    ]


def test_bronze_load_can_restart_after_crash(warehouse, tmp_path):
    source_dir = write_delivery(
        tmp_path / "delivery", **{SALES: [*VALID_DELIVERY[SALES], "torn"]}
    )
    with crash_before_commit(warehouse.table(BRONZE, SALES)), pytest.raises(
        SimulatedCrash
    ):
        load_bronze(warehouse, source_dir)
    reopened = Warehouse(warehouse.spark, warehouse.location)
    assert get_step_statuses(restart_bronze(reopened)) == ["kept"] * 2 + ["loaded"] * 4
    assert reopened.read(BRONZE, SALES).count() == 2
    assert reopened.read(AUDIT, QUARANTINE_TABLE).count() == 1


def test_missing_source_stops_refresh_before_silver(warehouse, tmp_path):
    with pytest.raises(LoadError, match=f"no file for {PRODUCTS}"):
        refresh_warehouse(
            warehouse, write_delivery(tmp_path / "in", **{PRODUCTS: None}), TODAY
        )
    layer_status_df = (
        run_log(warehouse).where("table_name IS NULL").select("layer", "status")
    )
    assert sort_rows(layer_status_df) == [("bronze", "failed")]
    assert warehouse.read(SILVER, CUSTOMERS).isEmpty()


def test_tab_only_lines_count_toward_error_limit(warehouse, tmp_path):
    with pytest.raises(LoadError, match="has 11 bad lines"):
        load_bronze(warehouse, write_delivery(tmp_path / "in", **{SALES: ["\t"] * 11}))
    assert warehouse.read(AUDIT, QUARANTINE_TABLE).count() == 11


def test_missing_first_source_fails_without_scanning_or_writing_bronze(
    warehouse, tmp_path
):
    source_dir = write_delivery(tmp_path / "in", **{CUSTOMERS: None})
    with patch.object(bronze, "read_extract") as mock_read, pytest.raises(
        LoadError, match="no file"
    ):
        load_bronze(warehouse, source_dir)
    assert not mock_read.called and not (tmp_path / "warehouse" / BRONZE).exists()
    assert get_step_statuses(run_log(warehouse)) == ["failed"] + ["skipped"] * 5


def test_step_failure_cancels_later_steps_and_removes_staged_files(spark, warehouse):
    def fail_after_delay() -> StepResult:
        time.sleep(3)
        raise OSError("failed for the test")

    steps = {
        "failing": fail_after_delay,
        "quick": lambda: StepResult(
            [warehouse.table(BRONZE, "quick").draft(spark.range(1))]
        ),
        "endless": lambda: spark.range(10**15, numPartitions=1)
        .selectExpr("max(hash(id))")
        .first(),
    }
    with pytest.raises(LoadError, match="failed for the test"):
        load_layer(warehouse, Run(), BRONZE, steps)
    assert not list(
        Path(warehouse.location.removeprefix("file:"), BRONZE).rglob("*.parquet")
    )


def test_strict_load_rejects_invalid_dates_and_preserves_existing_sales(
    spark, warehouse
):
    accepted_rows = [
        make_sales_row(20230228, 5),
        make_sales_row(0, 5),
        make_sales_row(2023023, 5),
    ]
    load_silver(
        warehouse, TODAY, build_bronze_layer(spark, {SALES: accepted_rows}), strict=True
    )
    overflow_row = ("SO2", "P1", 1, 20230101, 0, 0, 5, 2, 50_000_000)
    invalid_bronze = build_bronze_layer(
        spark,
        {
            SALES: [
                *accepted_rows,
                make_sales_row(20230230, 5),
                make_sales_row(-1234567, 5),
                overflow_row,
            ]
        },
    )
    for run in (Run(), Run()):
        with pytest.raises(LoadError, match="3 lines are at fault"):
            load_silver(warehouse, TODAY, invalid_bronze, run=run, strict=True)
    log_df = run_log(warehouse).where(f"run_id = '{run.run_id}'")
    assert get_step_statuses(log_df) == [
        "loaded",
        "loaded",
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    rejected_df = warehouse.read(AUDIT, REJECTED_SALES_TABLE).select("bad_column")
    assert sort_rows(rejected_df) == [
        ("sls_order_dt",),
        ("sls_order_dt",),
        ("sls_sales",),
    ]
    assert warehouse.read(SILVER, SALES).count() == 3


def test_full_refresh_resolves_columns_by_name_and_rejects_schema_violations(
    spread_spark, tmp_path
):
    table = Table(spread_spark, str(tmp_path))
    columns = {name: SOURCES[CUSTOMERS][name] for name in ("cst_id", "cst_key")}
    schema = "cst_key string, cst_id string"
    full_refresh(
        table,
        create_dataframe(spread_spark, schema, [("x" * 50, "7"), (None, None)]),
        columns,
    )
    for row, column in [(("x" * 51, "7"), "cst_key"), (("x", "seven"), "cst_id")]:
        with pytest.raises(Exception, match=f"{column} has a value that does not fit"):
            full_refresh(table, create_dataframe(spread_spark, schema, [row]), columns)
    assert sort_rows(table.read()) == [(None, None), (7, "x" * 50)]


def test_silver_tables_match_declared_schemas_and_share_load_time(warehouse, tmp_path):
    load_bronze(warehouse, write_delivery(tmp_path / "delivery"))
    load_silver(warehouse, TODAY)
    silver = {table: warehouse.read(SILVER, table) for table in SOURCES}
    assert {table: df.schema for table, df in silver.items()} == SILVER_SCHEMAS
    load_times = {
        row[LOAD_TIME_COLUMN] for df in silver.values() for row in df.collect()
    }
    assert len(load_times) == 1 and None not in load_times

    categories_version = warehouse.table(SILVER, CATEGORIES).version()
    warehouse.table(BRONZE, PRODUCTS).drop()
    with pytest.raises(LoadError, match=f"silver.{PRODUCTS}"):
        load_silver(warehouse, TODAY)
    assert warehouse.table(SILVER, CATEGORIES).version() == categories_version


def test_publish_gold_is_atomic(spark, warehouse, monkeypatch):
    silver = cleanse(
        build_bronze_layer(
            spark, {CUSTOMERS: [(1,)], SALES: [make_sales_row(20200101, 5)]}
        ),
        TODAY,
    )
    monkeypatch.setattr(
        warehouse.table(GOLD, "product_report"), "draft", Mock(side_effect=OSError)
    )
    with pytest.raises(LoadError, match="gold.product_report"):
        publish_gold(warehouse, TODAY, silver)
    assert get_step_statuses(run_log(warehouse)) == ["skipped"] * 4 + ["failed"]
    assert not any(warehouse.table(GOLD, table).exists() for table in gold.GOLD_TABLES)


def test_gold_snapshot_stays_consistent_when_publish_is_interrupted(
    spark, named_warehouse
):
    def publish(amount, *customers):
        tables = {
            CUSTOMERS: customers,
            SALES: [make_sales_row(20200101, amount, customer=2)],
        }
        publish_gold(
            named_warehouse, TODAY, cleanse(build_bronze_layer(spark, tables), TODAY)
        )

    def query_customer_sales():
        from_clause = (
            "FROM {gold}.fact_sales JOIN {gold}.dim_customers USING (customer_key)"
        )
        statement = named_warehouse.resolve(
            f"SELECT first_name, sales_amount {from_clause}"
        )
        return sort_rows(spark.sql(statement))

    ada, bo = (1, "C1", "Ada"), (2, "C2", "Bo")
    publish(5, bo)
    for table in gold.GOLD_TABLES[1:]:
        with crash_before_commit(named_warehouse.table(GOLD, table)), pytest.raises(
            SimulatedCrash
        ):
            publish(7, ada, bo)
        reopened = Warehouse(spark, named_warehouse.location, named_warehouse.name)
        reopened.register()
        sales_by_name_df = gold.published_star(reopened).totals(
            "first_name", sales="sales_amount"
        )
        assert query_customer_sales() == sort_rows(sales_by_name_df) == [("Bo", 5)]

    observed_rows = []
    original_point_at = catalog.ExternalTable.point_at

    def repoint_and_query(*args):
        original_point_at(*args)
        observed_rows.extend(query_customer_sales())

    with patch.object(catalog.ExternalTable, "point_at", repoint_and_query):
        publish(7, ada, bo)
    assert set(observed_rows) == {("Bo", 5)} and query_customer_sales() == [("Bo", 7)]


def test_sql_year_filter_prunes_fact_partitions(spark, named_warehouse):
    sales_rows = [
        make_sales_row(20200101, 5),
        make_sales_row(20210101, 7),
        make_sales_row(0, 9),
    ]
    silver = cleanse(build_bronze_layer(spark, {SALES: sales_rows}), TODAY)
    publish_gold(named_warehouse, TODAY, silver, partition_fact=True)
    table_name = named_warehouse.sql_name(GOLD, "fact_sales")
    sales_2021_df = spark.sql(
        f"SELECT sales_amount FROM {table_name} WHERE order_year = 2021"
    )
    assert sort_rows(sales_2021_df) == [(7,)]
    assert ["order_year=2021" in path for path in sales_2021_df.inputFiles()] == [True]
    assert sort_rows(run_analysis(named_warehouse, "total_sales", TODAY)) == [(21,)]


def test_collated_gold_ignores_case_and_trailing_spaces(spark, named_warehouse):
    tables = {
        CUSTOMERS: [(1, "C1"), (2, "C2")],
        LOCATIONS: [("c-1", "Chile"), ("C-2 ", "CHILE ")],
        PRODUCTS: [(1, "AA-BB-P1", "Tent")],
        SALES: [
            make_sales_row(20200101, 5, 1, "p1 "),
            make_sales_row(20200101, 7, 2, "P1"),
        ],
    }
    silver = cleanse(build_bronze_layer(spark, tables), TODAY)
    publish_gold(named_warehouse, TODAY, silver, collation="UTF8_LCASE_RTRIM")
    (row,) = run_analysis(
        named_warehouse, "quantity_by_country_product", TODAY
    ).collect()
    assert (row.country.strip().lower(), *row[1:]) == ("chile", "Tent", 2)
    assert (
        named_warehouse.query(GOLD, "dim_customers").where("country = 'chile'").count()
        == 2
    )


def test_collated_summary_counts_groups_and_unmatched_rows(spark, tmp_path):
    tables = {
        CUSTOMERS: [(1, "C1", "Ada", "Ash"), (2, "C2", "ADA", "ASH"), (3, "C3")],
        LOCATIONS: [("c-1", "Chile"), ("C-2 ", "CHILE "), (" C-3", "Peru")],
        PRODUCTS: [(1, "AA-BB-P1", "Tent")],
        CATEGORIES: [("aa_bb ", "Camping")],
        SALES: [
            make_sales_row(20200101, 5, 1, "p1 ", "so1"),
            make_sales_row(20200101, 7, 2, " P1", "SO1 "),
        ],
    }
    assert sort_rows(publish_gold_collated(spark, write_tables(tmp_path, tables))) == [
        ("customer_report", 2, 2, None, 12, 1, 2),
        ("dim_customers", 3, 3, None, None, 1, 1),
        ("dim_products", 1, None, 1, None, 1, 0),
        ("fact_sales", 2, 2, 1, 12, 1, 1),
        ("product_report", 2, None, 1, None, 1, 1),
    ]


def test_quality_checks_continue_after_errors_and_persist_results(warehouse, tmp_path):
    load_bronze(warehouse, write_delivery(tmp_path / "delivery"))
    load_silver(warehouse, TODAY, tables=[PRODUCTS, SALES])
    with pytest.raises(
        ChecksNotRun, match="run: check_untrimmed_categories, silver_categories"
    ):
        run_quality_checks(warehouse, TODAY)
    assert sort_rows(warehouse.read(AUDIT, "check_int_dates")) == [(None,)]

    load_silver(warehouse, TODAY, tables=[CATEGORIES])
    results = {
        row.check_name: row.status
        for row in run_quality_checks(warehouse, TODAY).collect()
    }
    assert [name for name, status in results.items() if status == "fail"] == [
        "check_int_dates"
    ]
    assert sorted(results.values()).count("pass") == 7 and len(results) == 12
