"""End-to-end CLI tests, from ingesting a delivery to exporting a report."""

import pytest

from starkiln.cli import main
from starkiln.schemas import CATEGORIES, PRODUCTS, SALES
from tests.builders import VALID_DELIVERY, make_sales_row, write_delivery, write_parquet
from tests.comparison import sort_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args, status=0) -> str:
        common_args = [
            "--warehouse",
            f"{tmp_path}/warehouse",
            "--name",
            "shop",
            "--as-of",
            "2025-01-01",
        ]
        assert main([*common_args, *args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_cli


def test_daily_workflow_end_to_end(spark, run, tmp_path):
    source_dir = write_delivery(
        tmp_path / "delivery", **{SALES: [*VALID_DELIVERY[SALES], "torn"]}
    )
    assert "has 1 bad lines" in run(
        "refresh", source_dir, "--max-errors", "0", status=1
    )
    assert "kept" in run("restart-bronze", "--max-errors", "none")
    run("load-silver")
    run("publish-gold")
    assert "Ada Ash" in run("sql", "SELECT full_name FROM shop_gold.customer_report")

    run("--output", f"{tmp_path}/report", "report", "revenue_by_category")
    assert sort_rows(spark.read.parquet(f"{tmp_path}/report")) == [("Camping", 51)]
    assert "not passed: check_int_dates" in run("check", "--strict", status=1)
    assert "fact_sales" in run("status") and "skipped" in run("log")

    assert "keep" in run("merge-customers") and "false" in run("merge-sales")
    assert "insert" in run("merge-products", f"{source_dir}/{PRODUCTS}.csv", "first")
    (tmp_path / "torn.csv").write_text("header\n" + "\t\n" * 11)
    assert "has 11 bad lines" in run(
        "merge-products", f"{tmp_path}/torn.csv", "torn", status=1
    )
    assert "11" in run(
        "sql", "SELECT count(*) FROM {audit}.rejected_lines WHERE run_id = 'torn'"
    )
    assert "first_delivery_no" in run("assign-keys", "1") and "2020-01-01" in run(
        "merge-fact", "1"
    )

    write_parquet(
        tmp_path / "landing" / "late.parquet", SALES, [make_sales_row(20200101, 49)]
    )
    run("stream", "fact-sales", f"{tmp_path}/landing")
    unused_folders = run("unused-folders")
    assert (
        "/audit/run_log/data/" in unused_folders
        and f"/bronze/{SALES}/data/" not in unused_folders
    )
    assert "100.00" in run("sql", "SELECT sum(sales_amount) FROM {gold}.fact_sales")
    assert "streamed lines" in run("publish-gold", status=1)


def test_streams_csv_into_bronze_and_refreshes_gold(run, tmp_path):
    def write_landing_files(table, lines):
        partition_dir = tmp_path / "landing" / "delivery_no=4" / f"source_table={table}"
        partition_dir.mkdir(parents=True)
        for name in ("morning.csv", "morning.csv.bak"):
            (partition_dir / name).write_text("\n".join(["", *lines]) + "\n")

    for table in VALID_DELIVERY.keys() - {CATEGORIES}:
        write_landing_files(table, [*VALID_DELIVERY[table], "\t"])
    run("stream-csv", f"{tmp_path}/landing")
    assert "SO1" in run(
        "sql", f"SELECT * FROM shop_bronze.{SALES}_feed WHERE delivery_no = 4"
    )
    assert (
        run("sql", "SELECT reason FROM shop_audit.rejected_feed_lines").count(
            "field_count"
        )
        == 5
    )
    assert f"no file for {CATEGORIES}" in run("refresh-from-feed", status=1)

    write_landing_files(CATEGORIES, [])
    run("stream-csv", f"{tmp_path}/landing")
    run("refresh-from-feed")
    assert "51.00" in run("sql", "SELECT sum(total_sales) FROM {gold}.customer_report")


def test_empty_warehouse_fails_with_clear_error_message(run):
    assert "no table is stored" in run("report", "key_metrics", status=1)
    assert "never been loaded" in run("restart-bronze", status=1)
