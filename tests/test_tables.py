"""Test table storage: writes are atomic, and a writer cleans up only its own folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from starkiln import Warehouse
from starkiln.session import get_checkpoint_dir, run_concurrently
from starkiln.sources.folders import Folder, create_scratch_folder
from starkiln.sources.tables import RETENTION_SETTING, Partitioning, Table
from starkiln.sources.warehouse import GOLD


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def get_input_files(table: Table) -> set[str]:
    return set(table.read().inputFiles())


def partition_by_tens() -> Partitioning:
    return Partitioning("tens", "bigint", expr("nullif(id div 10, 0)"))


def test_failed_write_and_uncommitted_draft_leave_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('broken')) AS id")
        )
    draft = table.draft(spark.range(5))
    assert (ids(table.read()), draft.read().count()) == ([0, 1, 2], 5)
    draft.commit()
    assert Table(spark, str(tmp_path)).read().count() == 5


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, str(tmp_path)).read()


def test_append_overwrites_part_with_same_name(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    for part_name, start_id in [("a", 10), ("b", 20), ("a", 30)]:
        table.append(spark.range(start_id, start_id + 1), part_name)
    assert ids(table.read()) == [0, 1, 20, 30]
    table.merge_parts(["a", "b"])
    assert (ids(table.read()), len(table.version().folders)) == ([0, 1, 20, 30], 2)
    assert table.version().mark == "a"


def test_replace_partitions_preserves_files_of_other_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(0, 40, 5), partition_by_tens())
    untouched_files = {path for path in get_input_files(table) if "tens=3" in path}
    table.replace_partitions(spark.range(1, 12, 10), partition_by_tens(), [None, 1, 2])
    assert ids(table.read()) == [1, 11, 30, 35]
    assert untouched_files and untouched_files < get_input_files(table)
    assert (
        set(table.read_partitions(partition_by_tens(), [3, 9]).inputFiles())
        == untouched_files
    )
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        table.replace_partitions(spark.range(30, 31), partition_by_tens(), [1])


def test_replace_partitions_rejects_mismatched_partitioning(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(0, 30, 10))
    with pytest.raises(ValueError, match="not stored by tens"):
        table.replace_partitions(spark.range(15, 16), partition_by_tens(), [1])
    assert ids(table.read()) == [0, 10, 20]


def test_snapshot_remains_readable_after_later_commits(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()
    for num_rows in range(10):
        table.replace(spark.range(num_rows, numPartitions=1))
    assert ids(snapshot_df) == [0, 1, 2]


def test_writer_removes_only_own_folders_after_retention_period(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1))
    (other_writer_folder,) = (tmp_path / "data").iterdir()
    session = spark.newSession()
    session.conf.set(RETENTION_SETTING, "0")
    table = Table(session, str(tmp_path))
    for num_rows in range(4):
        table.replace(spark.range(num_rows))
    table.drop()
    assert list(other_writer_folder.glob("*.parquet")) and not table.exists()
    assert (
        str(other_writer_folder) in table.unused_folders()
        and len(table.unused_folders()) == 2
    )


def test_catalog_table_reflects_every_write_operation(spark, named_warehouse):
    table = named_warehouse.table(GOLD, "numbers")

    def replace_partitions(df, *partition_values):
        table.replace_partitions(df, partition_by_tens(), partition_values)

    steps = [
        (lambda: table.create(spark.range(0).schema), []),
        (lambda: table.replace(spark.range(2)), [0, 1]),
        (lambda: table.replace(spark.range(1)), [0]),
        (lambda: table.append(spark.range(10, 11), "it's new"), [0, 10]),
        (lambda: table.append(spark.range(20, 21), "newer"), [0, 10, 20]),
        (
            lambda: table.append_changes(spark.range(10, 12), "id", col("id") == 10),
            [0, 11, 20],
        ),
        (
            lambda: table.append_changes(spark.range(10, 12), "id", col("id") == 11),
            [0, 10, 20],
        ),
        (lambda: table.merge_parts(table.change_parts()), [0, 10, 20]),
        (lambda: table.replace(table.read(), partition_by_tens()), [0, 10, 20]),
        (lambda: replace_partitions(spark.range(15, 16), 1), [0, 15, 20]),
        (lambda: replace_partitions(spark.range(5, 36, 30), None, 2, 3), [5, 15, 35]),
        (lambda: replace_partitions(spark.range(0), None), [15, 35]),
        (lambda: replace_partitions(spark.range(0), 1, 3), []),
        (lambda: table.replace(spark.range(7, 8)), [7]),
    ]
    for apply_change, expected in steps:
        apply_change()
        assert (
            ids(spark.sql(f"SELECT id FROM {table.sql_name}"))
            == ids(table.read())
            == expected
        )


def test_stored_tables_can_be_registered_in_another_catalog(spark, warehouse):
    warehouse.table(GOLD, "numbers").replace(spark.range(30), partition_by_tens())
    reopened = Warehouse(spark, warehouse.location, name="reopened")
    reopened.register()
    assert ids(spark.sql("FROM reopened_gold.numbers SELECT id WHERE tens = 2")) == [
        *range(20, 30)
    ]


def test_conflicting_managed_table_is_not_dropped(spark, named_warehouse):
    table = named_warehouse.table(GOLD, "numbers")
    spark.range(3).write.saveAsTable(table.sql_name)
    with pytest.raises(ValueError, match="is taken"):
        table.replace(spark.range(1).toDF("other"))
    assert spark.table(table.sql_name).columns == ["id"]


def test_latest_version_is_resolved_after_each_commit(spark, tmp_path):
    writer = Table(spark, str(tmp_path))
    reader = Table(spark, str(tmp_path))
    for expected in range(1, 20):
        writer.drop()
        assert (
            Table(spark, str(tmp_path)).version().number
            == reader.version().number
            == expected
        )


def test_warehouse_rejects_unsafe_sql_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="letters, digits"):
        Warehouse(spark, str(tmp_path), name="two words")


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(create_scratch_folder(spark).removeprefix("file:")).is_relative_to(
        checkpoint_dir
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "sales")
    results = run_concurrently(
        spark, [lambda: sc.getLocalProperty("team"), spark.range(3).count]
    )
    assert results == ["sales", 3]
