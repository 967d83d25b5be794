"""Test the lifecycle and cleanup of scratch folders."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starkiln.sources.folders import ScratchFolder, scratch_scope, truncate_lineage


def test_scope_removes_own_folders_and_preserves_result(spark):
    result_folder = ScratchFolder(spark)
    with scratch_scope():
        outer_folder = ScratchFolder(spark)
        with scratch_scope():
            inner_folder = ScratchFolder(spark)
        assert outer_folder.has(".") and not inner_folder.has(".")
        df = result_folder.store(truncate_lineage(spark.range(5)))
    assert not outer_folder.has(".")
    assert df.count() == 5


def test_failed_scope_removes_only_current_thread_folders(spark):
    with pytest.raises(
        ZeroDivisionError
    ), scratch_scope(), ThreadPoolExecutor() as pool:
        own_folder = ScratchFolder(spark)
        worker_folder = pool.submit(ScratchFolder, spark).result()
        raise ZeroDivisionError
    assert worker_folder.has(".") and not own_folder.has(".")
