"""Tests for shared scratch space and concurrent jobs."""

from types import SimpleNamespace

import pytest

from tests.support import assert_rows_equal
from tillhouse.session import (
    SHARED_FOLDER_SETTING,
    materialize,
    run_concurrently,
    get_shared_folder,
)


def test_materialize_truncates_lineage_by_writing_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
