"""Test checkpoint and scratch directory resolution and the Spark session helpers."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from eventlens.session import (
    once,
    run_concurrently,
    create_scratch_dir,
    session_settings,
    get_shared_dir,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/checkpoints")
    assert get_shared_dir(spark) == "hdfs:///shared/checkpoints"
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/checkpoints"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, None))


def test_local_mode_falls_back_to_local_dir():
    assert Path(get_shared_dir(make_mock_session("local[2]", None))).is_dir()


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second and first.startswith(get_shared_dir(spark))


def test_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_concurrent_actions_share_memoized_result_and_propagate_errors(spark):
    action = Mock(return_value=7)
    memoized = once(action)
    assert run_concurrently(spark, memoized, lambda: 1, memoized) == [7, 1, 7]
    action.assert_called_once()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, memoized, lambda: 1 / 0)
