"""Test scratch directories, checkpointing and concurrent job execution."""

from types import SimpleNamespace

import pytest

from farelake.operators.materialize import checkpoint
from farelake.session import (
    get_checkpoint_root,
    run_concurrently,
    create_scratch_folder,
)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_dirs_and_checkpoints_use_shared_root(spark):
    first_dir = create_scratch_folder(spark, "test")
    second_dir = create_scratch_folder(spark, "test")
    assert first_dir != second_dir
    assert get_checkpoint_root(spark) in first_dir
    assert get_checkpoint_root(spark) in spark.sparkContext.getCheckpointDir()
    assert b"ReliableCheckpointRDD" in checkpoint(spark.range(3)).rdd.toDebugString()


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
