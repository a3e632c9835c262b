from unittest.mock import Mock

import pytest

from millrace.execution import cached, materialize
from millrace.workspace import get_job_folder, ensure_shared_folder


def fake_session(master, checkpoint_dir):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = fake_session("yarn", "hdfs:///shared/")
    assert ensure_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_folder(fake_session("yarn", None))


def test_job_folder_is_deterministic_per_source(spark):
    assert (
        get_job_folder(spark, "job", "a")
        == get_job_folder(spark, "job", "a")
        != get_job_folder(spark, "job", "b")
    )
    assert get_job_folder(spark, "job", "a").startswith(ensure_shared_folder(spark))


def test_identical_plans_stay_cached_until_last_context_exits(spark):
    with cached(spark.range(5)) as outer_df:
        with cached(spark.range(5)):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_materialize_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_materialize_coalesces_small_checkpoint_with_many_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    checkpointed_df = materialize(spark.range(1000, numPartitions=5 * parallelism))
    assert (
        checkpointed_df.rdd.getNumPartitions() == 2 * parallelism
        and checkpointed_df.count() == 1000
    )
