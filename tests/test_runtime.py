"""Tests for ordering, caching, size checks and storage safeguards."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from stockpot.errors import ConfigurationError, TooLargeError
from stockpot.runtime import storage
from stockpot.runtime.execution import (
    broadcast_if_small,
    cached,
    collect_at_most,
    create_local_df,
)
from stockpot.runtime.ordering import with_rank
from tests.settings import setting


def test_ranks_are_consecutive_across_partitions(spark):
    keys = random.Random(2).sample(range(-(10**15), 10**15), 3000)
    df = create_local_df(spark, [(key,) for key in keys], "key long")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        ranked_df = with_rank(df, ["key"], "rank")
    assert ranked_df.rdd.getNumPartitions() > 1
    assert dict(ranked_df.collect()) == {
        key: rank for rank, key in enumerate(sorted(keys), 1)
    }


def test_replace_table_preserves_data_on_failure_and_rejects_non_table_paths(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    storage.replace_table(spark.range(5), path)
    storage.replace_table(spark.range(2), path)
    # Simulate a write failure.
    with pytest.raises(PySparkException, match="disk full"):
        storage.replace_table(
            spark.range(1).filter("raise_error('disk full') IS NULL"), path
        )
    assert spark.read.parquet(path).count() == 2
    (backup_path,) = (tmp_path / storage.REPLACED_FOLDER).iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 5
    with pytest.raises(ConfigurationError, match="Refusing"):
        storage.replace_table(spark.range(1), str(tmp_path))
    assert Path(path).exists()


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = storage.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    assert storage.new_scratch_path(spark, "test").startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


@pytest.mark.parametrize(("count", "hinted"), [(3, True), (4, False)])
def test_broadcasts_only_small_tables(spark, count, hinted):
    df = broadcast_if_small(spark.range(count), max_rows=3)
    assert df.count() == count
    assert ("broadcast" in df._jdf.queryExecution().analyzed().toString()) == hinted


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError):
        collect_at_most(spark.range(4), 3, "rows")


def test_shared_cache_is_unpersisted_when_last_context_exits(spark):
    with cached(spark.range(77)) as outer_df:
        with cached(spark.range(77)) as inner_df:
            assert inner_df.storageLevel.useMemory
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory
