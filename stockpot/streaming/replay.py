"""Replay stored tables as streams, to backfill a streaming job's output or test a restart.

A replay splits a table into chunks that together contain all of its rows, unchanged. It
yields the same stream once per chunk, after making that chunk available to the source::

    for messages in replay_topic(log):
        job.catch_up(messages)
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, xxhash64

from stockpot.runtime import storage
from stockpot.runtime.execution import broadcast_if_small
from stockpot.sources.topic import RECIPE_TOPIC, FolderTopic, choose_part_count


def replay_topic(
    log: DataFrame, num_chunks: int = 2, topic: str = RECIPE_TOPIC
) -> Iterator[DataFrame]:
    """Replay one topic of a stored log. Each chunk has the next offset range of every partition."""
    spark = log.sparkSession
    messages = log.filter(col("topic") == topic)
    offset_aggs = map(
        expr, ["min(msg_offset) AS low", "max(msg_offset) AS high", "count(*) AS n"]
    )
    offset_ranges = broadcast_if_small(
        messages.groupBy("partition_no").agg(*offset_aggs)
    )
    parts_per_chunk = choose_part_count(
        spark, (offset_ranges.agg(F.sum("n")).first()[0] or 0) // num_chunks
    )
    num_parts = parts_per_chunk * num_chunks
    offset_fraction = "(double(msg_offset) - low) / (double(high) - low + 1)"
    with_part = messages.join(offset_ranges, "partition_no").selectExpr(
        *log.columns,
        f"least(bigint({offset_fraction} * {num_parts}), {num_parts - 1}) AS part",
    )
    folder = storage.new_scratch_path(spark, "replay")
    staged_paths = storage.write_in_parts(with_part, f"{folder}/waiting")
    storage.make_folder(spark, f"{folder}/arrived")
    for chunk_id in range(num_chunks):
        for part in (
            part for part in staged_paths if part // parts_per_chunk == chunk_id
        ):
            storage.move(spark, staged_paths[part], f"{folder}/arrived/{part}")
        yield FolderTopic(f"{folder}/arrived", topic).subscribe(spark)


def _replay_instalments(
    df: DataFrame, chunk_col: Column, num_chunks: int
) -> Iterator[DataFrame]:
    """Stage rows partitioned by chunk, then stream each chunk in size-limited micro-batches."""
    spark = df.sparkSession
    folder = storage.new_scratch_path(spark, "replay")
    with_chunk = df.withColumn("instalment", chunk_col)
    with_chunk.write.partitionBy("instalment").parquet(f"{folder}/waiting")
    storage.make_folder(spark, f"{folder}/arrived")
    reader = spark.readStream.schema(df.schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=FolderTopic.bytes_per_delivery
    )
    for chunk_id in range(num_chunks):
        staged_path = f"{folder}/waiting/instalment={chunk_id}"
        if storage.exists(spark, staged_path):
            storage.move(spark, staged_path, f"{folder}/arrived/{chunk_id}")
        yield reader.parquet(f"{folder}/arrived")


def replay_unordered(
    df: DataFrame, key: str, num_chunks: int = 2
) -> Iterator[DataFrame]:
    """Replay a table in no particular order, hash-partitioned into chunks by ``key``."""
    return _replay_instalments(df, pmod(xxhash64(key), lit(num_chunks)), num_chunks)


def replay_by_time(
    df: DataFrame, event_time: Column, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Replay a table up to each cutoff (inclusive), then the rest. Null timestamps come last."""
    cutoff_cols = (lit(cutoff.isoformat()).cast("timestamp_ntz") for cutoff in cutoffs)
    past_cutoff = (
        coalesce(event_time > cutoff, lit(True)).cast("int") for cutoff in cutoff_cols
    )
    return _replay_instalments(df, sum(past_cutoff, lit(0)), len(cutoffs) + 1)
