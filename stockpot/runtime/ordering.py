"""Ranks and running aggregates that avoid shuffling a whole table or key into a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from stockpot.functions.columns import constant_array
from stockpot.runtime.storage import materialize

# Topic partitions are processed in chunks of 2 ** CHUNK_BITS offsets.
CHUNK_BITS = 16
# Low bits of monotonically_increasing_id() that hold the row number; the rest are the partition ID.
_ROW_BITS = 33


def _rank_and_count(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return the ranked DataFrame and its row count.

    Rows are range-partitioned and numbered within each partition; only partition counts are
    collected. Range boundaries are sampled, so the rows are checkpointed to keep the ranks stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = expr(f"int(shiftright({output_col}, {_ROW_BITS}))")
    counts = dict(numbered_df.groupBy(partition_id).count().collect())
    ordered_counts = [counts.get(i, 0) for i in range(max(counts, default=0))]
    first_ranks = constant_array(accumulate(ordered_counts, initial=1), "bigint")
    rank = get(first_ranks, partition_id) + expr(
        f"{output_col} & {(1 << _ROW_BITS) - 1}"
    )
    return numbered_df.withColumn(output_col, rank), sum(counts.values())


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number in the given order."""
    return _rank_and_count(df, order_by, output_col)[0]


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of ``value_col`` and return the DataFrame and the grand total.

    ``order_by`` must define a strict ordering, with no ties.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    sums = dict(partitioned_df.groupBy("range_no").sum(value_col).collect())
    ordered_sums = [sums.get(i, 0) for i in range(max(sums, default=0))]
    offset = get(
        constant_array(accumulate(ordered_sums, initial=0), "bigint"), "range_no"
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("range_no").orderBy(*order_by)
    ) - col(value_col)
    return partitioned_df.withColumn(output_col, offset + local_sum).drop(
        "range_no"
    ), sum(sums.values())


def collect_rows_at_ranks(
    df: DataFrame,
    order_by: Sequence[Column | str],
    select_ranks: Callable[[int], Sequence[int]],
) -> list[Row]:
    """Collect the rows at the ranks returned by ``select_ranks(row_count)``."""
    ranked_df, row_count = _rank_and_count(df, order_by, "rank")
    ranks = select_ranks(row_count)
    rows_by_rank = {
        row.rank: row for row in ranked_df.filter(col("rank").isin(*ranks)).collect()
    }
    return [rows_by_rank[rank] for rank in ranks if rank in rows_by_rank]


def with_chunk(messages_df: DataFrame, chunk_bits: int) -> DataFrame:
    """Split topic partitions into chunks of at most ``2 ** chunk_bits`` consecutive offsets."""
    return messages_df.withColumn("chunk", shiftright("msg_offset", chunk_bits))


def compute_clock_before_chunks(
    chunked_df: DataFrame, partition_key: Sequence[str], time_col: Column | str
) -> DataFrame:
    """Compute ``clock_before``, the maximum ``time_col`` over a partition's preceding chunks.

    This lets a running maximum over a partition of any size be computed chunk by chunk.
    """
    preceding_window = (
        Window.partitionBy(*partition_key)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_max_df = chunked_df.groupBy(*partition_key, "chunk").agg(
        F.max(time_col).alias("latest")
    )
    return chunk_max_df.select(
        *partition_key,
        "chunk",
        F.max("latest").over(preceding_window).alias("clock_before"),
    )
