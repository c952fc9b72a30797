"""Skew-resistant joins and running totals that stay parallel when one key dominates the table."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from stockpot.llm.columns import unique_column_name
from stockpot.runtime.storage import materialize

MAX_BROADCAST_BYTES = 32 << 20
# In a shuffle join, each salted key holds at most about 1 / SALT_BUCKETS of the rows.
SALT_BUCKETS = 4096
_RANGES_PER_TASK = 16


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a DataFrame is small enough to broadcast, based on its size as JSON."""
    total_bytes = F.sum(octet_length(to_json(struct("*"))))
    return (df.agg(total_bytes).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it fits within ``max_bytes``."""
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df, max_bytes) else df


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: Column | str,
    max_bytes: int = MAX_BROADCAST_BYTES,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per ``join_key``.

    A small lookup table is broadcast. Otherwise, its hot keys are replicated across a number of
    salts proportional to their row count in ``df``, whose rows are salted by hashing ``salt_by``.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df, max_bytes):
        return df.join(broadcast(lookup_df), join_key, how)
    salt_col = unique_column_name(df.join(lookup_df, join_key), "salt")
    key_counts = materialize(df.groupBy(join_key).agg(count("*").alias(salt_col)))
    salts_per_key = ceil(
        col(salt_col) * SALT_BUCKETS / key_counts.agg(F.sum(salt_col)).scalar()
    )
    hot_keys = broadcast_if_small(
        key_counts.withColumn(salt_col, salts_per_key).filter(col(salt_col) > 1)
    )
    n_salts = coalesce(salt_col, lit(1))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated = lookup_df.join(hot_keys, join_key, "left").withColumn(
        salt_col, all_salts
    )
    salted = df.join(hot_keys, join_key, "left").withColumn(
        salt_col, pmod(xxhash64(salt_by), n_salts)
    )
    return salted.join(replicated, [join_key, salt_col], how).drop(salt_col)


def range_count(spark: SparkSession) -> int:
    """Return the number of ranges ``with_running_total`` needs to balance its shuffle tasks."""
    return _RANGES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    *,
    ranges: Column,
    order: Sequence[Column | str],
    ties_together: bool = True,
    until: int | None = None,
) -> DataFrame:
    """Add an inclusive running total of ``amount``, using a range-partitioned sort.

    ``ranges`` numbers contiguous ranges of the sort order. Each range is sorted independently and
    offset by the total of the preceding ranges. The range is a function of the row, so no sampling
    is needed and a retried task produces the same totals.

    Rows that tie in ``order`` all get the total through the last tied row, unless ``ties_together``
    is false. If ``until`` is set, rows whose total exceeds it are dropped.
    """
    range_col = unique_column_name(df, "range_no")
    offset_col = unique_column_name(df, "total_before")
    bucketed = df.withColumn(range_col, ranges)
    offset_window = Window.orderBy(range_col)
    range_offsets = (
        bucketed.groupBy(range_col)
        .agg(F.sum(amount).alias(offset_col))
        .withColumn(offset_col, F.sum(offset_col).over(offset_window) - col(offset_col))
    )
    if until is not None:
        range_offsets = range_offsets.filter(col(offset_col) <= until)
    range_window = Window.partitionBy(range_col).orderBy(*order)
    if not ties_together:
        range_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    result = (
        bucketed.join(broadcast_if_small(range_offsets), range_col)
        .withColumn(output_col, col(offset_col) + F.sum(amount).over(range_window))
        .drop(range_col, offset_col)
    )
    return result if until is None else result.filter(col(output_col) <= until)
