"""A reproducible shuffle into shards, by a Feistel permutation of global row numbers.

Rows are numbered once, in an order that depends on their content alone. A keyed permutation of
those numbers is the shuffle: shard and slot follow by arithmetic, so another seed or number of
shards needs no new sort. The network permutes a grid just larger than the table, and a number
that lands beyond the table walks on along its cycle (Black and Rogaway, 2002).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from stockpot.functions.columns import let
from stockpot.llm.columns import (
    random_fraction,
    row_key,
    tie_breaker,
    unique_column_name,
)
from stockpot.llm.relational import range_count, with_running_total

FEISTEL_STAGES = 8
ROWS_PER_FILE = 100_000


def _quotient(number: Column, divisor: int) -> Column:
    return call_function("div", number, lit(divisor))


def permute(number: Column, count: int, seed: int = 0) -> Column:
    """Map the numbers from 0 to ``count - 1`` one to one onto themselves, as the seed decides."""
    height = math.isqrt(max(count - 1, 0)) + 1
    width = max(-(-count // height), 1)
    spare = height * width - count

    def stage(value: Column, stage_no: Column) -> Column:
        left = _quotient(value, width)
        right = value % width
        shift = pmod(xxhash64(lit(seed).cast("bigint"), stage_no, right), lit(height))
        return right * height + (left + shift) % height

    def encrypt(value: Column) -> Column:
        return aggregate(lit(list(range(FEISTEL_STAGES))), value, stage)

    def step(value: Column, _: Column) -> Column:
        return when(value < count, value).otherwise(encrypt(value))

    def walk(value: Column) -> Column:
        # A cycle passes each spare cell at most once, so that many steps always lead back.
        steps = sequence(lit(0), lit(spare))
        return when(value < count, value).otherwise(aggregate(steps, value, step))

    return let(encrypt(number.cast("bigint")), walk)


def number_rows(documents: DataFrame) -> DataFrame:
    """Add ``row_no``, gapless from 0, in the order of a hash of ``doc_id`` and ``text``.

    The hash spreads null ids and equal texts evenly. Repeated rows get consecutive numbers.
    """
    lot = unique_column_name(documents, "lot")
    counted = with_running_total(
        documents.withColumn(lot, random_fraction(0, row_key())),
        "row_no",
        lit(1),
        ranges=floor(col(lot) * range_count(documents.sparkSession)),
        order=[lot, tie_breaker(documents)],
        ties_together=False,
    )
    return counted.withColumn("row_no", col("row_no") - 1).drop(lot)


def assign_shard_slots(
    numbered: DataFrame, count: int, shards: int, seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` from ``row_no`` and the table's ``count``, with no shuffle."""
    if shards < 1:
        raise ValueError("There must be at least one shard")
    position = unique_column_name(numbered, "position")
    return (
        numbered.withColumn(position, permute(col("row_no"), count, seed))
        .withColumn("shard", (col(position) % shards).cast("int"))
        .withColumn("slot", _quotient(col(position), shards))
        .drop(position)
    )


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_no``, ``shard`` and ``slot`` to every row, repeated ones included.

    The shards' row counts are at most one apart, and each one's slots are gapless from 0. The
    result depends on the rows and the seed, not on partitioning. ``documents`` is read more than
    once, so it must give the same rows each time.
    """
    return assign_shard_slots(number_rows(documents), documents.count(), shards, seed)


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a new Parquet table of folders ``shard=S/block=B``, each one file in slot order."""
    blocks = sharded.withColumn("block", _quotient(col("slot"), rows_per_file))
    ordered = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    ordered.write.partitionBy("shard", "block").parquet(path)
