"""Parquet sink tables that commit each micro-batch of a stream exactly once.

Each micro-batch is written to ``delivery=<batch_id>``. That folder is committed atomically and is
immutable, so a table can be read at any time, even while its stream is running.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from stockpot.runtime import storage
from stockpot.runtime.execution import create_local_df

_PREFIX = "delivery="

Combiner = Callable[[DataFrame], DataFrame]


def delivery_path(folder: str, batch_id: int) -> str:
    """Return the path of a micro-batch's subfolder."""
    return f"{folder}/{_PREFIX}{batch_id}"


def list_deliveries(spark: SparkSession, folder: str) -> list[int]:
    """List the micro-batch IDs in a folder in ascending order."""
    names = [entry.name for entry in storage.list_entries(spark, folder)]
    return sorted(
        int(name.removeprefix(_PREFIX)) for name in names if name.startswith(_PREFIX)
    )


class AppendTable:
    """An append-only table partitioned by micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self._columns = StructType.fromDDL(schema).names

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it has already been committed."""
        path = delivery_path(self.folder, batch_id)
        storage.commit_table(df.selectExpr(*self._columns), path, self.partition_by)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given micro-batches."""
        if batch_ids is None:
            batch_ids = list_deliveries(self.spark, self.folder)
        if not batch_ids:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        df = reader.parquet(
            *[delivery_path(self.folder, batch_id) for batch_id in batch_ids]
        )
        return df.selectExpr(*self._columns)

    def read_latest(self) -> DataFrame:
        """Read the latest micro-batch, if there is one."""
        return self.read(list_deliveries(self.spark, self.folder)[-1:])

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the micro-batch preceding ``batch_id``. The result is empty for batch 0."""
        return self.read([batch_id - 1] if batch_id else [])


class MergeTable:
    """A merge-on-read table with one row per key, into which each micro-batch is upserted.

    ``combine`` reduces any rows of the table to one per key. Parquet cannot be updated in place,
    and a full rewrite for every small batch would get more expensive as the table grows. Instead,
    every second batch is compacted with the previous one, every fourth with the previous three,
    and so on. After n batches, both rewrites per row and parts per read are at most log2(n) + 1.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, combine: Combiner
    ):
        self._parts = AppendTable(spark, folder, schema)
        self._combine = combine

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Merging the same batch again is a no-op."""
        parts_to_compact = sorted(
            set(_live_parts(batch_id - 1)) - set(_live_parts(batch_id))
        )
        existing = self._parts.read(parts_to_compact)
        self._parts.append(
            self._combine(df.select(existing.columns).union(existing)), batch_id
        )

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        latest_batch_id = max(
            list_deliveries(self._parts.spark, self._parts.folder), default=-1
        )
        live_parts = _live_parts(latest_batch_id)
        df = self._parts.read(live_parts)
        return self._combine(df) if len(live_parts) > 1 else df


def _live_parts(batch_id: int) -> list[int]:
    """List the parts that together cover each micro-batch through ``batch_id`` exactly once."""
    parts, count = [], batch_id + 1
    while count:
        parts.append(count - 1)
        count &= count - 1
    return parts


def make_combiner(keys: Sequence[str], **aggregations: str) -> Combiner:
    """Build a combiner that groups by ``keys`` and applies each column's named SQL aggregate."""
    agg_exprs = [
        expr(f"{function}({name}) AS {name}") for name, function in aggregations.items()
    ]
    return lambda df: df.groupBy(*keys).agg(*agg_exprs)
