"""Base class for streaming jobs, with shared startup and one folder for checkpoints and output."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockpot.runtime.execution import cached
from stockpot.runtime.storage import temporary_checkpoints


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a starting query copies the session.

    Unbounded deduplication state must be stored on disk rather than on the heap. Streaming shuffles
    are not resized at runtime, so the partition count defaults to the cluster's parallelism. State
    partitioning is fixed on first start: set ``spark.sql.shuffle.partitions`` if state will grow.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A job that processes a stream in micro-batches using ``foreachBatch``.

    After a crash, Spark replays the unfinished micro-batch with the same rows and batch ID. Jobs
    write only to idempotent tables that skip committed batch IDs, giving exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations that use Spark-managed state, such as deduplication."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its results.

        ``batch_df`` is cached and can be reused. Temporary checkpoints last until the batch ends.
        """

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        With a trigger ``interval`` such as '30 seconds', the query runs until stopped. Otherwise
        it processes all available data and terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._deliver)
            .trigger(**trigger)
        )
        with _stream_defaults(stream_df.sparkSession):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all new data since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_checkpoints(self.spark), cached(batch_df):
            # Spark commits its state only if every row is read, which a replayed batch would skip.
            batch_df.count()
            self.process(batch_df, batch_id)
