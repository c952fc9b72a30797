"""Running statistics over the topic that tolerate out-of-order, duplicate and late messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockpot.functions.columns import truncate_to_minute
from stockpot.models.cleaner import Cleaner
from stockpot.operators.tfidf import compute_doc_frequencies, with_idf
from stockpot.sources.topic import MESSAGE_KEY, decode
from stockpot.streaming.job import StreamJob
from stockpot.streaming.repeats import extract_message_texts, deduplicate_stream
from stockpot.streaming.tables import MergeTable, make_combiner


class ThroughputMonitor(StreamJob):
    """Tracks message, malformed message and byte counts per partition and minute in ``figures``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "partition_no bigint, minute_start timestamp_ntz, messages bigint, "
            "bad_messages bigint, payload_bytes bigint, last_offset bigint"
        )
        combiner = make_combiner(
            ["partition_no", "minute_start"],
            messages="sum",
            bad_messages="sum",
            payload_bytes="sum",
            last_offset="max",
        )
        self.figures = MergeTable(spark, f"{folder}/figures", schema, combiner)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Compute per-message metrics and deduplicate by partition and offset."""
        decoded_df = decode(stream_df, fields=[]).withColumn(
            "minute", truncate_to_minute(col("sent_at"))
        )
        metrics_df = decoded_df.selectExpr(
            *MESSAGE_KEY,
            "minute AS minute_start",
            "1L AS messages",
            "bigint(status = 'bad') AS bad_messages",
            "bigint(coalesce(length(payload), 0)) AS payload_bytes",
            "msg_offset AS last_offset",
        )
        return deduplicate_stream(metrics_df, MESSAGE_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch's metrics into the per-minute totals."""
        self.figures.merge(batch_df, batch_id)


class IdfTracker(StreamJob):
    """Tracks the document frequency of each hash bucket as recipes arrive."""

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner):
        super().__init__(spark, folder)
        self.cleaner = cleaner
        self.frequencies = MergeTable(
            spark,
            f"{folder}/frequencies",
            "bucket int, doc_freq bigint",
            make_combiner(["bucket"], doc_freq="sum"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to messages with ingredient text and deduplicate them."""
        return extract_message_texts(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch's document frequencies into the stored totals."""
        self.frequencies.merge(
            compute_doc_frequencies(self.cleaner.usable(batch_df)), batch_id
        )

    def weights(self) -> DataFrame:
        """Return ``bucket``, ``doc_freq`` and ``idf`` as of the latest micro-batch."""
        return with_idf(self.frequencies.read())
