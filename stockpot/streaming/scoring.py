"""Streaming jobs that score requests and incoming recipes and maintain the result tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from stockpot.models.model import ClusterModel
from stockpot.operators.labelling import label_text
from stockpot.operators.requests import RESPONSE_SCHEMA, REQUEST_KEY, score_requests
from stockpot.sources.topic import MESSAGE_KEY, decode, is_valid_message
from stockpot.streaming.job import StreamJob
from stockpot.streaming.repeats import extract_message_texts, deduplicate_stream
from stockpot.streaming.tables import AppendTable, MergeTable, make_combiner


class ScoringJob(StreamJob):
    """Base job that applies models, each with its own cleaner. Models are fixed while it runs."""

    def __init__(
        self, spark: SparkSession, folder: str, models: Sequence[ClusterModel]
    ):
        super().__init__(spark, folder)
        self.models = models


class RequestScorer(ScoringJob):
    """Scores or rejects each request exactly once."""

    @property
    def answers(self) -> AppendTable:
        """Response table with one row per request."""
        return AppendTable(self.spark, f"{self.folder}/answers", RESPONSE_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate requests by request key."""
        return deduplicate_stream(stream, REQUEST_KEY)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Score the requests and append the responses."""
        self.answers.append(score_requests(rows, self.models), batch_id)


class TopicLabeller(ScoringJob):
    """Labels each usable message with every model and dead-letters invalid messages."""

    @property
    def labels(self) -> AppendTable:
        """Label table with one row per model and usable message."""
        schema = (
            "model_name string, partition_no bigint, msg_offset bigint, link string, "
            "cluster bigint, distance double"
        )
        return AppendTable(self.spark, f"{self.folder}/labels", schema)

    @property
    def rejected(self) -> AppendTable:
        """Dead-letter table of invalid messages with their raw payloads."""
        schema = "partition_no bigint, msg_offset bigint, sent_at timestamp_ntz, payload binary"
        return AppendTable(self.spark, f"{self.folder}/rejected", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Decode and deduplicate messages, keeping only invalid payloads to reduce shuffle size."""
        decoded = decode(stream, ["link", "ner"]).drop("topic", "msg_key")
        pruned = decoded.withColumn(
            "payload", when(~is_valid_message(), col("payload"))
        )
        return deduplicate_stream(pruned, MESSAGE_KEY)

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Append the labels and the invalid messages to their tables."""
        labels = label_text(rows, self.models, [*MESSAGE_KEY, "link"])
        self.labels.append(labels, batch_id)
        self.rejected.append(rows.filter(~is_valid_message()), batch_id)


class ClusterCounter(ScoringJob):
    """Counts incoming recipes per model, day and cluster."""

    @property
    def counts(self) -> MergeTable:
        """Count table with one row per model, day and cluster."""
        schema = "model_name string, day date, cluster bigint, recipe_count bigint"
        sum_counts = make_combiner(["model_name", "day", "cluster"], recipe_count="sum")
        return MergeTable(self.spark, f"{self.folder}/counts", schema, sum_counts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the deduplicated messages that have ingredient text."""
        return extract_message_texts(stream, "sent_at")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Count each message under the date it was sent, however late it arrives."""
        labels = label_text(rows, self.models, ["sent_at"])
        increments = labels.selectExpr(
            "*", "date(sent_at) AS day", "1L AS recipe_count"
        )
        self.counts.merge(increments, batch_id)


class LinkClusterUpserter(ScoringJob):
    """Upserts the cluster of the latest message for each model and recipe link."""

    @property
    def current(self) -> MergeTable:
        """Current cluster assignments, with one row per model and link."""
        schema = (
            "model_name string, link string, partition_no bigint, msg_offset bigint, "
            "sent_at timestamp_ntz, cluster bigint"
        )
        return MergeTable(
            self.spark, f"{self.folder}/current", schema, _latest_per_link
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Keep messages with a link. Upserts are idempotent, so no deduplication state is kept."""
        with_link = decode(stream, ["link", "ner"]).filter("link != ''")
        return with_link.select(*MESSAGE_KEY, "sent_at", "link", "ner")

    def process(self, rows: DataFrame, batch_id: int) -> None:
        """Label the messages and upsert them by model and link."""
        labels = label_text(rows, self.models, [*MESSAGE_KEY, "sent_at", "link"])
        self.current.merge(labels, batch_id)


def _latest_per_link(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("sent_at", *MESSAGE_KEY, "cluster")).alias("latest")
    return (
        rows.groupBy("link", "model_name")
        .agg(latest)
        .select("model_name", "link", "latest.*")
    )
