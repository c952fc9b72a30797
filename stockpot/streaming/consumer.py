"""Consume the topic into a landing table or JSON batch files.

Both jobs rely on the topic's guarantee that each partition is delivered in offset order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, shiftright, when

from stockpot.functions.file_names import batch_file_name, batch_relative_path
from stockpot.functions.json_text import unescape_non_ascii
from stockpot.operators.batching import ASSIGNMENT_FIELDS, BatchLimits, assign_batches
from stockpot.runtime.execution import broadcast_if_small
from stockpot.runtime.storage import materialize
from stockpot.sources.batch_files import aggregate_json_array
from stockpot.sources.files import write_files_lazily
from stockpot.sources.records import REQUIRED_FIELDS
from stockpot.sources.topic import MESSAGE_KEY, decode, is_valid_message
from stockpot.streaming.job import StreamJob
from stockpot.streaming.tables import AppendTable

_MESSAGE_FIELDS = (
    "partition_no bigint, msg_offset bigint, sent_at timestamp_ntz, payload binary"
)
_PROGRESS_SCHEMA = (
    f"partition_no bigint, last_offset bigint, last_good struct<{ASSIGNMENT_FIELDS}>"
)
_PENDING_SCHEMA = (
    "partition_no bigint, msg_offset bigint, payload binary, batch_index bigint, "
    "close_reason string, clock timestamp_ntz"
)
_WRITTEN_SCHEMA = (
    "partition_no bigint, batch_index bigint, file_name string, records int, "
    "first_offset bigint, last_offset bigint, close_reason string"
)
# Range join binning: match a message only to batches overlapping its 2 ** _CELL_BITS offset bin.
_CELL_BITS = 9
_MAX_BROADCAST_SPANS = 1_000_000


class TopicIngestor(StreamJob):
    """Appends each decoded message to ``landed`` exactly once, with its batch assignment.

    Malformed messages are quarantined under ``status=bad`` with their raw payload. The only state
    between micro-batches is one row per partition: its last offset and last valid message's batch.
    """

    fields: tuple[str, ...] = REQUIRED_FIELDS

    def __init__(
        self, spark: SparkSession, folder: str, limits: BatchLimits = BatchLimits()
    ):
        super().__init__(spark, folder)
        self.limits = limits
        field_ddls = [f"{field} string" for field in self.fields]
        schema = ", ".join(
            [_MESSAGE_FIELDS, *field_ddls, ASSIGNMENT_FIELDS, "status string"]
        )
        self.landed = AppendTable(spark, f"{folder}/landed", schema, ["status"])
        self.progress = AppendTable(spark, f"{folder}/progress", _PROGRESS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Decode the messages."""
        return decode(stream_df, self.fields)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append messages newer than the stored offsets, then update the progress table."""
        progress_df = self.progress.read_before(batch_id)
        self.landed.append(
            self._new_messages(batch_df, broadcast_if_small(progress_df)), batch_id
        )
        self.progress.append(
            _update_progress(progress_df, self.landed.read([batch_id])), batch_id
        )

    def _new_messages(self, batch_df: DataFrame, progress_df: DataFrame) -> DataFrame:
        new_messages_df = batch_df.join(progress_df, "partition_no", "left").filter(
            "last_offset IS NULL OR msg_offset > last_offset"
        )
        last_valid_df = progress_df.filter("last_good IS NOT NULL").select(
            "partition_no", "last_good.*"
        )
        assignments_df = assign_batches(
            new_messages_df.filter(is_valid_message()), self.limits, last_valid_df
        )
        return new_messages_df.dropDuplicates(MESSAGE_KEY).join(
            assignments_df, MESSAGE_KEY, "left"
        )


def _update_progress(progress_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return each partition's last offset and last valid message as of this micro-batch."""
    assignment_fields = ", ".join(progress_df.schema["last_good"].dataType.names)
    new_progress_df = landed_df.selectExpr(
        "partition_no",
        "msg_offset AS last_offset",
        f"if(status = 'good', struct({assignment_fields}), null) AS last_good",
    )
    return (
        progress_df.unionByName(new_progress_df)
        .groupBy("partition_no")
        .agg(
            expr("max(last_offset) AS last_offset"),
            expr(
                "max_by(last_good, last_offset) FILTER (WHERE last_good IS NOT NULL) AS last_good"
            ),
        )
    )


class BatchFileConsumer(TopicIngestor):
    """Writes each closed batch to ``batch_folder`` as a JSON array file.

    Each partition has its own subfolder, and ``written`` lists the files. A partition's open batch
    is buffered in ``pending`` until a later message closes it. Batch assignment uses only offsets
    and timestamps, so valid payloads are shuffled once, on write, and not stored in ``landed``.
    """

    fields = ()

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_folder: str,
        limits: BatchLimits = BatchLimits(),
    ):
        super().__init__(spark, folder, limits)
        self.batch_folder = batch_folder
        self.pending = AppendTable(spark, f"{folder}/pending", _PENDING_SCHEMA)
        self.written = AppendTable(spark, f"{folder}/written", _WRITTEN_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest the messages, write closed batches to files and buffer the open ones."""
        super().process(
            batch_df.withColumn("payload", when(~is_valid_message(), col("payload"))),
            batch_id,
        )
        open_batches_df = broadcast_if_small(
            self.progress.read([batch_id])
            .filter("last_good.close_reason IS NULL")
            .select("partition_no", "last_good.batch_index")
        )
        pending_df = self.pending.read_before(batch_id)
        assigned_df = _with_batches(
            batch_df.filter(is_valid_message()),
            self.landed.read([batch_id]).filter(is_valid_message()),
        )
        unwritten_df = assigned_df.select(pending_df.columns).union(pending_df)
        closed_df = unwritten_df.join(
            open_batches_df, open_batches_df.columns, "left_anti"
        )
        self.written.append(
            write_files_lazily(_build_batch_files(closed_df), self.batch_folder),
            batch_id,
        )
        next_pending_df = unwritten_df.join(open_batches_df, open_batches_df.columns)
        self.pending.append(next_pending_df.dropDuplicates(MESSAGE_KEY), batch_id)

    def export_open_batches(self, folder: str) -> DataFrame:
        """Write the pending records as batch files and return the file listing.

        The batches stay open and are written again on close, so do not export to ``batch_folder``.
        """
        return materialize(
            write_files_lazily(_build_batch_files(self.pending.read_latest()), folder)
        )


def _with_batches(messages_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Range join messages to batches on newly landed offsets, dropping already ingested ones."""
    offset_bin = shiftright("msg_offset", _CELL_BITS).alias("cell")
    offset_ranges_df = landed_df.groupBy("partition_no", offset_bin, "batch_index").agg(
        expr("min(msg_offset) AS low"),
        expr("max(msg_offset) AS high"),
        expr("max(close_reason) AS close_reason"),
        expr("max(clock) AS clock"),
    )
    candidates_df = messages_df.select("*", offset_bin).join(
        broadcast_if_small(offset_ranges_df, _MAX_BROADCAST_SPANS),
        ["partition_no", "cell"],
    )
    return candidates_df.filter("msg_offset BETWEEN low AND high")


def _build_batch_files(messages_df: DataFrame) -> DataFrame:
    """Aggregate each batch's distinct messages into a file name and content. Batches are small."""
    batches_df = messages_df.groupBy("partition_no", "batch_index").agg(
        aggregate_json_array("msg_offset", unescape_non_ascii("payload")).alias(
            "content"
        ),
        expr("size(collect_set(msg_offset)) AS records"),
        expr("min(msg_offset) AS first_offset"),
        expr("max(msg_offset) AS last_offset"),
        expr("max(close_reason) AS close_reason"),
        expr("max(clock) AS closed_at"),
    )
    batch_index = col("batch_index")
    relative_path = batch_relative_path(
        batch_file_name(col("closed_at"), batch_index), batch_index
    )
    return batches_df.withColumn(
        "file_name", format_string("partition_%d/%s", "partition_no", relative_path)
    )
