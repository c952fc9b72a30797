"""Data quality checks for the topic and the batch folder, and reconciliation between them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest

from stockpot.functions.columns import with_pushdown_barrier, to_micros
from stockpot.functions.file_names import is_batch_file, parse_batch_file_name
from stockpot.functions.json_text import describe_objects
from stockpot.operators.batching import BatchLimits
from stockpot.runtime.execution import create_local_df
from stockpot.runtime.ordering import (
    CHUNK_BITS,
    compute_clock_before_chunks,
    with_chunk,
    with_rank,
)
from stockpot.runtime.storage import materialize
from stockpot.sources.batch_files import listed_files, parse_files, read_records
from stockpot.sources.records import REQUIRED_FIELDS, get_field_keys
from stockpot.sources.topic import MESSAGE_KEY, decode, is_valid_message

_PARTITION_KEY = ["topic", "partition_no"]


def audit_offsets(messages: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Count distinct, duplicate, missing, late and malformed messages per topic partition.

    A message is late if one with a smaller offset was sent after it. Detecting this requires a
    running maximum, which is computed per offset chunk so that no task reads a whole partition.
    """
    chunked = with_chunk(messages, chunk_bits)
    chunk_key = [*_PARTITION_KEY, "chunk"]
    deduplicated = (
        decode(chunked, fields=[])
        .groupBy(*chunk_key, "msg_offset", "sent_at", expr("status = 'bad' AS bad"))
        .agg(count("*").alias("deliveries"))
    )
    preceding_window = (
        Window.partitionBy(*chunk_key)
        .orderBy("msg_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_clocks = compute_clock_before_chunks(chunked, _PARTITION_KEY, "sent_at")
    with_clock = deduplicated.join(prior_clocks, chunk_key).withColumn(
        "clock", greatest("clock_before", F.max("sent_at").over(preceding_window))
    )
    return with_clock.groupBy(*_PARTITION_KEY).agg(
        expr("count(*) AS messages"),
        expr("sum(deliveries - 1) AS repeated_deliveries"),
        expr("min(msg_offset) AS first_offset"),
        expr("max(msg_offset) + 1 AS next_offset"),
        expr("max(msg_offset) + 1 - min(msg_offset) - count(*) AS missing_offsets"),
        expr("count_if(sent_at < clock) AS late_messages"),
        expr("count_if(bad) AS bad_messages"),
    )


def find_malformed_messages(messages: DataFrame) -> DataFrame:
    """Return the distinct malformed messages with their ``problem`` and payload size."""
    problem_expr = r"""CASE
        WHEN coalesce(length(payload), 0) = 0 THEN 'empty'
        WHEN NOT is_valid_utf8(string(payload)) THEN 'not_utf8'
        WHEN string(payload) RLIKE r'^\s*\{' THEN 'damaged_object'
        ELSE 'not_an_object'
    END"""
    malformed = decode(messages, fields=[]).filter(~is_valid_message())
    size_expr = "coalesce(length(payload), 0) AS payload_bytes"
    return malformed.selectExpr(
        *MESSAGE_KEY, "sent_at", f"{problem_expr} AS problem", size_expr
    ).distinct()


def measure_batch_latency(
    assigned: DataFrame, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Measure how long messages wait for their batch to close, using each partition's clock.

    A batch only closes when a message arrives, so idle periods can push the wait past the time
    limit. ``overdue_batches`` counts the batches whose first message waited over twice that limit.
    """
    batches = (
        assigned.withColumn(
            "seconds", to_micros(col("clock")).cast("decimal(20)") / 1_000_000
        )
        .groupBy("partition_no", "batch_index")
        .agg(
            expr("count(close_reason) = 1 AS closed"),
            expr("count(*) AS records"),
            expr("double(max(seconds) - min(seconds)) AS longest"),
            expr("double(max(seconds) - avg(seconds)) AS mean"),
        )
    )
    mean_wait = (
        "sum(mean * records) FILTER (WHERE closed) / sum(records) FILTER (WHERE closed)"
    )
    return batches.groupBy("partition_no").agg(
        expr("count_if(closed) AS closed_batches"),
        expr(f"count_if(closed AND longest > {2 * limits.seconds}) AS overdue_batches"),
        expr("sum(if(closed, 0, records)) AS pending_records"),
        expr(f"{mean_wait} AS mean_wait_seconds"),
        expr("max(longest) FILTER (WHERE closed) AS max_wait_seconds"),
    )


def reconcile(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Find links whose counts differ between the topic and the batch files.

    Both sides are unioned and aggregated rather than joined, so a hot key causes no join skew.
    """
    published = decode(messages, ["link"]).select(*MESSAGE_KEY, "link").distinct()
    occurrences = published.selectExpr("link", "true AS on_topic").unionByName(
        read_records(files, ["link"]).selectExpr("link", "false AS on_topic")
    )
    finding_expr = """CASE
        WHEN landed = 0 THEN 'lost'
        WHEN published = 0 THEN 'unpublished'
        WHEN landed < published THEN 'short'
        ELSE 'repeated'
    END"""
    return (
        occurrences.filter("link != ''")
        .groupBy("link")
        .agg(
            expr("count_if(on_topic) AS published"),
            expr("count_if(NOT on_topic) AS landed"),
        )
        .filter("published != landed")
        .withColumn("finding", expr(finding_expr))
    )


def build_file_manifest(files: DataFrame) -> DataFrame:
    """List every file with its status, rank among batch files and parsed file name metadata."""
    record_counts = parse_files(files, ["link"]).selectExpr(
        "file_name", "array_size(records) AS records"
    )
    ranks = with_rank(
        listed_files(files).select("file_name"), ["file_name"], "file_rank"
    )
    batch_files = ranks.join(record_counts, "file_name").selectExpr(
        "file_name",
        "if(records IS NULL, 'broken', 'sound') AS status",
        "file_rank",
        "records",
    )
    ignored_files = files.filter(~is_batch_file(col("file_name"))).selectExpr(
        "file_name", "'ignored' AS status"
    )
    return (
        batch_files.unionByName(ignored_files, allowMissingColumns=True)
        .withColumn(
            "name", with_pushdown_barrier(parse_batch_file_name(col("file_name")))
        )
        .select(*batch_files.columns, "name.closed_at", "name.batch_index")
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Count files, records and value types for every observed or required field."""
    required_keys = get_field_keys(REQUIRED_FIELDS)
    # Append a null sentinel field to every record so the same aggregation also counts records.
    occurrences = (
        listed_files(files)
        .select("file_name", explode(describe_objects("content")).alias("fields"))
        .selectExpr("file_name", "inline(array_append(fields, null))")
    )
    value_kinds = {f"{kind}_values": kind for kind in ("string", "null", "other")}
    per_file = occurrences.groupBy("file_name", "field").agg(
        count("*").alias("records"),
        *[
            expr(f"count_if(kind = '{kind}') AS {name}")
            for name, kind in value_kinds.items()
        ],
    )
    required_fields = create_local_df(
        files.sparkSession, [(key,) for key in required_keys], "field string"
    )
    totals = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ["records", *value_kinds]
    ]
    profile = materialize(
        per_file.unionByName(required_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(count("file_name").alias("files"), *totals)
    )
    total_records = profile.select(F.max("records")).scalar()
    return profile.filter("field IS NOT NULL").select(
        "field",
        col("field").isin(*required_keys).alias("required"),
        "files",
        "records",
        (total_records - col("records")).alias("missing_records"),
        *value_kinds,
    )
