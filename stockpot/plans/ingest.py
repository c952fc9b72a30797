"""Queries that ingest and audit records across CSV files, the topic and batch files."""

from pyspark.sql import DataFrame, SparkSession

from stockpot.jobs.transfer import export_batches, publish_csv_table
from stockpot.operators import audits
from stockpot.operators.batching import assign_batches
from stockpot.plans.inputs import read_recipe_messages
from stockpot.runtime.storage import new_scratch_path
from stockpot.sources import batch_files, recipe_csv
from stockpot.sources.files import read_files
from stockpot.sources.records import REQUIRED_FIELDS
from stockpot.sources.tables import read_repartitioned
from stockpot.sources.topic import MESSAGE_KEY, FolderTopic, decode, is_valid_message


def read_recipe_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files into one DataFrame of string fields, using each file's own header."""
    return recipe_csv.extract_recipe_fields(
        recipe_csv.split_raw_records(read_repartitioned(spark, data_dir, "csv_files"))
    )


def publish_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CSV record to a new topic folder and return the decoded messages."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish_csv_table(read_repartitioned(spark, data_dir, "csv_files"), topic)
    return decode(topic.stored_messages(spark)).selectExpr(
        "file_name",
        "record_no",
        "topic",
        "string(payload) AS payload",
        *REQUIRED_FIELDS
    )


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and deduplicate the recipe topic's messages, marking each 'good' or 'bad'."""
    decoded_df = decode(read_recipe_messages(spark, data_dir))
    return decoded_df.select(
        *MESSAGE_KEY, "sent_at", "status", *REQUIRED_FIELDS
    ).distinct()


def bad_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed messages with the failure reason, so they can be traced to their producers."""
    return audits.find_malformed_messages(read_recipe_messages(spark, data_dir))


def count_or_time_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid message to a batch that closes at 100 records or after 30 seconds."""
    valid_df = decode(read_recipe_messages(spark, data_dir), fields=[]).filter(
        is_valid_message()
    )
    return assign_batches(valid_df).select(*MESSAGE_KEY, "batch_index", "close_reason")


def batch_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batching latency and the number of pending records per partition."""
    valid_df = decode(read_recipe_messages(spark, data_dir), fields=[]).filter(
        is_valid_message()
    )
    return audits.measure_batch_latency(assign_batches(valid_df))


def export_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recipes as batch files of 100 records, then read back and summarize each file."""
    folder = new_scratch_path(spark, "backfill")
    written_df = export_batches(read_repartitioned(spark, data_dir, "recipes"), folder)
    file_stats_df = batch_files.parse_files(
        read_files(spark, folder), ["ner"]
    ).selectExpr(
        "file_name",
        "size(records) AS records",
        "size(filter(records.NER, ner -> ner IS NULL)) AS null_ner",
        "aggregate(records.NER, 0L, (total, ner) -> total + coalesce(length(ner), 0)) AS ner_chars",
    )
    return written_df.join(file_stats_df, "file_name").drop("file_name")


def read_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all valid batch files and log a warning if any file is broken."""
    return batch_files.read_and_validate(
        read_repartitioned(spark, data_dir, "batch_files")
    ).records


def broken_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and size of each batch file that cannot be parsed."""
    parsed_df = batch_files.parse_files(
        read_repartitioned(spark, data_dir, "batch_files"), ["link"]
    )
    return batch_files.find_broken_files(parsed_df)


def batch_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys of ingested records and check for the five that training requires."""
    return audits.profile_fields(read_repartitioned(spark, data_dir, "batch_files"))


def batch_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batch files with their status, rank, size, close time and index."""
    return audits.build_file_manifest(
        read_repartitioned(spark, data_dir, "batch_files")
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for offset gaps and duplicate, late or malformed messages."""
    return audits.audit_offsets(read_repartitioned(spark, data_dir, "topic_messages"))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the links that were lost or duplicated between the topic and the batch files."""
    files_df = read_repartitioned(spark, data_dir, "batch_files")
    return audits.reconcile(read_recipe_messages(spark, data_dir), files_df)
