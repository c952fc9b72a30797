"""Parquet input tables for the named queries, stored as ``<name>.parquet`` in a single folder."""

import math

from pyspark.sql import DataFrame, SparkSession

from stockpot.runtime.storage import get_size_bytes

SCHEMAS = {
    "recipes": (
        "row_id bigint, title string, directions string, link string, source string, ner string, "
        "site string"
    ),
    "recipe_lists": "list_id bigint, title string, ner array<string>",
    "csv_files": "file_name string, content string",
    "topic_messages": (
        "topic string, partition_no bigint, msg_offset bigint, sent_at timestamp_ntz, "
        "msg_key binary, payload binary"
    ),
    "batch_files": "file_name string, content string",
    "api_requests": "request_id bigint, received_at timestamp_ntz, model_id string, body string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "model_specs": (
        "spec_id string, algo string, feature_method string, k int, data_fraction_idx int"
    ),
    "saved_models": (
        "model_name string, is_folder boolean, algo string, feature_method string, k int, "
        "idf array<double>"
    ),
    "model_centres": "model_name string, node_no bigint, parent_no bigint, centre array<double>",
    "model_words": "model_name string, word string, embedding array<float>",
    "stop_words": "word string",
}

_MIN_TASK_BYTES = 32 << 10
_MIN_SPLIT_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_repartitioned(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table with enough partitions to spread expensive per-row work across cores.

    Large tables already have enough input splits and are not shuffled. Small tables have too few
    row groups to use every core and are cheap to repartition.
    """
    df = read_table(spark, folder, table_name)
    size_bytes = get_size_bytes(spark, f"{folder}/{table_name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if size_bytes >= parallelism * _MIN_SPLIT_BYTES or size_bytes <= _MIN_TASK_BYTES:
        return df
    return df.repartition(min(parallelism, math.ceil(size_bytes / _MIN_TASK_BYTES)))
