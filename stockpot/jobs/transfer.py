"""Bulk transfer jobs: publish CSV files to a topic and export a table to batch files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, to_json

from stockpot.functions.file_names import backfill_file_name, batch_relative_path
from stockpot.operators.batching import BatchLimits
from stockpot.runtime.ordering import with_rank
from stockpot.runtime.storage import materialize
from stockpot.sources import recipe_csv
from stockpot.sources.batch_files import aggregate_json_array
from stockpot.sources.files import Paths, write_files_lazily
from stockpot.sources.records import FIELD_TO_KEY
from stockpot.sources.topic import Topic


def publish_csv_table(files: DataFrame, topic: Topic) -> None:
    """Publish each CSV record in a ``(file_name, content)`` DataFrame as a JSON message."""
    topic.publish(recipe_csv.encode_json_messages(recipe_csv.split_raw_records(files)))


def publish_csv_files(spark: SparkSession, paths: Paths, topic: Topic) -> None:
    """Publish each record of the CSV files at the given paths as a JSON message."""
    topic.publish(
        recipe_csv.encode_json_messages(recipe_csv.read_raw_records(spark, paths))
    )


def export_batches(
    recipes: DataFrame, folder: str, batch_size: int = BatchLimits.size
) -> DataFrame:
    """Write recipes, in ``row_id`` order, as JSON array files of ``batch_size`` records.

    Returns ``batch_index``, ``file_name``, ``first_row_id`` and ``last_row_id`` for each file.
    """
    record = struct(*[col(field).alias(key) for field, key in FIELD_TO_KEY.items()])
    record_json = to_json(record, {"ignoreNullFields": "false"})
    index = col("batch_index")
    files = (
        with_rank(recipes, ["row_id"], "rank")
        .groupBy(expr(f"(rank - 1) div {batch_size} + 1 AS batch_index"))
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            aggregate_json_array("row_id", record_json).alias("content"),
        )
        .withColumn("file_name", batch_relative_path(backfill_file_name(index), index))
    )
    return materialize(write_files_lazily(files, folder))
