"""Queries that run a streaming job over a stored table and return the job's persisted output.

Each table is replayed incrementally. The job stops after each increment and resumes from its
checkpoint for the next, as it would when run by a scheduler.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from stockpot.functions.columns import join_words
from stockpot.functions.file_names import base_name, parse_batch_file_name
from stockpot.plans import inputs
from stockpot.runtime.storage import new_scratch_path
from stockpot.sources.tables import read_repartitioned, read_table
from stockpot.sources.topic import MESSAGE_KEY
from stockpot.streaming import scoring
from stockpot.streaming.centres import CentreUpdater
from stockpot.streaming.consumer import BatchFileConsumer, TopicIngestor
from stockpot.streaming.job import StreamJob
from stockpot.streaming.loader import TrainingTableLoader
from stockpot.streaming.monitors import IdfTracker, ThroughputMonitor
from stockpot.streaming.releases import ModelRetrainer, LatestModelScorer
from stockpot.streaming.replay import replay_by_time, replay_topic, replay_unordered


def _feed_topic(job: StreamJob, data_dir: str) -> None:
    for messages_df in replay_topic(
        read_repartitioned(job.spark, data_dir, "topic_messages")
    ):
        job.catch_up(messages_df)


def consume_topic_to_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush a batch file at 100 records or after 30 seconds, and list the files written."""
    folder = new_scratch_path(spark, "consumer")
    job = BatchFileConsumer(spark, folder, f"{folder}/batches")
    _feed_topic(job, data_dir)
    return job.written.read().withColumn("file_name", base_name(col("file_name")))


def resume_ingest_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a table across a restart, without data loss or duplicates."""
    job = TopicIngestor(spark, new_scratch_path(spark, "lander"))
    _feed_topic(job, data_dir)
    return job.landed.read().select(
        *MESSAGE_KEY, "status", "batch_index", "title", "link", "ner"
    )


def stream_load_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load batch files into the training table, reading each file only once."""
    job = TrainingTableLoader(spark, new_scratch_path(spark, "loader"))
    for files_df in replay_unordered(
        read_repartitioned(spark, data_dir, "batch_files"), "file_name"
    ):
        job.catch_up(files_df)
    return job.records.read().withColumn("tokens", join_words("tokens"))


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming messages, malformed messages and bytes per partition and minute."""
    job = ThroughputMonitor(spark, new_scratch_path(spark, "throughput"))
    _feed_topic(job, data_dir)
    return job.figures.read()


def stream_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the document frequencies and IDF weights up to date as recipes arrive."""
    job = IdfTracker(
        spark, new_scratch_path(spark, "idf"), inputs.cleaner(spark, data_dir)
    )
    _feed_topic(job, data_dir)
    return job.weights()


def stream_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming request exactly once."""
    models = inputs.saved_models(spark, data_dir)
    job = scoring.RequestScorer(spark, new_scratch_path(spark, "answerer"), models)
    for requests_df in replay_unordered(
        read_repartitioned(spark, data_dir, "api_requests"), "request_id"
    ):
        job.catch_up(requests_df)
    return job.answers.read()


def stream_label_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label incoming recipes with every saved model, without waiting for batch files."""
    models = inputs.saved_models(spark, data_dir)
    job = scoring.TopicLabeller(spark, new_scratch_path(spark, "labeller"), models)
    _feed_topic(job, data_dir)
    return job.labels.read()


def stream_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts of incoming recipes per saved model and cluster."""
    models = inputs.saved_models(spark, data_dir)
    job = scoring.ClusterCounter(spark, new_scratch_path(spark, "counter"), models)
    _feed_topic(job, data_dir)
    return job.counts.read()


def stream_upsert_recipe_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current cluster per saved model and link as recipes are resent or updated."""
    models = inputs.saved_models(spark, data_dir)
    job = scoring.LinkClusterUpserter(spark, new_scratch_path(spark, "links"), models)
    _feed_topic(job, data_dir)
    return job.current.read()


def stream_update_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved k-means centres from incoming recipes and return the final centres."""
    models = inputs.saved_models(spark, data_dir)
    job = CentreUpdater(spark, new_scratch_path(spark, "centres"), models)
    _feed_topic(job, data_dir)
    return job.centres()


def stream_retrain_and_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain as batch files accumulate and score requests with the latest model at request time.

    Both tables are replayed by event time. Retraining is considered once half of the files have
    closed, and again after the last. Earlier requests are scored by the saved models and later
    ones by each successive ``model_release``, so no prediction depends on a file that closed after
    its request.
    """
    files_df = read_repartitioned(spark, data_dir, "batch_files")
    cleaner = inputs.cleaner(spark, data_dir)
    specs_df = read_table(spark, data_dir, "model_specs")
    retrainer = ModelRetrainer(
        spark, new_scratch_path(spark, "retrainer"), specs_df, cleaner
    )
    models = inputs.read_model_tables(spark, data_dir).load(cleaner)
    scorer = LatestModelScorer(
        spark, new_scratch_path(spark, "switch"), retrainer.releases, models
    )

    closed_at = parse_batch_file_name(col("file_name"))["closed_at"]
    close_times = files_df.agg(
        percentile_approx(closed_at, 0.5), F.max(closed_at)
    ).first()
    cutoffs = [close_time or datetime.max for close_time in close_times]
    requests_df = read_repartitioned(spark, data_dir, "api_requests")
    request_batches = replay_by_time(requests_df, col("received_at"), cutoffs)
    scorer.catch_up(next(request_batches))
    for new_files_df in replay_by_time(files_df, closed_at, cutoffs[:1]):
        retrainer.catch_up(new_files_df)
        scorer.catch_up(next(request_batches))
    return scorer.answers.read()
