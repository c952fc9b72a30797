"""Ingest, clean and cluster recipes by their ingredients, on Apache Spark."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockpot.errors import StockpotError
from stockpot.functions.text import DEFAULT_RULES
from stockpot.jobs import training, transfer
from stockpot.jobs.adoption import register_models
from stockpot.jobs.chain import run_chain
from stockpot.models.cleaner import Cleaner
from stockpot.models.folder import ModelFolder
from stockpot.models.importing import import_model
from stockpot.models.model import NAME_PREFIX, STANDARD_SPECS, FitSettings, ModelSpec
from stockpot.operators.batching import BatchLimits
from stockpot.operators.labelling import label
from stockpot.operators.requests import score_requests, deduplicate_requests
from stockpot.plans.registry import get_query_registry
from stockpot.runtime.execution import create_local_df
from stockpot.sources.recipe_csv import read_raw_records
from stockpot.sources.tables import SCHEMAS
from stockpot.sources.topic import RECIPE_TOPIC, FolderTopic, KafkaTopic, Topic
from stockpot.streaming.consumer import BatchFileConsumer
from stockpot.streaming.scoring import RequestScorer

_MAX_DISPLAY_ROWS = 50


def _build_topic(args: Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, args.partitions)
    return FolderTopic(args.topic_folder, args.topic, args.partitions)


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each CSV record as a JSON message."""
    transfer.publish_csv_files(spark, args.csv, _build_topic(args))


def _run_consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the topic into JSON batch files."""
    limits = BatchLimits(args.batch_size, args.batch_seconds)
    consumer = BatchFileConsumer(spark, args.job_folder, args.batch_folder, limits)
    consumer.start(_build_topic(args).subscribe(spark), args.every).awaitTermination()


def _run_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the batch folder from a Parquet table of recipes."""
    return transfer.export_batches(spark.read.parquet(args.recipes), args.batch_folder)


def _build_cleaner(args: Namespace) -> Cleaner:
    noise_terms = (
        *DEFAULT_RULES.noise_terms,
        *(term.lower() for term in args.noise_term if term),
    )
    rules = replace(DEFAULT_RULES, noise_terms=noise_terms)
    if args.stop_words is None:
        return replace(Cleaner.english(), rules=rules)
    return Cleaner(
        frozenset(args.stop_words.read_text(encoding="utf-8").split()), rules
    )


def _run_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train models on the batch folder and save them."""
    specs = training.spec_table(spark, args.spec or STANDARD_SPECS)
    settings = FitSettings(args.buckets, args.dimensions, args.min_rows, args.tasks)
    return training.train_from_folder(
        spark,
        args.batch_folder,
        specs,
        args.model_folder,
        _build_cleaner(args),
        settings,
    )


def _run_list_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the saved models."""
    return ModelFolder(spark, args.model_folder).tables().catalog()


def _run_import_model(spark: SparkSession, args: Namespace) -> None:
    """Import a saved Spark ML pipeline model into the model folder."""
    model = import_model(spark, args.pipeline, NAME_PREFIX + args.model_id)
    register_models([model], ModelFolder(spark, args.model_folder))


def _run_predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict the cluster of each ingredient list using a saved model."""
    model = ModelFolder(spark, args.model_folder).load(NAME_PREFIX + args.model_id)
    texts = create_local_df(
        spark, [(text,) for text in args.ingredients], "ingredients string"
    )
    return label(
        model.cleaner.clean(texts, "ingredients"), [model], ["ingredients", "terms"]
    )


def _run_score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a Parquet table of requests."""
    models = ModelFolder(spark, args.model_folder).tables().load()
    return deduplicate_requests(
        score_requests(spark.read.parquet(args.requests), models)
    )


def _run_score_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score requests streamed from a folder of Parquet files."""
    models = ModelFolder(spark, args.model_folder).tables().load()
    scorer = RequestScorer(spark, args.job_folder, models)
    requests = spark.readStream.schema(SCHEMAS["api_requests"]).parquet(args.requests)
    scorer.start(requests, args.every).awaitTermination()
    return scorer.answers.read()


def _run_pipeline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the end-to-end pipeline, from CSV ingestion to request scoring."""
    records = read_raw_records(spark, args.csv)
    requests = spark.read.parquet(args.requests)
    return run_chain(records, requests, args.work_folder, Cleaner.english())


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    return get_query_registry()[args.name](spark, args.data_dir)


def model_spec(text: str) -> ModelSpec:
    """Parse a model spec such as ``v1:kmeans:tfidf:10:0``."""
    spec_id, algo, feature_method, k, slice_idx = text.split(":")
    return ModelSpec(spec_id, algo, feature_method, int(k), int(slice_idx))


def _add_topic_options(command: ArgumentParser) -> None:
    backend_group = command.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    backend_group.add_argument(
        "--topic-folder", help="a shared folder that stands in for Kafka"
    )
    command.add_argument("--topic", default=RECIPE_TOPIC)
    command.add_argument(
        "--partitions", type=int, default=1, help="partitions to publish to"
    )


def _add_training_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--spec", type=model_spec, action="append", metavar="ID:ALGO:FEATURES:K:SLICE"
    )
    command.add_argument(
        "--stop-words", type=Path, help="a file in place of the English list"
    )
    command.add_argument(
        "--noise-term", action="append", default=[], help="a further term to drop"
    )
    command.add_argument("--buckets", type=int, default=FitSettings.buckets)
    command.add_argument("--dimensions", type=int, default=FitSettings.dimensions)
    command.add_argument("--min-rows", type=int, default=FitSettings.min_rows)
    command.add_argument(
        "--tasks", type=int, help="tasks per fit; by default, by its rows"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stockpot", description=__doc__)
    parser.add_argument(
        "--output", help="write the result as a new Parquet table at this path"
    )
    commands = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable, *positionals: str) -> ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for positional in positionals:
            command.add_argument(positional)
        return command

    publish = add_command("publish", _run_publish)
    publish.add_argument("csv", nargs="+", help="files or folders")
    _add_topic_options(publish)
    consume = add_command("consume", _run_consume, "job_folder", "batch_folder")
    consume.add_argument("--batch-size", type=int, default=BatchLimits.size)
    consume.add_argument("--batch-seconds", type=float, default=BatchLimits.seconds)
    _add_topic_options(consume)
    add_command("export", _run_export, "recipes", "batch_folder")
    _add_training_options(
        add_command("train", _run_train, "batch_folder", "model_folder")
    )
    add_command("models", _run_list_models, "model_folder")
    add_command(
        "import-model", _run_import_model, "pipeline", "model_folder", "model_id"
    )
    add_command("predict", _run_predict, "model_folder", "model_id").add_argument(
        "ingredients", nargs="+"
    )
    add_command("answer", _run_score, "model_folder", "requests")
    score_stream = add_command(
        "answer-stream", _run_score_stream, "model_folder", "requests", "job_folder"
    )
    add_command("chain", _run_pipeline, "csv", "requests", "work_folder")
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(get_query_registry()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    for command in (consume, score_stream):
        command.add_argument(
            "--every", help="keep running at this interval, e.g. '30 seconds'"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("stockpot").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("stockpot")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    try:
        result = args.run(spark, args)
        if result is not None and args.output:
            result.write.parquet(args.output)
        elif result is not None:
            result.show(_MAX_DISPLAY_ROWS, truncate=70)
    except StockpotError as error:
        print(f"stockpot: {error}", file=sys.stderr)
        return 1
    return 0
