"""Queries that list and apply the saved models and monitor scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from stockpot.models.cleaner import Cleaner
from stockpot.operators import requests
from stockpot.operators.labelling import label
from stockpot.plans import inputs
from stockpot.sources.tables import read_repartitioned


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "api_requests")


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved models with their IDs and whether each can be loaded."""
    return inputs.read_model_tables(spark, data_dir).catalog()


def label_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each usable recipe with its cluster and squared distance for every saved model."""
    return label(*inputs.load_recipes_and_models(spark, data_dir), ["row_id"])


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request body and extract its ingredient text."""
    validated_df = requests.validate(_read_request_log(spark, data_dir))
    return validated_df.select("request_id", "verdict", "ingredients").distinct()


def clean_request_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the text of each valid request with the cleaning rules used in training."""
    valid_df = requests.validate(_read_request_log(spark, data_dir)).filter(
        "verdict = 'valid'"
    )
    cleaned_df = Cleaner().clean(valid_df, "ingredients")
    return cleaned_df.selectExpr(
        "request_id", "array_join(tokens, ' ') AS tokens", "size(tokens) AS token_count"
    ).distinct()


def predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the saved model it specifies, or report why it cannot be scored."""
    models = inputs.saved_models(spark, data_dir)
    predictions_df = requests.score_requests(_read_request_log(spark, data_dir), models)
    return predictions_df.drop("received_at").distinct()


def score_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each prediction through every stage, from request text to assigned cluster."""
    models = inputs.saved_models(spark, data_dir)
    return requests.trace_requests(_read_request_log(spark, data_dir), models)


def request_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily traffic and failures of each requested model."""
    model_names = inputs.read_model_tables(spark, data_dir).loadable_names()
    return requests.count_outcomes_by_day(
        _read_request_log(spark, data_dir), model_names
    )


def unknown_request_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-vocabulary request terms, which suggest that a model needs retraining."""
    models = inputs.saved_models(spark, data_dir)
    return requests.find_unknown_terms(_read_request_log(spark, data_dir), models)


def request_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift between the cluster distributions of requests and recipes."""
    recipes_df, models = inputs.load_recipes_and_models(spark, data_dir)
    return requests.compute_weekly_drift(
        _read_request_log(spark, data_dir), recipes_df, models
    )
