"""Validate, score and monitor scoring requests.

Requests have ``request_id``, ``received_at``, ``model_id`` and a JSON ``body``. Rows that share a
``request_id`` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    when,
)

from stockpot.functions.columns import with_pushdown_barrier, join_words
from stockpot.functions.json_text import parse_object
from stockpot.models.featurizers import TFIDF
from stockpot.models.model import NAME_PREFIX, ClusterModel
from stockpot.operators.labelling import (
    clean_by_selected_model,
    count_known_terms,
    explain_predictions,
    label,
)
from stockpot.operators.profiles import compute_cluster_shares
from stockpot.operators.tfidf import with_buckets

REQUEST_KEY = ["request_id"]
INGREDIENTS_KEY = "ingredients"
STATUSES = ("ok", "bad_request", "no_model")
RESPONSE_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, status string, model_used string, "
    "input_ingredients_string string, predicted_cluster bigint"
)

_TEXT_COLUMN = "input_ingredients_string"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests that were logged more than once, by ``request_id``."""
    return requests.dropDuplicates(REQUEST_KEY)


def validate(requests: DataFrame) -> DataFrame:
    """Add ``verdict`` ('valid', 'missing_key' or 'not_an_object') and the ``ingredients`` text."""
    parsed = requests.withColumn(
        "parsed", with_pushdown_barrier(parse_object("body", (INGREDIENTS_KEY,)))
    )
    # json_object_keys is only needed to distinguish a null value from a missing key.
    verdict_sql = f"""CASE
        WHEN parsed IS NULL THEN 'not_an_object'
        WHEN parsed.{INGREDIENTS_KEY} IS NOT NULL THEN 'valid'
        WHEN array_contains(json_object_keys(body), '{INGREDIENTS_KEY}') THEN 'valid'
        ELSE 'missing_key'
    END"""
    return parsed.selectExpr(
        *requests.columns,
        f"{verdict_sql} AS verdict",
        f"parsed.{INGREDIENTS_KEY} AS ingredients",
    )


def _with_status(requests: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Add ``status``, plus ``model_used`` and the ingredient text where the status is 'ok'."""
    model_name = concat(lit(NAME_PREFIX), "model_id")
    status = when(
        model_name.isin(list(model_names)),
        expr("if(verdict = 'valid', 'ok', 'bad_request')"),
    )
    is_ok = expr("status = 'ok'")
    return (
        validate(requests)
        .withColumn("status", status.otherwise("no_model"))
        .withColumns(
            {
                "model_used": when(is_ok, model_name),
                _TEXT_COLUMN: when(is_ok, col("ingredients")),
            }
        )
    )


def _clean_requests(requests: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    status_df = _with_status(requests, [model.name for model in models])
    return clean_by_selected_model(status_df, models, _TEXT_COLUMN, "model_used")


def score_requests(requests: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Score each row with its requested model and return the ``RESPONSE_SCHEMA`` columns.

    Text is cleaned with that model's cleaner. An invalid body or a missing model fails only the
    affected request. Text with no words is scored as a zero vector.
    """
    keep_cols = ["request_id", "received_at", "status", _TEXT_COLUMN]
    labelled = label(
        _clean_requests(requests, models), models, keep_cols, chosen_by="model_used"
    )
    return labelled.selectExpr(
        *keep_cols[:3],
        "model_name AS model_used",
        _TEXT_COLUMN,
        "cluster AS predicted_cluster",
    )


def trace_requests(requests: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Return the output of every scoring stage, from text to cluster, for each 'ok' request."""

    def format_term_counts(model: ClusterModel) -> Column:
        column = model.featurizer.column
        pairs_sql = f"zip_with({column}.indices, {column}.values, (at, n) -> at || ':' || int(n))"
        return when(col("model_used") == model.name, join_words(expr(pairs_sql)))

    valid_df = deduplicate_requests(
        _clean_requests(requests, models).filter("status = 'ok'")
    )
    tfidf_models = [model for model in models if model.featurizer.method == TFIDF]
    for model in tfidf_models:
        valid_df = with_buckets(valid_df, model.featurizer.width)
    formatted_df = valid_df.withColumns(
        {
            "token_text": join_words("tokens"),
            "term_text": join_words("terms"),
            "count_text": coalesce(
                *map(format_term_counts, tfidf_models), lit(None).cast("string")
            ),
        }
    )
    keep_cols = ["request_id", _TEXT_COLUMN, "token_text", "term_text", "count_text"]
    return explain_predictions(
        formatted_df, models, keep_cols, chosen_by="model_used"
    ).selectExpr(
        "request_id",
        "model_name AS model_used",
        _TEXT_COLUMN,
        "token_text AS tokens",
        "term_text AS terms",
        "count_text AS term_counts",
        "feature_positions",
        "feature_values",
        "cluster AS predicted_cluster",
    )


def count_outcomes_by_day(requests: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Count distinct requests by status for each day and requested model."""
    status_df = _with_status(requests, model_names).selectExpr(
        "request_id", "date(received_at) AS day", "model_id", "status"
    )
    status_counts = [
        expr(f"count_if(status = '{status}') AS {status}") for status in STATUSES
    ]
    return (
        status_df.distinct()
        .groupBy("day", "model_id")
        .agg(count("*").alias("requests"), *status_counts)
        .withColumn("failure_share", expr("(bad_request + no_model) / requests"))
    )


def find_unknown_terms(
    requests: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """List the request terms that are out of vocabulary for the requested model."""
    valid_df = deduplicate_requests(
        _clean_requests(requests, models).filter("status = 'ok'")
    )
    term_stats = (
        valid_df.select("model_used", "received_at", explode("terms").alias("term"))
        .groupBy("model_used", "term")
        .agg(
            count("*").alias("requests"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("terms", array("term"))
    )
    keep_cols = ["term", "requests", "first_seen", "last_seen"]
    coverage_df = count_known_terms(
        term_stats, models, keep_cols, chosen_by="model_used"
    )
    return coverage_df.filter("known_terms = 0").drop("known_terms")


def compute_weekly_drift(
    requests: DataFrame, recipes: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Compute the weekly total variation distance between request and recipe cluster shares."""
    predictions = (
        score_requests(requests, models)
        .filter("status = 'ok'")
        .selectExpr(
            "request_id",
            "model_used AS model_name",
            "trunc(date(received_at), 'week') AS week",
            "predicted_cluster AS cluster",
        )
    )
    week_total = F.sum("count").over(Window.partitionBy("model_name", "week"))
    request_shares = (
        predictions.distinct()
        .groupBy("model_name", "week", "cluster")
        .count()
        .withColumn("request_share", col("count") / week_total)
    )
    recipe_shares = (
        compute_cluster_shares(recipes, models)
        .groupBy("model_name")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(cluster, recipe_share))) AS shares"
            )
        )
    )
    # Both distributions sum to one, so half their L1 distance equals the sum of the positive
    # differences. Those occur only in clusters that have requests.
    positive_diff_sql = "greatest(request_share - coalesce(shares[cluster], 0), 0)"
    return (
        request_shares.join(recipe_shares, "model_name", "left")
        .groupBy("model_name", "week")
        .agg(
            F.sum("count").alias("requests"),
            expr(
                f"if(count(shares) > 0, least(sum({positive_diff_sql}), 1), null) AS drift"
            ),
        )
    )
