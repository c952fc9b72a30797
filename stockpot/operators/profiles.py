"""Cluster profiling reports. All expect usable rows with a ``terms`` column.

Rows are counted or ranked within each task before any shuffle, and window functions run only over
the reduced data, so large clusters or sites do not cause data skew.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    percentile_approx,
    row_number,
    size,
)

from stockpot.functions.columns import lookup
from stockpot.models.model import ClusterModel
from stockpot.operators.labelling import count_known_terms, label, apply_models
from stockpot.runtime.storage import materialize

_CLUSTER = ["model_name", "cluster"]
# Number of clusters beyond a model's k to include in the size report.
_SPARE_RANKS = 5
# Accuracy for percentile_approx: the relative rank error per cluster is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_cluster_shares(
    rows: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Compute each non-empty cluster's ``recipe_count`` and ``recipe_share`` of all rows."""
    counts = (
        label(rows, models).groupBy(*_CLUSTER).agg(count("*").alias("recipe_count"))
    )
    total = F.sum("recipe_count").over(Window.partitionBy("model_name"))
    return counts.withColumn("recipe_share", col("recipe_count") / total)


def rank_clusters_by_size(rows: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Rank each model's clusters by size and return the top ``k + 5``."""
    size_window = Window.partitionBy("model_name").orderBy(
        desc("recipe_count"), "cluster"
    )
    limits = {
        model.name: model.k + _SPARE_RANKS for model in models if model.k is not None
    }
    limit = lookup(col("model_name"), limits, "bigint")
    return (
        compute_cluster_shares(rows, models)
        .withColumn("size_rank", row_number().over(size_window))
        .filter(limit.isNull() | (col("size_rank") <= limit))
    )


def get_top_terms(
    rows: DataFrame, models: Sequence[ClusterModel], top_n: int = 10
) -> DataFrame:
    """Return each cluster's most frequent terms and their lift over the overall frequency."""
    # Append an empty sentinel term to every row so the same aggregation also counts rows.
    occurrences = label(rows, models, ["terms"]).select(
        *_CLUSTER, explode(array_append("terms", "")).alias("term")
    )
    counts = materialize(
        occurrences.groupBy(*_CLUSTER, "term")
        .agg(count("*").alias("recipe_count"))
        .withColumn(
            "overall",
            F.sum("recipe_count").over(Window.partitionBy("term", "model_name")),
        )
    )
    cluster_sizes = counts.filter("term = ''").selectExpr(
        *_CLUSTER, "recipe_count AS cluster_rows", "overall AS all_rows"
    )
    frequency_window = Window.partitionBy(*_CLUSTER).orderBy(
        desc("recipe_count"), "term"
    )
    ranked = counts.filter("term != ''").withColumn(
        "term_rank", row_number().over(frequency_window)
    )
    return (
        ranked.filter(col("term_rank") <= top_n)
        .join(cluster_sizes, _CLUSTER)
        .selectExpr(
            *_CLUSTER,
            "term_rank",
            "term",
            "recipe_count",
            "recipe_count / cluster_rows AS cluster_share",
            "(recipe_count / cluster_rows) / (overall / all_rows) AS lift",
        )
    )


def get_exemplars(
    rows: DataFrame, models: Sequence[ClusterModel], top_n: int = 5
) -> DataFrame:
    """Return each centre's nearest and farthest recipes, by distance rounded to six decimals."""

    def flag_candidates(model: ClusterModel, column: pa.Array):
        """Flag each cluster's nearest and farthest rows in the batch; only those are ranked."""
        slots, distances = model.centres.assign(model.featurizer.vectors(column))
        rounded = distances.round(6)
        is_extreme = np.zeros(len(slots), dtype=bool)
        for slot in np.unique(slots):
            slot_distances = rounded[slots == slot]
            ranked = np.sort(slot_distances)
            is_extreme[slots == slot] = (slot_distances <= ranked[:top_n][-1]) | (
                slot_distances >= ranked[-top_n:][0]
            )
        return model.centres.numbers[slots], distances, rounded, is_extreme

    output_ddl = "cluster bigint, distance double, rounded double, extreme boolean"
    candidates = (
        apply_models(rows, models, flag_candidates, output_ddl, ["row_id", "title"])
        .filter("extreme")
        .selectExpr(
            "*", "stack(2, 'nearest', rounded, 'farthest', -rounded) AS (side, key)"
        )
    )
    distance_window = Window.partitionBy("cluster", "side", "model_name").orderBy(
        "key", "row_id"
    )
    return (
        candidates.withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= top_n)
        .select(*_CLUSTER, "side", "place", "row_id", "title", "distance")
    )


def compute_site_cluster_distribution(
    rows: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Compare each site's cluster distribution with the overall distribution."""
    counts = materialize(
        label(rows, models, ["site"])
        .groupBy("model_name", "site", "cluster")
        .agg(count("*").alias("recipe_count"))
    )
    overall_shares = (
        counts.groupBy(*_CLUSTER)
        .agg(F.sum("recipe_count").alias("rows"))
        .selectExpr(
            *_CLUSTER,
            "rows / sum(rows) OVER (PARTITION BY model_name) AS overall_share",
        )
    )
    site_total = F.sum("recipe_count").over(Window.partitionBy("site", "model_name"))
    return (
        counts.withColumn("site_share", col("recipe_count") / site_total)
        # Safe to broadcast: there is one row per centre, and the number of centres is bounded.
        .join(broadcast(overall_shares), _CLUSTER)
        .withColumn("lift", expr("site_share / overall_share"))
        .select("model_name", "site", "cluster", "recipe_count", "site_share", "lift")
    )


def compute_coverage_by_site(
    rows: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Count out-of-vocabulary terms and rows with no known terms, per model and site."""
    with_term_count = rows.withColumn("term_count", size("terms"))
    return (
        count_known_terms(with_term_count, models, ["site", "term_count"])
        .groupBy("model_name", "site")
        .agg(
            count("*").alias("usable_rows"),
            F.sum("term_count").alias("term_uses"),
            expr("sum(term_count - known_terms) AS unknown_uses"),
            expr("count_if(known_terms = 0) AS blind_rows"),
        )
    )


def estimate_distance_quantiles(
    rows: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each cluster's squared distances."""
    quantiles = percentile_approx("distance", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        label(rows, models)
        .groupBy(*_CLUSTER)
        .agg(count("*").alias("recipe_count"), quantiles.alias("q"))
        .selectExpr(
            *_CLUSTER, "recipe_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def compare_tree_and_nearest_leaves(
    rows: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """For each tree model, count rows by the leaf reached by traversal and the nearest leaf."""

    def compare_leaves(model: ClusterModel, column: pa.Array):
        centres = model.centres
        distances = centres.squared_distances(model.featurizer.vectors(column))
        reached_slots = centres.descend(distances)
        nearest_slots = centres.leaves[distances[:, centres.leaves].argmin(axis=1)]
        row_indexes = np.arange(len(distances))
        extra_cost = (
            distances[row_indexes, reached_slots]
            - distances[row_indexes, nearest_slots]
        )
        return (
            centres.numbers[reached_slots],
            centres.numbers[nearest_slots],
            extra_cost,
        )

    tree_models = [model for model in models if model.centres.is_tree]
    return (
        apply_models(
            rows,
            tree_models,
            compare_leaves,
            "cluster bigint, nearest_cluster bigint, extra double",
        )
        .groupBy(*_CLUSTER, "nearest_cluster")
        .agg(count("*").alias("recipe_count"), F.sum("extra").alias("extra_cost"))
    )
