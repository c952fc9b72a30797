"""Exploratory clustering experiments. The fitted models are not saved.

Each function returns labelled rows, or an empty result if there are too few rows to fit on. Fits
within an experiment share features, run concurrently, and are evaluated in the same passes.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, expr

from stockpot.functions.columns import all_finite, lookup
from stockpot.models.featurizers import PrecomputedVectors
from stockpot.models.model import (
    BISECTING,
    DEFAULT_CLUSTERS,
    ROWS_PER_CLUSTER,
    ClusterModel,
)
from stockpot.operators.agreement import adjusted_rand
from stockpot.operators.cluster_sums import compute_cluster_sums
from stockpot.operators.clustering import Fit, fit_models
from stockpot.operators.labelling import label
from stockpot.operators.silhouette import Evaluation, evaluate
from stockpot.operators.slices import LAST_SLICE
from stockpot.operators.tfidf import fit_tfidf
from stockpot.runtime.execution import run_concurrently
from stockpot.runtime.storage import materialize

logger = logging.getLogger(__name__)


def _filter_feasible_fits(fits: Sequence[Fit], row_count: int) -> list[Fit]:
    return [fit for fit in fits if row_count >= ROWS_PER_CLUSTER * fit.k]


def _fit_on_tfidf(df: DataFrame, fits: Sequence[Fit]) -> list[ClusterModel]:
    row_count = df.count()
    return fit_models(
        df, row_count, fit_tfidf(df), _filter_feasible_fits(fits, row_count)
    )


def _lookup_by_model(values: Mapping[str, object], value_type: str) -> Column:
    return lookup(col("model_name"), values, value_type)


def _silhouette(evaluations: Mapping[str, Evaluation]) -> Column:
    return _lookup_by_model(
        {name: result.silhouette for name, result in evaluations.items()}, "double"
    )


def _cluster_id() -> Column:
    return col("cluster").cast("int")


def discover_clusters(
    recipes: DataFrame, keep_cols: Sequence[str], k: int = DEFAULT_CLUSTERS
) -> tuple[DataFrame, dict[int, int]]:
    """Cluster usable rows with k-means on TF-IDF features.

    Returns the rows with ``cluster`` and ``cluster_rows``, and the cluster sizes, largest first.
    """
    df = materialize(recipes.select(*keep_cols, "terms"))
    models = _fit_on_tfidf(df, [Fit("discovered", k=k)])
    sums = compute_cluster_sums(df, models)
    sizes = sums[models[0].name].sizes(models[0].centres) if models else {}
    logger.info("Cluster sizes, largest first: %s", sizes)
    size = lookup(col("cluster"), sizes, "bigint").alias("cluster_rows")
    return label(df, models, keep_cols).select(*keep_cols, _cluster_id(), size), sizes


def compare_cluster_counts(
    recipes: DataFrame,
    keep_cols: Sequence[str],
    k_values: Sequence[int] = (5, 10, 15, 20),
) -> DataFrame:
    """Fit a model for each ``k`` and flag the one with the highest ``silhouette`` as ``chosen``."""
    df = materialize(recipes.select(*keep_cols, "terms"))
    models = _fit_on_tfidf(df, [Fit(f"k={k}", k) for k in sorted(k_values)])
    evaluations = evaluate(df, models)
    # Round so that identical clusterings tie regardless of floating-point summation order.
    silhouettes = {
        name: round(result.silhouette, 12)
        for name, result in evaluations.items()
        if result.silhouette is not None
    }
    best = max(
        evaluations, key=lambda name: silhouettes.get(name, float("-inf")), default=None
    )
    return label(df, models, keep_cols).select(
        _lookup_by_model({model.name: model.k for model in models}, "int").alias("k"),
        *keep_cols,
        _cluster_id(),
        _lookup_by_model(silhouettes, "double").alias("silhouette"),
        _lookup_by_model(
            {name: e.cost for name, e in evaluations.items()}, "double"
        ).alias("cost"),
        (col("model_name") == best).alias("chosen"),
    )


def compare_seeds(
    recipes: DataFrame, keep_cols: Sequence[str], seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Fit a model for each ``seed`` and report its ``adjusted_rand`` against the first seed."""
    df = materialize(recipes.select(*keep_cols, "terms"))
    fits = [Fit(f"seed={seed}", seed=seed) for seed in seeds]
    models = _fit_on_tfidf(df, fits)
    pairs = adjusted_rand(df, models, [(0, index) for index in range(len(models))])
    ari_by_model = dict(pairs.select("model_b", "adjusted_rand").collect())
    return label(df, models, keep_cols).select(
        _lookup_by_model({fit.name: fit.seed for fit in fits}, "int").alias("seed"),
        *keep_cols,
        _cluster_id(),
        _lookup_by_model(ari_by_model, "double").alias("adjusted_rand"),
    )


def evaluate_on_holdout(records: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Fit a model on each of the two smaller slices and evaluate on the held-out last third."""
    slice_by_model = {f"slice={index}": index for index in range(LAST_SLICE)}

    def fit_slice(name: str) -> list[ClusterModel]:
        return _fit_on_tfidf(
            records.filter(f"first_slice <= {slice_by_model[name]}"), [Fit(name)]
        )

    fitted = run_concurrently(records.sparkSession, fit_slice, slice_by_model)
    models = [model for slice_models in fitted for model in slice_models]
    evaluations = evaluate(records.filter(f"first_slice = {LAST_SLICE}"), models)
    role = f"""CASE
        WHEN first_slice <= slice_idx THEN 'training'
        WHEN first_slice = {LAST_SLICE} THEN 'holdout'
        ELSE 'unused'
    END"""
    labelled = label(records, models, [*keep_cols, "first_slice"])
    return labelled.withColumn(
        "slice_idx", _lookup_by_model(slice_by_model, "int")
    ).select(
        "slice_idx",
        *keep_cols,
        expr(role).alias("role"),
        _cluster_id(),
        _silhouette(evaluations).alias("holdout_silhouette"),
    )


def cluster_vectors(
    vectors: DataFrame, column: str, keep_cols: Sequence[str], k: int = DEFAULT_CLUSTERS
) -> DataFrame:
    """Cluster precomputed vectors, keeping only finite vectors of the most common length."""
    finite = vectors.filter((F.size(column) > 0) & all_finite(col(column)))
    widths = finite.groupBy(F.size(column).alias("width")).count()
    width, row_count = widths.orderBy(desc("count"), "width").first() or (0, 0)
    df = finite.filter(F.size(column) == width)
    fits = _filter_feasible_fits([Fit("vectors", k=k)], row_count)
    models = fit_models(df, row_count, PrecomputedVectors(column, width), fits)
    silhouette = _silhouette(evaluate(df, models)).alias("silhouette")
    return label(df, models, keep_cols).select(*keep_cols, _cluster_id(), silhouette)


def build_hierarchies(
    recipes: DataFrame, models: Sequence[ClusterModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Fit bisecting k-means on each model's features and add ``path`` and ``leaf_rows`` columns."""
    df = materialize(recipes.select(*keep_cols, "terms"))
    row_count = df.count()

    def fit_tree(model: ClusterModel) -> list[ClusterModel]:
        fits = _filter_feasible_fits([Fit(model.name)], row_count)
        return fit_models(df, row_count, model.featurizer, fits, BISECTING)

    trees = [
        tree
        for fitted in run_concurrently(df.sparkSession, fit_tree, models)
        for tree in fitted
    ]
    sums = compute_cluster_sums(df, trees)
    leaves = {
        f"{leaf}:{tree.name}": {"path": tree.centres.paths()[leaf], "leaf_rows": size}
        for tree in trees
        for leaf, size in sums[tree.name].sizes(tree.centres).items()
    }
    key = concat_ws(":", "cluster", "model_name")
    leaf = lookup(key, leaves, "struct<path: string, leaf_rows: bigint>")
    return (
        label(df, trees, keep_cols)
        .withColumn("leaf", leaf)
        .select("model_name", *keep_cols, "leaf.*")
    )
