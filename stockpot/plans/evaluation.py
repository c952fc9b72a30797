"""Queries that evaluate the saved models on the full recipe dataset."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from stockpot.operators import agreement, profiles, silhouette
from stockpot.plans import inputs


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clusters by recipe count, largest first."""
    return profiles.rank_clusters_by_size(
        *inputs.load_recipes_and_models(spark, data_dir)
    )


def silhouette_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean silhouette score using squared Euclidean distance."""
    return silhouette.model_silhouettes(
        *inputs.load_recipes_and_models(spark, data_dir)
    )


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics that identify compact, dispersed or stale clusters."""
    return silhouette.cluster_quality(*inputs.load_recipes_and_models(spark, data_dir))


def cluster_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recipes with a negative silhouette score and their best alternative cluster."""
    return silhouette.misfits(
        *inputs.load_recipes_and_models(spark, data_dir), "row_id"
    )


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's ten most frequent terms and how characteristic they are of it."""
    return profiles.get_top_terms(*inputs.load_recipes_and_models(spark, data_dir))


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's five most representative recipes and top five outliers."""
    return profiles.get_exemplars(*inputs.load_recipes_and_models(spark, data_dir))


def site_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's cluster distribution with the overall distribution."""
    return profiles.compute_site_cluster_distribution(
        *inputs.load_recipes_and_models(spark, data_dir)
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distance-to-centre quantiles, to set thresholds for low-confidence predictions."""
    return profiles.estimate_distance_quantiles(
        *inputs.load_recipes_and_models(spark, data_dir)
    )


def tree_versus_nearest_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recipes that a bisecting tree assigns to a leaf other than the nearest one."""
    return profiles.compare_tree_and_nearest_leaves(
        *inputs.load_recipes_and_models(spark, data_dir)
    )


def cluster_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map clusters between models, so that labels can be migrated when switching models."""
    return agreement.overlap(*inputs.load_recipes_and_models(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index between the cluster assignments of each pair of models."""
    recipes, models = inputs.load_recipes_and_models(spark, data_dir)
    return agreement.adjusted_rand(
        recipes, models, list(combinations(range(len(models)), 2))
    )
