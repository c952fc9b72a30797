"""Queries that fit new clustering models to explore the data and evaluate hyperparameters."""

from pyspark.sql import DataFrame, SparkSession

from stockpot.jobs import experiments
from stockpot.jobs.training import training_records
from stockpot.operators.slices import Slices
from stockpot.plans import inputs
from stockpot.sources.batch_files import RECORD_KEY
from stockpot.sources.tables import read_repartitioned


def cluster_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the recipes into ten ingredient clusters and report each cluster's size."""
    recipes = inputs.read_usable_recipes(spark, data_dir)
    labelled, _ = experiments.discover_clusters(recipes, ["row_id", "title"])
    return labelled


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the recipes with k = 5, 10, 15 and 20, and select the best k by silhouette score."""
    return experiments.compare_cluster_counts(
        inputs.read_usable_recipes(spark, data_dir), ["row_id"]
    )


def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit with three random seeds and compare the assignments to measure cluster stability."""
    return experiments.compare_seeds(
        inputs.read_usable_recipes(spark, data_dir), ["row_id"]
    )


def slice_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models trained on one third and two thirds of the data on the held-out last third."""
    slices = Slices.of(read_repartitioned(spark, data_dir, "batch_files"))
    records = training_records(slices, inputs.cleaner(spark, data_dir), keep=RECORD_KEY)
    return experiments.evaluate_on_holdout(records, RECORD_KEY)


def kmeans_dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster precomputed embeddings with the same k-means and evaluation used for recipes."""
    embeddings = read_repartitioned(spark, data_dir, "embeddings")
    return experiments.cluster_vectors(embeddings, "embedding", ["vec_id"])


def bisecting_cluster_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the recipes hierarchically, using each saved word2vec model's embeddings."""
    recipes = inputs.read_usable_recipes(spark, data_dir)
    models = inputs.load_word2vec_models(spark, data_dir)
    return experiments.build_hierarchies(recipes, models, ["row_id"])
