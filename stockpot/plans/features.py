"""Queries on the vocabulary and the two feature types, TF-IDF and word vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from stockpot.models.featurizers import WORD2VEC
from stockpot.operators import labelling, profiles, tfidf, vocabulary, word_vectors
from stockpot.operators.slices import Slices
from stockpot.plans import inputs
from stockpot.runtime.storage import materialize
from stockpot.sources.tables import read_repartitioned


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the terms that occur in at least five recipes, with their counts, shares and ranks."""
    return vocabulary.rank_vocabulary(inputs.read_usable_recipes(spark, data_dir))


def approx_vocabulary_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per site and overall, to size the feature space."""
    return vocabulary.estimate_distinct_terms(
        inputs.read_usable_recipes(spark, data_dir), "site"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms (stop word candidates) without counting the long tail."""
    return vocabulary.estimate_frequent_terms(
        inputs.read_usable_recipes(spark, data_dir)
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each recipe's terms in 8,000 hash buckets."""
    return tfidf.explode_bucket_counts(
        inputs.read_usable_recipes(spark, data_dir), "row_id"
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the inverse document frequency of each of the 8,000 buckets on the recipes."""
    return tfidf.build_idf_table(inputs.read_usable_recipes(spark, data_dir))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero weights of each recipe's TF-IDF vector."""
    return tfidf.compute_tfidf_weights(
        inputs.read_usable_recipes(spark, data_dir), "row_id"
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions between terms, to check whether 8,000 buckets are enough."""
    return tfidf.find_hash_collisions(inputs.read_usable_recipes(spark, data_dir))


def fit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 100-dimensional vector for each term that occurs in at least five recipes."""
    sentences = materialize(inputs.read_usable_recipes(spark, data_dir).select("terms"))
    return word_vectors.fit_word_table(sentences).withColumnRenamed("word", "term")


def recipe_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each recipe as the mean of its term vectors, for each saved word2vec model."""
    recipes = inputs.read_usable_recipes(spark, data_dir).withColumn(
        "term_count", size("terms")
    )
    models = inputs.load_word2vec_models(spark, data_dir)
    return labelling.embed(recipes, models, ["row_id", "term_count"]).drop("cluster")


def similar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each word's five nearest neighbours in each saved word2vec model."""
    tables = inputs.read_model_tables(spark, data_dir)
    names = tables.loadable_names(WORD2VEC)
    return word_vectors.find_nearest_words(
        tables.words.filter(col("model_name").isin(names))
    )


def slice_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each training slice's vocabulary coverage of all landed ingredient text."""
    slices = Slices.of(read_repartitioned(spark, data_dir, "batch_files"))
    return slices.vocabulary_coverage(inputs.cleaner(spark, data_dir))


def feature_coverage_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much ingredient text is out of vocabulary, per saved model and site."""
    return profiles.compute_coverage_by_site(
        *inputs.load_recipes_and_models(spark, data_dir)
    )
