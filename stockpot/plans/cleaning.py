"""Queries that clean ingredient text and report the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockpot.functions.columns import join_words
from stockpot.functions.text import normalize_phrases
from stockpot.models.cleaner import Cleaner
from stockpot.operators import cleaning
from stockpot.plans import inputs
from stockpot.sources.batch_files import parse_files, read_records
from stockpot.sources.tables import read_repartitioned

_TOKEN_COLUMNS = ("array_join(tokens, ' ') AS tokens", "size(tokens) AS token_count")


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenize each recipe's ingredient text into sorted, distinct tokens."""
    cleaned = Cleaner().clean(read_repartitioned(spark, data_dir, "recipes"))
    return cleaned.selectExpr("row_id", *_TOKEN_COLUMNS)


def clean_list_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean array-typed ingredients into normalized phrases and distinct tokens."""
    cleaned = Cleaner().clean(read_repartitioned(spark, data_dir, "recipe_lists"))
    return cleaned.withColumn("tidy", normalize_phrases(col("ner"))).selectExpr(
        "list_id",
        "size(tidy) AS phrase_count",
        "array_join(tidy, ' | ') AS phrases",
        *_TOKEN_COLUMNS,
    )


def split_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each recipe's ingredient text into numbered, trimmed, lower-case phrases."""
    return cleaning.explode_phrases(
        read_repartitioned(spark, data_dir, "recipes"), "row_id"
    )


def phrase_cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct phrase after each cleaning step, for validating the word lists."""
    return cleaning.trace_cleaning_steps(read_repartitioned(spark, data_dir, "recipes"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable recipe's terms after stop word removal."""
    return inputs.read_usable_recipes(spark, data_dir).selectExpr(
        "row_id",
        "array_join(terms, ' ') AS terms",
        "size(terms) AS term_count",
        "size(tokens) - size(terms) AS removed_count",
    )


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed files and the records remaining after each stage up to featurization."""
    parsed = parse_files(read_repartitioned(spark, data_dir, "batch_files"), ["ner"])
    return cleaning.compute_file_funnel(parsed, inputs.cleaner(spark, data_dir))


def row_funnel_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row funnel by site and source, to show where cleaning drops recipes."""
    recipes = read_repartitioned(spark, data_dir, "recipes")
    return cleaning.compute_row_funnel(
        recipes, inputs.cleaner(spark, data_dir), "site", "source"
    )


def preview_cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three usable landed records with their raw text and tokens."""
    records = read_records(read_repartitioned(spark, data_dir, "batch_files"), ["ner"])
    preview_df = Cleaner().usable(records).orderBy("file_name", "record_no").limit(3)
    return preview_df.select(
        "file_name", "record_no", "ner", join_words("tokens").alias("tokens")
    )
