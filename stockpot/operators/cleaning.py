"""Reports on how cleaning transforms ingredient text and where rows are dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    posexplode,
    posexplode_outer,
)

from stockpot.functions import text
from stockpot.functions.columns import join_words
from stockpot.models.cleaner import Cleaner


def explode_phrases(rows: DataFrame, *keep: str) -> DataFrame:
    """Explode ``ner`` into one row per ``phrase``, with a 1-based ``phrase_no``."""
    phrases = posexplode(text.split_phrases(col("ner"))).alias("phrase_no", "phrase")
    return rows.select(*keep, phrases).withColumn("phrase_no", col("phrase_no") + 1)


def trace_cleaning_steps(
    rows: DataFrame, rules: text.CleaningRules = text.DEFAULT_RULES
) -> DataFrame:
    """Return each step's output per phrase. Phrases are grouped first so each is cleaned once."""
    return (
        explode_phrases(rows)
        .groupBy("phrase")
        .agg(count("*").alias("occurrences"))
        .withColumn("without_parentheses", text.strip_parentheticals(col("phrase")))
        .withColumn(
            "without_noise", text.strip_noise_terms(col("without_parentheses"), rules)
        )
        .withColumn("without_symbols", text.strip_symbols(col("without_noise")))
        .withColumn("words", join_words(text.split_words(col("without_symbols"))))
        .withColumn(
            "kept_words", join_words(text.extract_tokens(col("without_symbols"), rules))
        )
    )


def compute_row_funnel(
    rows: DataFrame, cleaner: Cleaner, *group_cols: str
) -> DataFrame:
    """Count each group's rows by outcome: null text, no tokens, only stop words, or has terms."""
    stages = {
        "null_ner": "ner IS NULL",
        "no_tokens": "ner IS NOT NULL AND size(tokens) = 0",
        "only_stop_words": "size(tokens) > 0 AND size(terms) = 0",
        "with_terms": "size(terms) > 0",
    }
    counts = [
        count_if(expr(condition)).alias(name) for name, condition in stages.items()
    ]
    return (
        cleaner.clean(rows)
        .groupBy(*group_cols)
        .agg(count("*").alias("raw_rows"), *counts)
        .withColumn("usable_share", expr("(only_stop_words + with_terms) / raw_rows"))
    )


def compute_file_funnel(parsed_files: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Count files and records at each stage from file listing to term extraction, in one pass."""
    rows = parsed_files.select(
        isnull("records").alias("broken"),
        posexplode_outer("records.NER").alias("index", "ner"),
    )
    stages = {
        "listed_files": "coalesce(index, 0) = 0",
        "broken_files": "broken",
        "raw_rows": "index IS NOT NULL",
        "with_ner": "ner IS NOT NULL",
        "usable_rows": "size(tokens) > 0",
        "with_terms": "size(terms) > 0",
    }
    counts = [
        count_if(expr(condition)).alias(name) for name, condition in stages.items()
    ]
    return cleaner.clean(rows).agg(*counts)
