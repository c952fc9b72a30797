"""Queries that run each corpus operator with production settings on a full table in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from stockpot.llm.columns import in_fold, text_bytes
from stockpot.llm.decontamination import Contamination
from stockpot.llm.language_id import (
    LanguageIdentifier,
    fit_language_identifier,
    identify_languages,
)
from stockpot.llm.language_model import score_corpus
from stockpot.llm.mixing import MixPlan, cycling_weights, plan_mix
from stockpot.llm.quality_classifier import fit_quality_classifier, score_quality
from stockpot.llm.quality_rules import apply_quality_rules
from stockpot.llm.sharding import assign_shards
from stockpot.llm.simhash import near_duplicate_groups
from stockpot.llm.token_counts import count_tokens, build_fast_path
from stockpot.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls

# (number of folds, held-out fold) for each trained operator.
LANGUAGE_MODEL_FOLD = (7, 2)
LANGUAGE_ID_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)

QUALITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
SHARDS = 16
SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``benchmark`` Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_default_identifier(documents: DataFrame) -> LanguageIdentifier:
    """Fit the language identifier on the documents outside the held-out fold."""
    return fit_language_identifier(documents.filter(~in_fold(*LANGUAGE_ID_FOLD)))


def plan_default_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with a 150% word budget, at most two epochs and round-robin weights 3, 1, 2."""
    return plan_mix(
        documents, cycling_weights(SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with the attention model and the word unigram model."""
    return score_corpus(read_corpus_table(spark, folder), in_fold(*LANGUAGE_MODEL_FOLD))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from its text."""
    documents = read_corpus_table(spark, folder)
    return identify_languages(documents, fit_default_identifier(documents)).select(
        "doc_id", in_fold(*LANGUAGE_ID_FOLD).alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against the quality thresholds for its language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(read_corpus_table(spark, folder))
    return results.select("doc_id", *metric_cols, "base_failed", "kept", "outliers")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page using the site rules or rules mined from the pages they match."""
    return classify_urls(read_corpus_table(spark, folder, "pages"), SITE_RULES)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and BPE tokens per document and flag documents over the context length."""
    counts = count_tokens(read_corpus_table(spark, folder), build_fast_path())
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    usage = plan_default_mix(read_corpus_table(spark, folder)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicate_groups(read_corpus_table(spark, folder))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier and predict each document's probability of a positive label."""
    documents = read_corpus_table(spark, folder)
    held_out = in_fold(*QUALITY_FOLD)
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    scored = score_quality(
        documents, fit_quality_classifier(documents, labels), QUALITY_THRESHOLD
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document, with a hash of the matched item ids."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return (
        Contamination(read_corpus_table(spark, folder), benchmark)
        .report()
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            size("item_ids").cast("bigint").alias("n_items"),
            sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
            "contaminated",
        )
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document a shard and slot across sixteen shards with equal row counts."""
    documents = read_corpus_table(spark, folder).select(
        "doc_id",
        "text",
        (octet_length(text_bytes()).cast("bigint") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(documents, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
