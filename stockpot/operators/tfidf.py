"""Hashed term counts and their TF-IDF weights, computed from a ``terms`` column."""

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    count,
    explode,
    expr,
    unwrap_udt,
)

from stockpot.models.featurizers import (
    HASH_BUCKETS,
    MIN_ROW_FREQUENCY,
    TfIdf,
    bucket_column,
)
from stockpot.runtime.storage import materialize

# Sentinel bucket added to every row, so the same aggregation also yields the total row count.
ALL_ROWS = -1


def _with_term_counts(df: DataFrame, num_buckets: int) -> DataFrame:
    if "term_counts" in df.columns:
        return df
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="term_counts", numFeatures=num_buckets
    )
    return hashing_tf.transform(df)


def with_buckets(df: DataFrame, num_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Add a struct of non-empty bucket ``indices`` and their counts (``values``), if missing."""
    column = bucket_column(num_buckets)
    if column in df.columns:
        return df
    hashed_df = _with_term_counts(df, num_buckets)
    return hashed_df.withColumn(column, unwrap_udt("term_counts")).drop("term_counts")


def explode_bucket_counts(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per input row and non-empty ``bucket``, with its ``term_count``."""
    pairs_sql = (
        "inline(arrays_zip(buckets.indices, cast(buckets.values AS array<int>)))"
    )
    return with_buckets(df).selectExpr(
        *keep_cols, f"{pairs_sql} AS (bucket, term_count)"
    )


def compute_doc_frequencies(
    df: DataFrame, num_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Compute ``doc_freq`` for each non-empty ``bucket`` and for the ``ALL_ROWS`` sentinel."""
    bucket_indices = array_append(f"{bucket_column(num_buckets)}.indices", ALL_ROWS)
    occurrences = with_buckets(df, num_buckets).select(
        explode(bucket_indices).alias("bucket")
    )
    return occurrences.groupBy("bucket").agg(count("*").alias("doc_freq"))


def with_idf(
    frequencies: DataFrame, min_doc_freq: int = MIN_ROW_FREQUENCY
) -> DataFrame:
    """Add ``idf`` per bucket: ln((rows + 1) / (doc_freq + 1)), or 0 below ``min_doc_freq``."""
    # There is at most one row per hash bucket, so the rows fit into one array.
    aggregated_df = frequencies.selectExpr(
        "max(doc_freq) AS all_rows", "collect_list(struct(bucket, doc_freq)) AS buckets"
    )
    idf_sql = f"if(doc_freq >= {min_doc_freq}, ln((all_rows + 1) / (doc_freq + 1)), 0D) AS idf"
    return (
        aggregated_df.selectExpr("all_rows", "inline(buckets)")
        .filter(f"bucket != {ALL_ROWS}")
        .selectExpr("bucket", "doc_freq", idf_sql)
    )


def build_idf_table(df: DataFrame) -> DataFrame:
    """Return ``doc_freq`` and ``idf`` for every bucket, including empty ones."""
    zero_counts = df.sparkSession.range(HASH_BUCKETS, numPartitions=1).selectExpr(
        "int(id) AS bucket", "0L AS doc_freq"
    )
    by_bucket = compute_doc_frequencies(df).unionByName(zero_counts).groupBy("bucket")
    return with_idf(by_bucket.agg(F.sum("doc_freq").alias("doc_freq")))


def fit_tfidf(
    df: DataFrame,
    num_buckets: int = HASH_BUCKETS,
    min_doc_freq: int = MIN_ROW_FREQUENCY,
) -> TfIdf:
    """Fit the IDF weights. Only one row per bucket is collected to the driver."""
    idf_table = with_idf(
        compute_doc_frequencies(df, num_buckets), min_doc_freq
    ).toArrow()
    idf = np.zeros(num_buckets)
    idf[idf_table["bucket"].to_numpy()] = idf_table["idf"].to_numpy()
    return TfIdf(idf)


def with_tfidf_vectors(df: DataFrame, featurizer: TfIdf) -> DataFrame:
    """Add a ``features`` column of sparse TF-IDF vectors for Spark ML."""
    scaler = ElementwiseProduct(
        scalingVec=DenseVector(featurizer.idf),
        inputCol="term_counts",
        outputCol="features",
    )
    return scaler.transform(_with_term_counts(df, featurizer.width)).drop("term_counts")


def compute_tfidf_weights(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Fit TF-IDF and return one row per input row and ``bucket`` with a non-zero ``weight``."""
    hashed_df = materialize(with_buckets(df).select(*keep_cols, "buckets"))
    idf_df = with_idf(compute_doc_frequencies(hashed_df)).filter("idf != 0")
    # The broadcast side has at most one row per hash bucket.
    joined_df = explode_bucket_counts(hashed_df, *keep_cols).join(
        broadcast(idf_df), "bucket"
    )
    return joined_df.selectExpr(*keep_cols, "bucket", "term_count * idf AS weight")


def find_hash_collisions(df: DataFrame) -> DataFrame:
    """Return statistics for each bucket shared by two or more distinct terms."""
    terms = materialize(df.select("terms"))
    bucket_stats = (
        explode_bucket_counts(terms)
        .groupBy("bucket")
        .agg(
            count("*").alias("doc_freq"),
            expr("count_if(term_count > 1) AS clashing_rows"),
        )
    )
    term_counts = terms.select(explode("terms").alias("term")).groupBy("term").count()
    bucket_terms = (
        explode_bucket_counts(
            term_counts.withColumn("terms", array("term")), "term", "count"
        )
        .groupBy("bucket")
        .agg(
            count("*").alias("distinct_terms"),
            expr("min_by(term, struct(-count, term)) AS top_term"),
            F.max("count").alias("top_term_rows"),
        )
    )
    return (
        bucket_terms.filter("distinct_terms > 1")
        .join(bucket_stats, "bucket")
        .select(
            "bucket",
            "distinct_terms",
            "doc_freq",
            "clashing_rows",
            "top_term",
            "top_term_rows",
        )
    )
