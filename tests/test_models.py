"""Tests for Spark ML parity of features, fitting and metrics, and for size-limit fallbacks."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from stockpot.errors import ModelUnavailableError
from stockpot.models import centres
from stockpot.models.cleaner import Cleaner
from stockpot.models.featurizers import WordTable
from stockpot.models.importing import import_model, import_tables
from stockpot.operators import tfidf, word_vectors
from stockpot.operators.labelling import count_known_terms, label
from stockpot.operators.requests import score_requests
from stockpot.plans import inputs
from stockpot.runtime.execution import create_local_df
from stockpot.sources.tables import read_table
from tests.comparing import assert_same_rows, expected_rows, collect_rows
from tests.settings import setting


def make_points_df(spark, points):
    return create_local_df(
        spark, enumerate(np.asarray(points, float)), "id long, point array<double>"
    )


def test_terms_hash_to_expected_buckets_including_collisions(spark):
    terms = ["oil", "salt", "sugar", "all-purpose", "tok86", "tok147"]
    counts_df = tfidf.explode_bucket_counts(
        create_local_df(spark, [(terms,)], "terms array<string>")
    )
    assert dict(counts_df.collect()) == {6035: 1, 1703: 1, 1864: 1, 6962: 1, 3922: 2}


def test_import_rejects_mismatched_feature_dimensions(spark, sample_dir, tmp_path):
    df = create_local_df(spark, [(["salt"],), (["rye"],)], "terms array<string>")
    hashing_tf = HashingTF(inputCol="terms", outputCol="counts", numFeatures=16)
    stages = [hashing_tf, IDF(inputCol="counts", outputCol="features"), KMeans()]
    _, idf_model, kmeans_model = Pipeline(stages=stages).fit(df).stages
    PipelineModel([hashing_tf.setNumFeatures(32), idf_model, kmeans_model]).save(
        str(tmp_path / "saved")
    )
    with pytest.raises(ModelUnavailableError, match="16 weights for 32 buckets"):
        import_model(spark, str(tmp_path / "saved"), "m")

    tables = inputs.read_model_tables(spark, sample_dir)
    name = tables.loadable_names("tfidf")[0]
    entry_df = tables.entries.filter(f"model_name = '{name}'").withColumn(
        "stop_words", lit(["Oil"])
    )
    (model,) = import_tables(entry_df, tables.centres, tables.words)
    assert model.cleaner == Cleaner(frozenset({"Oil"}))
    with pytest.raises(ModelUnavailableError, match=name):
        import_tables(
            entry_df.withColumn("idf", F.slice("idf", 1, 99)),
            tables.centres,
            tables.words,
        )


def test_import_rejects_missing_or_unsupported_models(spark, tmp_path):
    path = str(tmp_path / "saved")
    with pytest.raises(ModelUnavailableError, match="no Spark ML model"):
        import_model(spark, path, "m")
    PipelineModel([HashingTF(), HashingTF()]).save(path)
    with pytest.raises(ModelUnavailableError, match="Cannot import"):
        import_model(spark, path, "m")


def test_labels_do_not_depend_on_arrow_batch_size(spark, awkward_dir):
    recipes_df = inputs.read_usable_recipes(spark, awkward_dir)
    models = inputs.saved_models(spark, awkward_dir)
    expected = label(recipes_df, models, ["row_id"]).collect()
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
        assert sorted(label(recipes_df, models, ["row_id"]).collect()) == sorted(
            expected
        )


def test_vocabularies_over_broadcast_limit_fall_back_to_join(spark, awkward_dir):
    recipes_df = inputs.read_usable_recipes(spark, awkward_dir)
    tables = inputs.read_model_tables(spark, awkward_dir)
    join_models = tables.load(max_broadcast_values=10_000)
    broadcast_models = tables.load()
    assert sum(isinstance(model.featurizer, WordTable) for model in join_models) == 2
    for transform in (label, count_known_terms):
        actual, expected = (
            collect_rows(transform(recipes_df, models, ["row_id"]))
            for models in (join_models, broadcast_models)
        )
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("words_per_block", [200, 700])
def test_nearest_words_are_exact_across_blocks(spark, sample_dir, words_per_block):
    words_df = inputs.read_model_tables(spark, sample_dir).words
    neighbours_df = word_vectors.find_nearest_words(
        words_df, words_per_block=words_per_block
    )
    assert_same_rows(
        collect_rows(neighbours_df), expected_rows("similar_terms", sample_dir)
    )


@pytest.mark.parametrize(("size", "words_per_block"), [(4, 1), (1200, 600)])
def test_nearest_words_break_ties_alphabetically_across_blocks(
    spark, size, words_per_block
):
    words = [f"w{i:04}" for i in range(size)]
    schema = "model_name string, word string, embedding array<float>"
    words_df = create_local_df(
        spark, [("m", word, [1.0, 2.0]) for word in words], schema
    )
    actual = word_vectors.find_nearest_words(words_df, 2, words_per_block).collect()
    neighbours = {
        word: [other for other in words[:3] if other != word][:2] for word in words
    }
    expected = [
        (word, *ranked) for word in words for ranked in enumerate(neighbours[word], 1)
    ]
    assert (
        sorted((row.word, row.neighbour_rank, row.neighbour) for row in actual)
        == expected
    )
