"""Tests that model fitting avoids unnecessary computation and caching."""

import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from stockpot.models.blocks import to_block
from stockpot.models.centres import Centres, Node
from stockpot.models.featurizers import TfIdf, WordVectors
from stockpot.models.model import ClusterModel
from stockpot.models.vectors import DenseVectors
from stockpot.operators import refinement
from stockpot.operators.cluster_sums import repeated_sums, compute_cluster_sums
from stockpot.operators.labelling import select_feature_inputs
from stockpot.operators.word_vectors import fit_word_table


def make_random_word_vectors(vector_size=100, vocab_size=50):
    embeddings = (
        np.random.default_rng(3)
        .normal(size=(vocab_size, vector_size))
        .astype(np.float32)
    )
    return WordVectors(pa.array([f"w{i}" for i in range(vocab_size)]), embeddings)


def make_terms_df(spark, num_rows, tasks=2):
    """Build rows of zero to six terms out of 60; ``make_random_word_vectors`` covers 50 of them."""
    candidates_expr = "transform(sequence(1, 6), n -> 'w' || pmod(xxhash64(id, n), 60))"
    terms_expr = (
        f"sort_array(array_distinct(slice({candidates_expr}, 1, int(id % 7)))) AS terms"
    )
    return spark.range(num_rows, numPartitions=tasks).select(expr(terms_expr))


def make_small_batch_files(spark):
    """Build a DataFrame of three batch files with twenty usable records each."""
    content = json.dumps([{"NER": f"herb{n % 3}, spice{n % 4}"} for n in range(20)])
    files = [
        (f"recipes_batch_20240301_12000{n}_{n}.json", content) for n in range(1, 4)
    ]
    return spark.createDataFrame(files, "file_name string, content string")


def get_cached_bytes_by_rdd(spark):
    storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
    return {info.id(): info.memSize() + info.diskSize() for info in storage_info}


@pytest.mark.parametrize("count", [1, 500])
@pytest.mark.parametrize(
    "featurizer", [make_random_word_vectors(), TfIdf(np.linspace(0, 2, 64))]
)
def test_block_results_match_vector_results(spark, featurizer, count):
    inputs = select_feature_inputs(make_terms_df(spark, count), [featurizer]).toArrow()
    column = inputs[featurizer.column].combine_chunks()
    centres = Centres.flat(np.random.default_rng(1).normal(size=(4, featurizer.width)))

    def compute_stats(vectors):
        assignments, distances = centres.assign(vectors)
        vectors.add_to(sums := np.zeros_like(centres.matrix), assignments)
        return np.concatenate(
            [np.bincount(assignments), np.sort(distances), sums.ravel()]
        )

    expected = compute_stats(featurizer.vectors(column))
    assert compute_stats(to_block(featurizer, column)) == pytest.approx(
        expected, rel=1e-10, abs=1e-10
    )


def test_repeated_sums_does_not_cache_embeddings(spark):
    df = make_terms_df(spark, 50_000)
    featurizer = make_random_word_vectors()
    centres = Centres.flat(featurizer.embeddings[:5])
    cached_before = get_cached_bytes_by_rdd(spark)
    with repeated_sums(df, {"m": featurizer}, 5) as compute_sums:
        sums = compute_sums({"m": centres})["m"]
        cached_bytes = sum(
            size
            for rdd_id, size in get_cached_bytes_by_rdd(spark).items()
            if rdd_id not in cached_before
        )
    expected = compute_cluster_sums(df, [ClusterModel("m", featurizer, centres)])["m"]
    assert 0 < cached_bytes < 50_000 * featurizer.width
    assert sums.counts.tolist() == expected.counts.tolist()
    assert sums.vectors == pytest.approx(expected.vectors, rel=1e-9)


def test_refinement_bounds_partition_size_regardless_of_input_partitioning(
    spark, monkeypatch
):
    df = make_terms_df(spark, 1000, tasks=1)
    featurizer = make_random_word_vectors(8)
    models = [
        ClusterModel(f"k{k}", featurizer, Centres.flat(featurizer.embeddings[:k] / 4))
        for k in (2, 3)
    ]
    monkeypatch.setattr(refinement, "MAX_VECTORS_PER_TASK", 400)
    repartitioned_df = refinement.materialize_model_inputs(df, models)
    assert repartitioned_df.rdd.glom().map(len).collect() == [200] * 5
    for actual, expected in zip(
        refinement.refine_models(repartitioned_df, models),
        refinement.refine_models(df, models),
    ):
        assert actual.iterations == expected.iterations
        assert actual.refined.centres.matrix == pytest.approx(
            expected.refined.centres.matrix
        )


def test_tree_assignment_uses_one_dot_product_per_split_and_leaves_ties_unresolved(
    monkeypatch,
):
    node_specs = [(-1, None, 0), (-2, -1, -2), (2, -1, 2), (0, -2, -3), (1, -2, -1)]
    tree = Centres(
        Node(node_id, parent_id, [centre]) for node_id, parent_id, centre in node_specs
    )
    boundary_points = DenseVectors(np.array([[0.0], [-2], [5]]))
    assert tree.clear_slots(boundary_points) is None

    points = np.random.default_rng(1).normal(0, 3, (200, 1))
    product_counts = []
    original_dot = DenseVectors.dot
    expected = tree.assign(DenseVectors(points))[0]
    monkeypatch.setattr(
        DenseVectors,
        "dot",
        lambda x, y: product_counts.append(len(y)) or original_dot(x, y),
    )
    assert tree.clear_slots(DenseVectors(points)).tolist() == expected.tolist()
    assert product_counts == [2]
