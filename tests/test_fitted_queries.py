"""NumPy-based property checks for queries whose clusters depend on random initialisation."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from stockpot.plans import experiments, features
from tests import brute_force
from tests.comparing import expected_rows, collect_rows


def column(rows: list[dict], name: str) -> np.ndarray:
    return np.array([row[name] for row in rows])


def align_rows(
    rows: list[dict], expected_by_key: dict, *key_columns: str
) -> list[dict]:
    """Return rows in the key order of ``expected_by_key``, requiring exactly one row per key."""
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows) == len(expected_by_key)
    return [rows_by_key[key] for key in expected_by_key]


def assert_good_clusters(points, rows, k=10, min_nearest_fraction=0.9):
    labels = column(rows, "cluster")
    assert set(labels) <= set(range(k))
    assert len(set(labels)) >= k - 1
    assert brute_force.equal_points_share_a_label(points, labels)
    assert brute_force.share_nearest_own_mean(points, labels) >= min_nearest_fraction
    if "cluster_rows" in rows[0]:
        assert list(column(rows, "cluster_rows")) == brute_force.group_sizes(labels)
    if "silhouette" in rows[0]:
        expected = brute_force.silhouette(points, labels)
        assert column(rows, "silhouette") == pytest.approx(expected)


@pytest.fixture(scope="module")
def recipe_terms(awkward_dir) -> dict[tuple, list[str]]:
    rows = expected_rows("remove_stop_words", awkward_dir)
    return {(row["row_id"],): row["terms"].split() for row in rows}


@pytest.fixture(scope="module")
def recipe_points(spark, recipe_terms) -> np.ndarray:
    return brute_force.tfidf_matrix(list(recipe_terms.values()))


def test_kmeans_dense_vectors(spark, awkward_dir):
    embeddings = pq.read_table(f"{awkward_dir}/embeddings.parquet").to_pylist()
    vectors = {
        (row["vec_id"],): np.array(row["embedding"] or [], dtype=float)
        for row in embeddings
    }
    valid_vectors = {
        key: v for key, v in vectors.items() if len(v) == 64 and np.isfinite(v).all()
    }
    rows = align_rows(
        collect_rows(experiments.kmeans_dense_vectors(spark, awkward_dir)),
        valid_vectors,
        "vec_id",
    )
    assert_good_clusters(np.array(list(valid_vectors.values())), rows)


def _saved_features(data_dir: str, model: dict, row_ids: list[int]) -> np.ndarray:
    if model["feature_method"] == "word2vec":
        rows = expected_rows("recipe_embeddings", data_dir)
        return np.array(
            [r["features"] for r in rows if r["model_name"] == model["model_name"]]
        )
    counts = np.zeros((len(row_ids), 8000))
    for row in expected_rows("hashed_term_counts", data_dir):
        counts[row_ids.index(row["row_id"]), row["bucket"]] = row["term_count"]
    return counts * model["idf"]
