"""Brute-force NumPy reference implementations of the metrics used to validate fitted models."""

from collections import Counter

import numpy as np
from pyspark.ml.feature import HashingTF


def tfidf_matrix(
    term_lists: list[list[str]],
    train_mask: np.ndarray | None = None,
    num_features: int = 8000,
    min_doc_freq: int = 5,
) -> np.ndarray:
    """Compute TF-IDF over the hash buckets in use, fitting IDF on all rows or on ``train_mask``."""
    hashing_tf = HashingTF(numFeatures=num_features)
    term_to_bucket = {
        term: hashing_tf.indexOf(term) for term in set().union(*term_lists)
    }
    bucket_to_column = {
        bucket: n for n, bucket in enumerate(set(term_to_bucket.values()))
    }
    counts = np.zeros((len(term_lists), len(bucket_to_column)))
    for row, terms in enumerate(term_lists):
        for term in terms:
            counts[row, bucket_to_column[term_to_bucket[term]]] += 1
    training = counts if train_mask is None else counts[train_mask]
    doc_freq = (training > 0).sum(axis=0)
    return counts * np.where(
        doc_freq >= min_doc_freq, np.log((len(training) + 1) / (doc_freq + 1)), 0
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances by direct subtraction."""
    return np.stack([((points - other) ** 2).sum(axis=1) for other in others], axis=1)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each row's silhouette coefficient from pairwise squared distances."""
    scores = []
    for distances, label in zip(squared_distances(points, points), labels):
        num_peers = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(num_peers, 1)
        inter_dist = min(
            distances[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if num_peers
            else 0.0
        )
    return np.array(scores)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float | None:
    """Return the mean silhouette coefficient, or None if there are fewer than two clusters."""
    return silhouette_scores(points, labels).mean() if len(set(labels)) > 1 else None


def share_nearest_own_mean(
    points: np.ndarray, labels: np.ndarray, train_mask: np.ndarray | bool = True
) -> float:
    """Return the fraction of rows assigned to their nearest centroid, allowing ties."""
    clusters, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[(labels == cluster) & train_mask].mean(axis=0) for cluster in clusters]
    )
    distances = squared_distances(points, centroids)
    return np.mean(
        distances[np.arange(len(points)), assignments] <= distances.min(axis=1) + 1e-9
    )


def equal_points_share_a_label(points: np.ndarray, labels: np.ndarray) -> bool:
    """Return whether identical points always have the same label."""
    keys = [point.round(9).tobytes() for point in points]
    return len(set(zip(keys, labels))) == len(set(keys))


def adjusted_rand(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    """Compute the adjusted Rand index from all pairs of rows."""
    pair_indices = np.triu_indices(len(labels_a), 1)
    a = (labels_a[:, None] == labels_a)[pair_indices]
    b = (labels_b[:, None] == labels_b)[pair_indices]
    expected_index = a.sum() * b.sum() / len(a)
    return ((a & b).sum() - expected_index) / ((a.sum() + b.sum()) / 2 - expected_index)


def group_sizes(labels: np.ndarray) -> list[int]:
    """Return, for each row, the number of rows with the same label."""
    sizes = Counter(labels)
    return [sizes[label] for label in labels]
