"""A cluster model, the spec that asks for one, and the settings that it is fitted with."""

from dataclasses import dataclass
from typing import NamedTuple

from stockpot.errors import ConfigurationError
from stockpot.models.centres import Centres
from stockpot.models.cleaner import Cleaner
from stockpot.models.featurizers import (
    EMBEDDING_WIDTH,
    HASH_BUCKETS,
    MIN_ROW_FREQUENCY,
    TFIDF,
    WORD2VEC,
    Featurizer,
)

KMEANS = "kmeans"
BISECTING = "bkm"
NAME_PREFIX = "recipe_cluster_model_"
DEFAULT_CLUSTERS = 10
# A fit needs at least this many rows for each cluster.
ROWS_PER_CLUSTER = 2


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Everything that is needed to give raw text a cluster, whether just fitted or loaded.

    ``min_rows`` records how frequent a bucket or term had to be for the model to learn from it.
    """

    name: str
    featurizer: Featurizer
    centres: Centres
    algo: str | None = None
    k: int | None = None
    cleaner: Cleaner = Cleaner()
    min_rows: int | None = None


@dataclass(frozen=True)
class FitSettings:
    """The widths of both kinds of features, the rows that a bucket or term needs, and the tasks.

    k-means seeds itself task by task, so ``tasks`` shapes the model. By default it follows the
    number of rows, and never the size of the cluster.
    """

    buckets: int = HASH_BUCKETS
    dimensions: int = EMBEDDING_WIDTH
    min_rows: int = MIN_ROW_FREQUENCY
    tasks: int | None = None

    def __post_init__(self):
        if any(value is not None and value < 1 for value in vars(self).values()):
            raise ConfigurationError(f"All settings must be positive: {self}")


class ModelSpec(NamedTuple):
    """A model to train. ``data_fraction_idx`` is the number of the slice to train on."""

    spec_id: str
    algo: str
    feature_method: str
    k: int
    data_fraction_idx: int


KMEANS_TFIDF = ModelSpec("v1", KMEANS, TFIDF, DEFAULT_CLUSTERS, 0)
BISECTING_TFIDF = ModelSpec("v2", BISECTING, TFIDF, DEFAULT_CLUSTERS, 1)
KMEANS_WORD2VEC = ModelSpec("v3", KMEANS, WORD2VEC, DEFAULT_CLUSTERS, 2)
STANDARD_SPECS = (KMEANS_TFIDF, BISECTING_TFIDF, KMEANS_WORD2VEC)
