"""Import externally fitted models without retraining them.

An imported model keeps its cluster numbers, feature width and stop words.
"""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import BisectingKMeansModel, KMeansModel
from pyspark.ml.feature import HashingTF, IDFModel, StopWordsRemover, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col, lit, struct, to_json

from stockpot.errors import ModelUnavailableError
from stockpot.models.catalog import MAX_MODELS, ModelTables
from stockpot.models.centres import Centres, Node
from stockpot.models.cleaner import Cleaner
from stockpot.models.featurizers import Featurizer, TfIdf, WordVectors
from stockpot.models.model import BISECTING, KMEANS, NAME_PREFIX, ClusterModel
from stockpot.runtime import storage
from stockpot.runtime.execution import collect_at_most


def import_model(spark: SparkSession, path: str, name: str) -> ClusterModel:
    """Import a saved ``PipelineModel`` that maps tokens to clusters.

    The stages must be optional stop word removers, then TF-IDF or Word2Vec of any width, then
    Euclidean k-means or bisecting k-means. Anything else raises ``ModelUnavailableError``.
    """
    if not storage.exists(spark, f"{path}/metadata"):
        raise ModelUnavailableError(f"There is no Spark ML model at {path}")
    stages = list(PipelineModel.load(path).stages)
    stop_words = set()
    while stages and isinstance(stages[0], StopWordsRemover):
        stop_words |= _stop_words(stages.pop(0))
    featurizer = _featurizer(stages[:-1])
    match clusterer := stages[-1]:
        case KMeansModel() if clusterer.getDistanceMeasure() == "euclidean":
            algo = KMEANS
            centres = Centres.flat(clusterer.clusterCenters())
        case BisectingKMeansModel() if clusterer.getDistanceMeasure() == "euclidean":
            algo = BISECTING
            centres = _read_bisecting_tree(spark, f"{path}/stages/*_{clusterer.uid}")
        case _:
            raise ModelUnavailableError(
                f"Cannot import the clustering stage {clusterer}"
            )
    if centres.matrix.shape[1] != featurizer.width:
        raise ModelUnavailableError(
            f"Cannot import {path}: its features are {featurizer.width} wide, "
            f"but its centres {centres.matrix.shape[1]}"
        )
    cleaner = Cleaner(frozenset(stop_words))
    return ClusterModel(name, featurizer, centres, algo, clusterer.getK(), cleaner)


def import_tables(
    entries: DataFrame, centres: DataFrame, words: DataFrame
) -> list[ClusterModel]:
    """Import models exported as tables by another tool, each with its own ``stop_words``.

    The schemas match ``ModelTables``, except that ``entries`` has a ``stop_words`` array and does
    not need ``is_folder``. Feature width is inferred from the centres. An unknown feature method,
    missing data or mismatched widths raise ``ModelUnavailableError``.
    """
    widths = centres.groupBy("model_name").agg(
        F.max(array_size("centre")).alias("feature_width")
    )
    cleaner_json = to_json(struct(array_compact("stop_words").alias("stop_words")))
    enriched_entries = entries.join(widths, "model_name", "left").withColumns(
        {"is_folder": lit(True), "cleaner": cleaner_json}
    )
    models = ModelTables(enriched_entries, centres, words).load()
    entry_rows = collect_at_most(
        entries.select("model_name"), MAX_MODELS, "models to import"
    )
    rejected = {row.model_name for row in entry_rows} - {model.name for model in models}
    if rejected:
        raise ModelUnavailableError(
            f"Cannot import {', '.join(sorted(rejected))}: a model needs a name that starts with "
            f"{NAME_PREFIX}, a known feature method, and finite parts of one width"
        )
    return models


def _stop_words(remover: StopWordsRemover) -> set[str]:
    """Return the stage's stop words that can match tokens, which are always lowercase."""
    case_sensitive = remover.getCaseSensitive()
    return {
        word
        for word in remover.getStopWords()
        if not case_sensitive or word == word.lower()
    }


def _featurizer(stages: list[Transformer]) -> Featurizer:
    match stages:
        case [
            HashingTF() as hashing_tf,
            IDFModel() as idf_model,
        ] if not hashing_tf.getBinary():
            idf = idf_model.idf.toArray()
            width = hashing_tf.getNumFeatures()
            if len(idf) != width:
                raise ModelUnavailableError(
                    f"Cannot import {len(idf)} weights for {width} buckets"
                )
            return TfIdf(idf)
        case [Word2VecModel() as word2vec]:
            # Safe to collect: Spark ML has already loaded these vectors into a single process.
            embedding = vector_to_array(col("vector"), "float32").alias("embedding")
            return WordVectors.from_arrow(
                word2vec.getVectors().select("word", embedding).toArrow()
            )
    raise ModelUnavailableError(f"Cannot import the feature stages {stages}")


def _read_bisecting_tree(spark: SparkSession, stage_path: str) -> Centres:
    """Read a bisecting model's nodes from Parquet, since the Python API only exposes the leaves."""
    nodes = spark.read.parquet(f"{stage_path}/data/data").collect()
    parent_by_child = {
        child: node["index"] for node in nodes for child in node["children"]
    }
    return Centres(
        Node(
            node["index"], parent_by_child.get(node["index"]), node["center"].toArray()
        )
        for node in nodes
    )
