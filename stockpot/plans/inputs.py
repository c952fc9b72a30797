"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from stockpot.models.catalog import ModelTables
from stockpot.models.cleaner import Cleaner
from stockpot.models.featurizers import WORD2VEC
from stockpot.models.model import ClusterModel
from stockpot.sources.tables import read_repartitioned, read_table
from stockpot.sources.topic import RECIPE_TOPIC


def cleaner(spark: SparkSession, data_dir: str) -> Cleaner:
    """Build a ``Cleaner`` from the default rules and the ``stop_words`` table."""
    return Cleaner.from_table(read_table(spark, data_dir, "stop_words"))


def read_usable_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recipes that have at least one token, adding ``tokens`` and ``terms``."""
    return cleaner(spark, data_dir).usable(
        read_repartitioned(spark, data_dir, "recipes")
    )


def read_recipe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recipe topic's stored messages, including duplicate deliveries."""
    return read_repartitioned(spark, data_dir, "topic_messages").filter(
        f"topic = '{RECIPE_TOPIC}'"
    )


def read_model_tables(spark: SparkSession, data_dir: str) -> ModelTables:
    """Read the tables that store the saved models."""
    table_names = ("saved_models", "model_centres", "model_words")
    return ModelTables(*[read_table(spark, data_dir, name) for name in table_names])


def saved_models(spark: SparkSession, data_dir: str) -> list[ClusterModel]:
    """Return the loadable saved models in name order, configured with the ``stop_words`` table."""
    return read_model_tables(spark, data_dir).load(cleaner(spark, data_dir))


def load_recipes_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[ClusterModel]]:
    """Load the usable recipes and the saved models with a shared cleaner."""
    shared_cleaner = cleaner(spark, data_dir)
    recipes_df = shared_cleaner.usable(read_repartitioned(spark, data_dir, "recipes"))
    return recipes_df, read_model_tables(spark, data_dir).load(shared_cleaner)


def load_word2vec_models(spark: SparkSession, data_dir: str) -> list[ClusterModel]:
    """Load the saved models that use Word2Vec features."""
    return [m for m in saved_models(spark, data_dir) if m.featurizer.method == WORD2VEC]
