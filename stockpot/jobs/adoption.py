"""Register imported models in the model folder and use them to score recipes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockpot.errors import ConfigurationError
from stockpot.functions.columns import join_words
from stockpot.models.folder import ModelFolder
from stockpot.models.model import ClusterModel
from stockpot.operators.labelling import feature_width, label_text
from stockpot.runtime.execution import run_concurrently


def register_models(models: Sequence[ClusterModel], folder: ModelFolder) -> None:
    """Save imported models. If any model name already exists, raise without saving anything."""
    conflicting_names = sorted(folder.paths().keys() & {model.name for model in models})
    if conflicting_names:
        raise ConfigurationError(
            f"{folder.path} has a model {', '.join(conflicting_names)} already"
        )
    folder.save_all(models)


def register_and_predict(
    models: Sequence[ClusterModel],
    folder: ModelFolder,
    recipes: DataFrame,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Save imported models, reload them by name, and label recipes from their raw ``ner`` column.

    Returns one row per model and usable recipe, with the model's ``feature_width``, the ``terms``
    left after removing that model's stop words, the ``cluster`` and the squared ``distance``.
    """
    register_models(models, folder)
    loaded = run_concurrently(
        folder.spark, folder.load, [model.name for model in models]
    )
    terms = join_words("terms").alias("terms")
    labelled = label_text(recipes, loaded, [*keep_cols, "terms"])
    return labelled.select(
        "model_name", *keep_cols, feature_width(loaded), terms, "cluster", "distance"
    )
