"""Refine the centres of saved k-means models on new data, keeping their featurizers fixed.

Spark ML does not accept initial centres, so each iteration runs as one aggregation over the rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from stockpot.models.model import ClusterModel
from stockpot.operators.cluster_sums import ClusterSums, repeated_sums
from stockpot.operators.labelling import label, select_model_inputs
from stockpot.runtime.execution import create_local_df
from stockpot.runtime.storage import materialize

MAX_ITERATIONS = 20
# k-means has converged once no centre moves farther than this.
TOLERANCE = 0.0001
# Limit on the vectors held by one task, which holds one vector per row and model.
MAX_VECTORS_PER_TASK = 600_000


@dataclass(frozen=True)
class RefinementResult:
    """A model before and after refinement, with the number of k-means iterations run."""

    saved: ClusterModel
    refined: ClusterModel
    iterations: int


def filter_flat_models(models: Sequence[ClusterModel]) -> list[ClusterModel]:
    """Return the non-tree models, whose centres can be updated independently."""
    return [model for model in models if not model.centres.is_tree]


def update_centres(
    model: ClusterModel, sums: ClusterSums, weights: np.ndarray | None = None
) -> ClusterModel:
    """Update each centre to its cluster mean, counting the old centre as ``weights`` extra rows.

    Centres of empty clusters are left unchanged.
    """
    non_empty = sums.filled
    matrix = model.centres.matrix.copy()
    prior_weights = 0 if weights is None else weights[non_empty, None]
    totals = sums.vectors[non_empty] + prior_weights * matrix[non_empty]
    matrix[non_empty] = totals / (sums.counts[non_empty, None] + prior_weights)
    return replace(model, centres=model.centres.moved_to(matrix))


def compute_centre_shifts(before: ClusterModel, after: ClusterModel) -> np.ndarray:
    """Return the Euclidean distance that each centre has moved."""
    return np.linalg.norm(after.centres.matrix - before.centres.matrix, axis=1)


def materialize_model_inputs(
    rows: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Materialize the models' input columns, repartitioning if any partition is too large.

    Scans are split by compressed size, which can leave millions of rows in one partition.
    """
    inputs_df = materialize(select_model_inputs(rows, models))
    partition_counts = inputs_df.groupBy(spark_partition_id()).count()
    max_partition_rows, total_rows = partition_counts.agg(
        F.max("count"), F.sum("count")
    ).first()
    if not total_rows or max_partition_rows * len(models) <= MAX_VECTORS_PER_TASK:
        return inputs_df
    partitions = math.ceil(total_rows * len(models) / MAX_VECTORS_PER_TASK)
    return inputs_df.repartition(
        max(partitions, rows.sparkSession.sparkContext.defaultParallelism)
    )


def refine_models(
    rows: DataFrame, models: Sequence[ClusterModel]
) -> list[RefinementResult]:
    """Warm-start k-means from the models' centres. All unconverged models share each data pass."""
    if not models:
        return []
    results = {model.name: RefinementResult(model, model, 0) for model in models}
    featurizers = {model.name: model.featurizer for model in models}
    active, max_centres = models, max(len(model.centres.matrix) for model in models)
    with repeated_sums(rows, featurizers, max_centres) as compute_sums:
        for iteration in range(1, MAX_ITERATIONS + 1):
            if not active:
                break
            sums = compute_sums({model.name: model.centres for model in active})
            updates = [
                (model, update_centres(model, sums[model.name])) for model in active
            ]
            for _, new in updates:
                results[new.name] = RefinementResult(
                    results[new.name].saved, new, iteration
                )
            active = [
                new
                for old, new in updates
                if compute_centre_shifts(old, new).max() > TOLERANCE
            ]
    return list(results.values())


def build_refinement_report(
    rows: DataFrame, refinements: Sequence[RefinementResult]
) -> DataFrame:
    """Report each refined cluster's row count, cost and shift from the saved centre."""
    centre_shifts = create_local_df(
        rows.sparkSession,
        [
            (result.saved.name, cluster, result.iterations, shift)
            for result in refinements
            for cluster, shift in zip(
                result.saved.centres.numbers,
                compute_centre_shifts(result.saved, result.refined),
            )
        ],
        "model_name string, cluster bigint, rounds int, centre_shift double",
    )
    cluster_stats = (
        label(rows, [result.refined for result in refinements])
        .groupBy("model_name", "cluster")
        .agg(count("*").alias("recipe_count"), F.sum("distance").alias("cost"))
    )
    return (
        centre_shifts.join(cluster_stats, ["model_name", "cluster"], "left")
        .fillna(0, ["recipe_count", "cost"])
        .select(
            "model_name", "cluster", "rounds", "recipe_count", "cost", "centre_shift"
        )
    )
