"""Streaming k-means: incrementally update saved centres from new recipes between retrainings."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from stockpot.models.model import ClusterModel
from stockpot.operators.cluster_sums import ClusterSums, compute_cluster_sums
from stockpot.operators.labelling import group_by_cleaner
from stockpot.operators.refinement import (
    compute_centre_shifts,
    filter_flat_models,
    update_centres,
)
from stockpot.runtime.execution import create_local_df
from stockpot.streaming.job import StreamJob
from stockpot.streaming.repeats import extract_message_texts
from stockpot.streaming.tables import AppendTable

_CENTRE_SCHEMA = (
    "model_name string, cluster bigint, recipe_count bigint, weight double, centre_shift double, "
    "centre array<double>"
)


class _MovingModel(NamedTuple):
    """A model's saved and current state, with cumulative recipe counts and weights per centre."""

    saved: ClusterModel
    current: ClusterModel
    counts: np.ndarray
    weights: np.ndarray

    @classmethod
    def restore(
        cls, saved_model: ClusterModel, rows: Sequence[Row], initial_weight: float
    ) -> "_MovingModel":
        """Restore state from ``rows``. If empty, use the saved centres with ``initial_weight``."""
        if not rows:
            num_centres = len(saved_model.centres.matrix)
            return cls(
                saved_model,
                saved_model,
                np.zeros(num_centres),
                np.full(num_centres, initial_weight),
            )
        sorted_rows = sorted(rows, key=lambda row: row.cluster)
        centres = saved_model.centres.moved_to(
            np.array([row.centre for row in sorted_rows])
        )
        counts, weights = np.array(
            [(row.recipe_count, row.weight) for row in sorted_rows]
        ).T
        return cls(saved_model, replace(saved_model, centres=centres), counts, weights)

    def after(self, cluster_sums: ClusterSums, decay: float) -> "_MovingModel":
        """Return the state after decaying the weights and applying one micro-batch's sums."""
        decayed_weights = self.weights * decay
        updated_model = update_centres(self.current, cluster_sums, decayed_weights)
        return _MovingModel(
            self.saved,
            updated_model,
            self.counts + cluster_sums.counts,
            decayed_weights + cluster_sums.counts,
        )

    def rows(self) -> list[tuple]:
        """Serialize the state as one row per centre."""
        centres = self.current.centres
        shifts = compute_centre_shifts(self.saved, self.current)
        columns = (
            centres.numbers,
            self.counts.astype(int),
            self.weights,
            shifts,
            centres.matrix,
        )
        return [(self.saved.name, *values) for values in zip(*columns)]


class CentreUpdater(StreamJob):
    """Updates cluster centres from the recipes assigned to them in each micro-batch.

    A centre is the weighted mean of its saved position, which counts as ``saved_weight`` recipes,
    and its assigned recipes. Weights are multiplied by ``decay`` before each micro-batch: 1 keeps
    all history, and lower values adapt to drift. Tree models are excluded because their nodes
    cannot be updated independently. ``history`` stores the centres after every micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: Sequence[ClusterModel],
        saved_weight: float = 100.0,
        decay: float = 1.0,
    ):
        super().__init__(spark, folder)
        self.saved_models = filter_flat_models(models)
        self.saved_weight = saved_weight
        self.decay = decay
        self.history = AppendTable(spark, f"{folder}/centres", _CENTRE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to messages with ingredient text and deduplicate them."""
        return extract_message_texts(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one k-means update to the centres from the previous micro-batch."""
        previous_states = self._restore(self.history.read_before(batch_id))
        sums_by_model = {}
        for cleaner, models in group_by_cleaner(
            [state.current for state in previous_states]
        ).items():
            sums_by_model |= compute_cluster_sums(cleaner.usable(batch_df), models)
        updated_states = [
            state.after(sums_by_model[state.saved.name], self.decay)
            for state in previous_states
        ]
        centre_rows = [row for state in updated_states for row in state.rows()]
        self.history.append(
            create_local_df(self.spark, centre_rows, _CENTRE_SCHEMA).coalesce(1),
            batch_id,
        )

    def centres(self) -> DataFrame:
        """Return the latest centres with recipe count, weight and shift from the saved position."""
        return self.history.read_latest()

    def current_models(self) -> list[ClusterModel]:
        """Return the models with their latest centres, ready for scoring or saving."""
        return [state.current for state in self._restore(self.centres())]

    def _restore(self, centres_df: DataFrame) -> list[_MovingModel]:
        rows = centres_df.collect()
        return [
            _MovingModel.restore(
                model,
                [row for row in rows if row.model_name == model.name],
                self.saved_weight,
            )
            for model in self.saved_models
        ]
