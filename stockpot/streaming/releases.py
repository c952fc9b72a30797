"""Retrain models as batch files accumulate, and switch live scoring to each new release."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockpot.functions.columns import lookup
from stockpot.functions.file_names import closing_time_sort_key
from stockpot.jobs.training import train_specs, training_report
from stockpot.models.cleaner import Cleaner
from stockpot.models.folder import ModelFolder, read_models
from stockpot.models.model import ClusterModel
from stockpot.operators.requests import RESPONSE_SCHEMA, REQUEST_KEY, score_requests
from stockpot.operators.slices import Slices
from stockpot.runtime import storage
from stockpot.runtime.execution import broadcast_if_small
from stockpot.sources.batch_files import listed_files, read_records
from stockpot.streaming.job import StreamJob
from stockpot.streaming.repeats import deduplicate_stream
from stockpot.streaming.tables import AppendTable, delivery_path, list_deliveries


class ModelReleases:
    """Versioned model releases. Each release is published atomically and is immutable."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def numbers(self) -> list[int]:
        """List the published release versions, oldest first."""
        return list_deliveries(self.spark, self.folder)

    def draft(self) -> ModelFolder:
        """Return a new staging model folder that is hidden from readers until published."""
        return ModelFolder(self.spark, f"{self.folder}/_draft-{uuid.uuid4().hex}")

    def publish(self, draft: ModelFolder, version: int) -> None:
        """Publish a draft as the given release version."""
        storage.move(self.spark, draft.path, delivery_path(self.folder, version))

    def newest(self, versions: Sequence[int]) -> dict[str, tuple[int, ClusterModel]]:
        """Load each model from the last release in ``versions`` that contains it."""
        latest_by_name = {}
        for version in versions:
            paths = ModelFolder(self.spark, delivery_path(self.folder, version)).paths()
            latest_by_name |= {name: (version, path) for name, path in paths.items()}
        if not latest_by_name:
            return {}
        models = read_models(
            self.spark, {name: path for name, (_, path) in latest_by_name.items()}
        ).load()
        return {model.name: (latest_by_name[model.name][0], model) for model in models}


class ModelRetrainer(StreamJob):
    """Ingests batch files and retrains the specs when the file count grows by fraction ``growth``.

    Each file is parsed and cleaned once. Retraining on a geometric schedule keeps the total
    training cost within a constant factor of the last run. Each release contains its models and a
    ``report`` table of their silhouette scores and cluster sizes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs_df: DataFrame,
        cleaner: Cleaner,
        growth: float = 0.25,
    ):
        super().__init__(spark, folder)
        self.specs = specs_df
        self.cleaner = cleaner
        self.growth = growth
        self.releases = ModelReleases(spark, f"{folder}/releases")
        self._files = AppendTable(spark, f"{folder}/files", "file_name string")
        self._records = AppendTable(
            spark, f"{folder}/records", "file_name string, terms array<string>"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store the new records and, if retraining is due, publish release version ``batch_id``."""
        self._files.append(listed_files(batch_df), batch_id)
        self._records.append(
            self.cleaner.usable(read_records(batch_df, ["ner"])), batch_id
        )
        if not self._is_due():
            return
        slices = Slices.of(self._files.read(), closing_time_sort_key(col("file_name")))
        # Slice assignment parses the file name, so compute it per file rather than per record.
        file_slices_df = slices.files.select(
            "file_name", slices.first_slice().alias("first_slice")
        )
        sliced_df = self._records.read().join(
            broadcast_if_small(file_slices_df.distinct()), "file_name"
        )
        training_df = storage.materialize(sliced_df.select("first_slice", "terms"))
        draft = self.releases.draft()
        report_df = training_report(
            self.spark, train_specs(training_df, self.specs, draft, self.cleaner)
        )
        storage.commit_table(report_df.coalesce(1), f"{draft.path}/report")
        self.releases.publish(draft, batch_id)

    def _is_due(self) -> bool:
        latest_version = max(self.releases.numbers(), default=-1)
        trained_file_count = self._files.read(range(latest_version + 1)).count()
        new_file_count = self._files.read().count() - trained_file_count
        return new_file_count > 0 and new_file_count >= self.growth * trained_file_count


class LatestModelScorer(StreamJob):
    """Scores each request exactly once using the latest release of the requested model.

    Models are swapped only between micro-batches, so no request is lost or scored by a partially
    saved model. ``model_release`` is null for responses produced by one of the ``initial_models``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        releases: ModelReleases,
        initial_models: Sequence[ClusterModel] = (),
    ):
        super().__init__(spark, folder)
        self.releases = releases
        self.answers = AppendTable(
            spark, f"{folder}/answers", f"{RESPONSE_SCHEMA}, model_release int"
        )
        self._serving = {model.name: (None, model) for model in initial_models}
        self._last_seen = -1

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate the requests."""
        return deduplicate_stream(stream_df, REQUEST_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load any new releases, then score the requests and append the responses."""
        new_versions = [
            version for version in self.releases.numbers() if version > self._last_seen
        ]
        self._serving |= self.releases.newest(new_versions)
        self._last_seen = max(new_versions, default=self._last_seen)
        responses_df = score_requests(
            batch_df, [model for _, model in self._serving.values()]
        )
        version_by_model = {
            name: version for name, (version, _) in self._serving.items()
        }
        model_release = lookup(col("model_used"), version_by_model, "int")
        self.answers.append(
            responses_df.withColumn("model_release", model_release), batch_id
        )
