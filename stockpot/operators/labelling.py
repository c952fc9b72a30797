"""Apply models to rows in a single pass per model group, without a shuffle.

Models are shipped in the task closure, in groups of bounded size. Most functions expect a ``terms``
column; ``apply_per_cleaner`` and ``clean_by_selected_model`` derive it with each model's cleaner.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from stockpot.functions.columns import with_pushdown_barrier, constant_array, lookup
from stockpot.models.centres import group_models_by_size
from stockpot.models.cleaner import Cleaner
from stockpot.models.featurizers import Featurizer, TfIdf, WordTable
from stockpot.models.model import ClusterModel
from stockpot.models.vectors import list_array
from stockpot.operators.tfidf import with_buckets
from stockpot.operators.word_vectors import join_embeddings

# Given a model and a batch of its featurizer's column, returns one array per output column.
Measure = Callable[[ClusterModel, pa.Array], Sequence[np.ndarray | pa.Array]]

_NO_MODEL = -1
# Maximum number of row-to-centre distances (32 MB) a task holds in memory at a time.
_MAX_DISTANCES = 4_000_000


def split_model_groups(models: Sequence[ClusterModel]) -> list[list[ClusterModel]]:
    """Split models into groups small enough to apply in one pass. There is usually one group."""
    return group_models_by_size(models, lambda model: model.centres.matrix.size)


def max_rows_per_batch(num_centres: int) -> int:
    """Return the largest row count whose distances to ``num_centres`` centres fit in memory."""
    return max(_MAX_DISTANCES // num_centres, 1)


def iter_bounded_batches(
    batches: Iterator[pa.RecordBatch], models: Sequence[ClusterModel]
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the distance matrix for any one model fits in memory."""
    max_rows = max_rows_per_batch(
        max((len(model.centres.matrix) for model in models), default=1)
    )
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def group_by_cleaner(
    models: Sequence[ClusterModel],
) -> dict[Cleaner, list[ClusterModel]]:
    """Group models by cleaner. Return a single empty group if there are no models."""
    groups = defaultdict(list)
    for model in models:
        groups[model.cleaner].append(model)
    return dict(groups) or {Cleaner(): []}


def apply_per_cleaner(
    rows: DataFrame,
    models: Sequence[ClusterModel],
    transform: Callable[[DataFrame, Sequence[ClusterModel]], DataFrame],
    column: str = "ner",
) -> DataFrame:
    """Clean raw text with each cleaner, apply its models to the usable rows and union the results."""
    results = (
        transform(cleaner.usable(rows, column), group)
        for cleaner, group in group_by_cleaner(models).items()
    )
    return reduce(DataFrame.union, results)


def clean_by_selected_model(
    rows: DataFrame, models: Sequence[ClusterModel], column: str, chosen_by: str
) -> DataFrame:
    """Add ``tokens`` and ``terms`` using the cleaner of the model named in column ``chosen_by``."""
    *other_groups, (fallback_cleaner, _) = group_by_cleaner(models).items()
    tokens = fallback_cleaner.tokens(rows, column)
    terms = fallback_cleaner.terms()
    for cleaner, group in other_groups:
        is_selected = col(chosen_by).isin([model.name for model in group])
        tokens = when(is_selected, cleaner.tokens(rows, column)).otherwise(tokens)
        terms = when(is_selected, cleaner.terms()).otherwise(terms)
    return rows.withColumn("tokens", with_pushdown_barrier(tokens)).withColumn(
        "terms", terms
    )


def select_feature_inputs(
    rows: DataFrame, featurizers: Sequence[Featurizer], *keep: str
) -> DataFrame:
    """Select ``keep`` and the featurizers' input columns, deriving any missing inputs."""
    for featurizer in featurizers:
        if featurizer.column in rows.columns:
            continue
        if isinstance(featurizer, TfIdf):
            rows = with_buckets(rows, featurizer.width)
        elif isinstance(featurizer, WordTable):
            rows = join_embeddings(rows, featurizer)
    columns = dict.fromkeys([*keep, *[featurizer.column for featurizer in featurizers]])
    return rows.select(*columns) if columns else rows.limit(0)


def select_model_inputs(
    rows: DataFrame, models: Sequence[ClusterModel], *keep: str
) -> DataFrame:
    """Select ``keep`` and the models' input columns."""
    return select_feature_inputs(rows, [model.featurizer for model in models], *keep)


def model_name_at(index: Column | str, models: Sequence[ClusterModel]) -> Column:
    """Look up a model's name by its index in ``models``."""
    return get(constant_array([model.name for model in models], "string"), index)


def apply_models(
    rows: DataFrame,
    models: Sequence[ClusterModel],
    measure: Measure,
    output_ddl: str,
    keep: Sequence[str] = (),
    chosen_by: str | None = None,
) -> DataFrame:
    """Return ``model_name``, the ``keep`` columns and the ``output_ddl`` columns from ``measure``.

    Every model is applied to every row, unless the ``chosen_by`` column selects one model per
    row. In that case, rows that match no model pass through with null outputs.
    """
    first_group, *other_groups = split_model_groups(models)
    passes = [(rows, group) for group in (first_group, *other_groups)]
    if chosen_by and other_groups:
        group_by_name = {
            model.name: i for i, group in enumerate(other_groups, 1) for model in group
        }
        group_index = coalesce(lookup(col(chosen_by), group_by_name, "int"), lit(0))
        passes = [
            (rows.where(group_index == i), group) for i, (_, group) in enumerate(passes)
        ]
    results = (
        _apply_model_group(df, group, measure, output_ddl, keep, chosen_by)
        for df, group in passes
    )
    return reduce(DataFrame.union, results)


def _apply_model_group(
    rows: DataFrame,
    models: Sequence[ClusterModel],
    measure: Measure,
    output_ddl: str,
    keep: Sequence[str],
    chosen_by: str | None,
) -> DataFrame:
    routing_cols = [] if chosen_by is None else ["model_index"]
    if routing_cols:
        index_by_name = {model.name: index for index, model in enumerate(models)}
        selected_index = coalesce(
            lookup(col(chosen_by), index_by_name, "int"), lit(_NO_MODEL)
        )
        rows = rows.withColumn("model_index", selected_index)
    inputs = select_model_inputs(rows, models, *keep, *routing_cols)
    measure_schema = StructType.fromDDL(output_ddl)
    passthrough_fields = [inputs.schema[name] for name in keep]
    schema = StructType(
        [
            StructField("model_index", IntegerType()),
            *passthrough_fields,
            *measure_schema,
        ]
    )
    names = schema.names
    types = to_arrow_schema(measure_schema).types

    def measure_batch(batch: pa.RecordBatch, index: int) -> pa.RecordBatch:
        if index == _NO_MODEL:
            results = [pa.nulls(batch.num_rows, data_type) for data_type in types]
        else:
            results = measure(models[index], batch[models[index].featurizer.column])
        indexes = np.full(batch.num_rows, index, dtype=np.int32)
        return pa.record_batch(
            [indexes, *[batch[name] for name in keep], *results], names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, models):
            if routing_cols:
                indexes = batch["model_index"].to_numpy()
                for index in np.unique(indexes):
                    yield measure_batch(batch.filter(indexes == index), index)
            else:
                for index in range(len(models)):
                    yield measure_batch(batch, index)

    model_name = model_name_at("model_index", models).alias("model_name")
    return inputs.mapInArrow(process_partition, schema).select(model_name, *names[1:])


def label(
    rows: DataFrame,
    models: Sequence[ClusterModel],
    keep: Sequence[str] = (),
    chosen_by: str | None = None,
) -> DataFrame:
    """Predict each row's ``cluster`` and its squared ``distance`` to the cluster centre."""

    def predict(model: ClusterModel, column: pa.Array):
        slots, distances = model.centres.assign(model.featurizer.vectors(column))
        return model.centres.numbers[slots], distances

    return apply_models(
        rows, models, predict, "cluster bigint, distance double", keep, chosen_by
    )


def label_text(
    rows: DataFrame,
    models: Sequence[ClusterModel],
    keep: Sequence[str] = (),
    column: str = "ner",
) -> DataFrame:
    """Clean and label raw text with every model, using only that model's settings."""
    return apply_per_cleaner(
        rows, models, lambda usable_rows, group: label(usable_rows, group, keep), column
    )


def label_wide(
    rows: DataFrame, models: Sequence[ClusterModel], keep: Sequence[str] = ()
) -> DataFrame:
    """Return a ``clusters`` array per row, in model order, to avoid joining per-model results."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, models):
            clusters = np.empty((batch.num_rows, len(models)), dtype=np.int64)
            for index, model in enumerate(models):
                vectors = model.featurizer.vectors(batch[model.featurizer.column])
                clusters[:, index] = model.centres.numbers[
                    model.centres.assign(vectors)[0]
                ]
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(models)
            cluster_lists = pa.ListArray.from_arrays(offsets, clusters.ravel())
            yield pa.record_batch(
                [*[batch[name] for name in keep], cluster_lists], [*keep, "clusters"]
            )

    inputs = select_model_inputs(rows, models, *keep)
    passthrough_fields = [inputs.schema[name] for name in keep]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL("clusters array<bigint>")]
    )
    return inputs.mapInArrow(process_partition, schema)


def count_known_terms(
    rows: DataFrame,
    models: Sequence[ClusterModel],
    keep: Sequence[str] = (),
    chosen_by: str | None = None,
) -> DataFrame:
    """Compute ``known_terms``, the number of terms in each row that contribute to its features."""

    def count_terms(model: ClusterModel, column: pa.Array):
        return [model.featurizer.known_terms(column)]

    return apply_models(rows, models, count_terms, "known_terms int", keep, chosen_by)


def embed(
    rows: DataFrame, models: Sequence[ClusterModel], keep: Sequence[str] = ()
) -> DataFrame:
    """Compute ``known_terms``, ``features``, ``norm`` and ``cluster`` per row from word vectors."""

    def embed_batch(model: ClusterModel, column: pa.Array):
        vectors = model.featurizer.vectors(column)
        norms = np.sqrt(vectors.squared_norms())
        clusters = model.centres.numbers[model.centres.assign(vectors)[0]]
        return model.featurizer.known_terms(column), vectors.to_arrow(), norms, clusters

    output_ddl = "known_terms int, features array<double>, norm double, cluster bigint"
    return apply_models(rows, models, embed_batch, output_ddl, keep)


def explain_predictions(
    rows: DataFrame,
    models: Sequence[ClusterModel],
    keep: Sequence[str] = (),
    chosen_by: str | None = None,
) -> DataFrame:
    """Return each row's ``known_terms``, non-zero feature positions and values, and ``cluster``."""

    def explain_batch(model: ClusterModel, column: pa.Array):
        vectors = model.featurizer.vectors(column)
        row_indexes, positions, values = vectors.nonzero()
        return (
            model.featurizer.known_terms(column),
            list_array(row_indexes, positions.astype("int32"), len(column)),
            list_array(row_indexes, values, len(column)),
            model.centres.numbers[model.centres.assign(vectors)[0]],
        )

    output_ddl = (
        "known_terms int, feature_positions array<int>, feature_values array<double>, "
        "cluster bigint"
    )
    return apply_models(rows, models, explain_batch, output_ddl, keep, chosen_by)


def feature_width(models: Sequence[ClusterModel]) -> Column:
    """Look up the feature vector dimension for each row's ``model_name``."""
    widths = {model.name: model.featurizer.width for model in models}
    return lookup(col("model_name"), widths, "int").alias("feature_width")
