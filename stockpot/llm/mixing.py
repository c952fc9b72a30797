"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated once per epoch. An entry's virtual
finish time is the source's cumulative word count, including that entry, divided by its target.
All entries are sorted by finish time and truncated at the total budget. Each source therefore ends
up close to its target, and every prefix of the schedule has the same proportions as the full mix.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from stockpot.llm.columns import (
    random_fraction,
    row_key,
    text_or_empty,
    unique_column_name,
    words,
)
from stockpot.llm.relational import skew_join, range_count, with_running_total
from stockpot.runtime.storage import materialize

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

# Targets are reached at time 1. Later entries only fill budget left by rounding to whole documents.
_MAX_BUCKETED_FINISH_TIME = 2.0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources by name."""

    def lookup_weight(source: Column, _: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        )
        return coalesce(*cases, lit(default))

    return lookup_weight


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` to sources in round-robin order."""
    return lambda _, index: lit([float(weight) for weight in weights])[
        index % len(weights)
    ]


def _document_key() -> Column:
    return struct(row_key().alias("row"), col("source"))


@dataclass(frozen=True)
class MixPlan:
    """A mix plan, stored as three metadata-only DataFrames.

    ``sources``: ``source``, ``source_size``, ``weight`` and ``target``.
    ``documents``: one row per input row, with ``key``, ``doc_id``, ``size`` and source statistics.
    ``schedule``: one row per selected copy, with ``key``, ``doc_id``, ``size``, ``epoch``,
    ``finish_time`` and ``position``, the inclusive running word count that orders the mix.
    """

    sources: DataFrame
    documents: DataFrame
    schedule: DataFrame

    def _copies(self) -> DataFrame:
        return self.schedule.groupBy("key").agg((F.max("epoch") + 1).alias("copies"))

    def usage(self) -> DataFrame:
        """Return each input row's number of ``copies`` in the mix and its total words ``taken``."""
        copies = zeroifnull("copies")
        joined = self.documents.join(self._copies(), "key", "left")
        return joined.withColumns(
            {"taken": copies * col("size"), "copies": copies}
        ).drop("key")

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the selected rows unchanged, repeated once per copy in the mix."""
        key_col = unique_column_name(documents, "key")
        copy_col = unique_column_name(documents, "copy")
        return (
            documents.withColumn(key_col, _document_key())
            .join(self._copies().toDF(key_col, copy_col), key_col)
            .withColumn(copy_col, explode(sequence(lit(1), copy_col)))
            .drop(key_col, copy_col)
        )


def _allocate_source_targets(
    doc_sizes: DataFrame, weight_fn: WeightFunction, budget_share: float, epochs: int
) -> DataFrame:
    """Allocate the budget by weighted water-filling, redistributing any source's shortfall.

    Sources are exhausted in order of capacity / weight. Each exhausted prefix gives a candidate
    level of (budget - prefix capacity) / remaining weight; the actual level is their maximum.
    """
    size = col("source_size")
    weight = col("weight")
    source = col("queue.source")
    capacity = size * float(epochs)
    global_window = Window.partitionBy()
    capacity_window = Window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "place"
    )
    prefix_window = capacity_window.rowsBetween(Window.unboundedPreceding, -1)
    suffix_window = Window.orderBy(
        try_divide(capacity, weight).desc_nulls_first(), desc("place")
    )
    remaining_budget = budget_share * F.sum(size).over(global_window) - zeroifnull(
        F.sum(capacity).over(prefix_window)
    )
    return (
        doc_sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "place", row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        )
        .withColumn(
            "weight", greatest(weight_fn(source, col("place")).cast("double"), lit(0.0))
        )
        .withColumn(
            "level", try_divide(remaining_budget, F.sum(weight).over(suffix_window))
        )
        .withColumn("level", zeroifnull(F.max("level").over(global_window)))
        .withColumn("target", least(capacity, weight * col("level")))
        .withColumn("source_start", F.sum(size).over(Window.orderBy("place")) - size)
        .drop("level")
    )


def _schedule_document_epochs(
    documents: DataFrame, total_size: int, epochs: int, seed: int
) -> DataFrame:
    """Randomly order each source's documents and compute ``finish_time`` per document and epoch."""
    # Range-partition by word offset across all sources so that no source becomes a hot key.
    words_per_range = max(total_size, 1) / range_count(documents.sparkSession)
    start = col("source_start")
    queued = with_running_total(
        documents.filter(col("size") > 0).withColumn(
            "lot", random_fraction(seed, "key")
        ),
        "queued",
        col("size"),
        ranges=floor((start + col("lot") * col("source_size")) / words_per_range),
        order=["place", "lot", "key"],
    )
    queued = queued.filter(col("target") > 0).withColumn(
        "queued", col("queued") - start
    )
    cum_words = col("epoch") * col("source_size") + col("queued")
    return (
        materialize(
            queued.select("key", "size", "place", "source_size", "target", "queued")
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .select(
            "key",
            "size",
            "place",
            "epoch",
            (cum_words / col("target")).alias("finish_time"),
        )
    )


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus word count, weighted by ``source``.

    Documents are selected whole, at most ``max_epochs`` times each. The plan is deterministic for a
    given seed and input, regardless of partitioning. A null source is treated as its own source.
    Texts without words and sources without a positive weight are excluded. Ties in finish time are
    broken by source name. Duplicate rows are all counted and are selected together.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "A mix needs at least one epoch and a budget that is not negative"
        )
    size = F.size(words(text_or_empty())).cast("bigint")
    doc_sizes = materialize(
        documents.select(_document_key().alias("key"), size.alias("size"))
    )
    doc_sizes = doc_sizes.withColumn("queue", struct("key.source"))
    sources = materialize(
        _allocate_source_targets(doc_sizes, weight_fn, budget_share, max_epochs)
    )
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    with_targets = skew_join(doc_sizes, sources, "queue", "key")

    capped_finish_time = least("finish_time", lit(_MAX_BUCKETED_FINISH_TIME))
    schedule = with_running_total(
        _schedule_document_epochs(with_targets, total_size, max_epochs, seed),
        "position",
        col("size"),
        ranges=floor(capped_finish_time * range_count(documents.sparkSession)),
        order=["finish_time", "place"],
        until=math.floor(budget_share * total_size),
    )
    doc_cols = ["key", col("key.row.id").alias("doc_id"), "key.source", "size"]
    return MixPlan(
        sources.select("queue.source", "source_size", "weight", "target"),
        with_targets.select(*doc_cols, "source_size", "target"),
        schedule.select(*doc_cols, "epoch", "finish_time", "position"),
    )
