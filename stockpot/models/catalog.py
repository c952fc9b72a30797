"""Validate and load saved models stored as tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from stockpot.models.centres import (
    MAX_MODEL_VALUES,
    Centres,
    Node,
    group_models_by_size,
)
from stockpot.models.cleaner import Cleaner
from stockpot.models.featurizers import (
    EMBEDDING_WIDTH,
    HASH_BUCKETS,
    MAX_BROADCAST_VALUES,
    TFIDF,
    WORD2VEC,
    Featurizer,
    TfIdf,
    WordTable,
    WordVectors,
)
from stockpot.models.model import NAME_PREFIX, ClusterModel
from stockpot.runtime.execution import collect_at_most

logger = logging.getLogger(__name__)

MAX_MODELS = 1000
# Optional metadata columns of the entries table, with their SQL types.
OPTIONAL_SETTINGS = {
    "feature_width": "int",
    "min_rows": "int",
    "cleaner": "string",
    "saved_nodes": "bigint",
    "saved_words": "bigint",
}


def _valid_width_sql(column: str) -> str:
    """Build SQL that returns the size of an array of finite numbers, or -1 for any other value."""
    return f"if(forall({column}, x -> abs(x) < double('inf')), size({column}), -1)"


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class ModelTables:
    """Saved models, stored across three tables.

    ``entries``: model_name, is_folder, algo, feature_method, k, idf, and ``OPTIONAL_SETTINGS``.
    ``centres``: model_name, node_no, parent_no, centre.
    ``words``: model_name, word, embedding.

    A model without a ``feature_width`` must have the default width. If node and word counts were
    recorded on save, the model is only valid when the actual counts match.
    """

    entries: DataFrame
    centres: DataFrame
    words: DataFrame

    def catalog(self) -> DataFrame:
        """List the model folders, sorted by name, and flag those that are loadable."""
        return (
            self._inspect()
            .orderBy("model_name")
            .selectExpr(
                "model_name",
                "model_id",
                "loadable",
                "if(loadable, leaves, null) AS clusters",
            )
        )

    def loadable_names(self, feature_method: str | None = None) -> list[str]:
        """List loadable model names, optionally filtered by feature method, without loading any."""
        return [
            summary.model_name
            for summary in self._loadable()
            if feature_method in (None, summary.feature_method)
        ]

    def load(
        self,
        cleaner: Cleaner | None = None,
        max_broadcast_values: int = MAX_BROADCAST_VALUES,
    ) -> list[ClusterModel]:
        """Load all loadable models, sorted by name. Sizes are checked before collecting any data.

        Models saved without a cleaner fall back to ``cleaner``, or to the English default.
        Vocabularies are collected as long as their total size fits ``max_broadcast_values``.
        The rest remain DataFrames and are joined at scoring time.
        """
        summaries = []
        broadcast_names = []
        budget = max_broadcast_values
        for row in self._loadable():
            if row.nodes * row.centre_width > MAX_MODEL_VALUES:
                logger.error(
                    "The centres of %s are too large to send to a task", row.model_name
                )
                continue
            summaries.append(row)
            if row.feature_method == WORD2VEC and row.words * row.word_width <= budget:
                broadcast_names.append(row.model_name)
                budget -= row.words * row.word_width
        if cleaner is None and not all(row.cleaner for row in summaries):
            cleaner = Cleaner.english()
        groups = group_models_by_size(
            summaries, lambda row: row.nodes * row.centre_width
        )
        return [
            model
            for group in groups
            for model in self._fetch(group, broadcast_names, cleaner)
        ]

    def _inspect(self) -> DataFrame:
        """Summarize and validate every model folder in one aggregation over all three tables."""
        meta_cols = ["is_folder", "algo", "feature_method", "k"]
        setting_exprs = [
            name if name in self.entries.columns else f"cast(null AS {dtype}) AS {name}"
            for name, dtype in OPTIONAL_SETTINGS.items()
        ]
        idf_width = f"{_valid_width_sql('idf')} AS idf_width"
        combined_df = _union_all(
            self.entries.selectExpr(
                "model_name", *meta_cols, *setting_exprs, idf_width
            ),
            self.centres.selectExpr(
                "* EXCEPT (centre)", f"{_valid_width_sql('centre')} AS width"
            ),
            self.words.selectExpr(
                "model_name", f"{_valid_width_sql('embedding')} AS word_width"
            ),
        )
        agg_exprs = [
            *[
                f"max({name}) AS {name}"
                for name in (*meta_cols, *OPTIONAL_SETTINGS, "idf_width")
            ],
            "count(node_no) AS nodes",
            "count(node_no) > count(parent_no) AS has_top",
            "size(array_except(collect_set(node_no), collect_set(parent_no))) AS leaves",
            "if(min(width) = max(width), min(width), -1) AS centre_width",
            "count(word_width) AS words",
            "if(min(word_width) = max(word_width), min(word_width), -1) AS word_width",
        ]
        is_complete = f"""CASE feature_method
            WHEN '{TFIDF}' THEN idf_width = centre_width
                AND centre_width = coalesce(feature_width, {HASH_BUCKETS})
            WHEN '{WORD2VEC}' THEN word_width = centre_width
                AND centre_width = coalesce(feature_width, {EMBEDDING_WIDTH})
        END AND nodes = coalesce(saved_nodes, nodes) AND words = coalesce(saved_words, words)"""
        return (
            combined_df.groupBy("model_name")
            .agg(*map(expr, agg_exprs))
            .filter(f"is_folder AND startswith(model_name, '{NAME_PREFIX}')")
            .selectExpr("*", f"substr(model_name, {len(NAME_PREFIX) + 1}) AS model_id")
            .selectExpr(
                "*",
                f"(model_id != '' AND has_top AND {is_complete}) IS TRUE AS loadable",
            )
        )

    def _loadable(self) -> list[Row]:
        summaries = collect_at_most(
            self._inspect().filter("loadable"), MAX_MODELS, "saved models"
        )
        return sorted(summaries, key=lambda row: row.model_name)

    def _fetch(
        self, summaries: Sequence[Row], broadcast_names: list[str], cleaner: Cleaner
    ) -> list[ClusterModel]:
        is_selected = col("model_name").isin([row.model_name for row in summaries])
        table = (
            _union_all(
                self.entries.select("model_name", "idf"),
                self.centres,
                self.words.filter(col("model_name").isin(broadcast_names)),
            )
            .filter(is_selected)
            .toArrow()
        )
        return [
            self._assemble(
                row, table.filter(pc.field("model_name") == row.model_name), cleaner
            )
            for row in summaries
        ]

    def _assemble(
        self, row: Row, table: pa.Table, default_cleaner: Cleaner
    ) -> ClusterModel:
        nodes = table.filter(pc.field("node_no").is_valid())
        centres = Centres(
            Node(number.as_py(), parent.as_py(), centre.values.to_numpy())
            for number, parent, centre in zip(
                nodes["node_no"], nodes["parent_no"], nodes["centre"]
            )
        )
        featurizer = self._featurizer(row, table)
        cleaner = Cleaner.from_json(row.cleaner) if row.cleaner else default_cleaner
        return ClusterModel(
            row.model_name, featurizer, centres, row.algo, row.k, cleaner, row.min_rows
        )

    def _featurizer(self, row: Row, table: pa.Table) -> Featurizer:
        if row.feature_method == TFIDF:
            return TfIdf(table["idf"].drop_null()[0].values.to_numpy())
        words = table.filter(pc.field("word").is_valid())
        if words.num_rows:
            return WordVectors.from_arrow(words)
        return WordTable.of(self.words_of(row.model_name), row.word_width)

    def words_of(self, model_name: str) -> DataFrame:
        """Return one model's ``word`` and ``embedding`` columns, to be joined at scoring time."""
        return self.words.filter(col("model_name") == model_name).drop("model_name")
