"""Measure agreement between models' cluster assignments using only their contingency tables."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get, inline, row_number

from stockpot.functions.columns import constant_array
from stockpot.models.model import ClusterModel
from stockpot.operators.labelling import label_wide, model_name_at
from stockpot.runtime.execution import create_local_df

_MODEL_PAIR_KEY = ["from_model", "to_model"]


def _contingency(
    df: DataFrame, models: Sequence[ClusterModel], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count ``shared_rows`` per cluster pair, for the given pairs of model indices."""
    label_counts_df = label_wide(df, models).groupBy("clusters").count()
    pair = inline(
        constant_array([{"a": a, "b": b} for a, b in pairs], "struct<a: int, b: int>")
    )
    return (
        label_counts_df.select("*", pair)
        .groupBy(
            model_name_at("a", models).alias("from_model"),
            get("clusters", "a").alias("from_cluster"),
            model_name_at("b", models).alias("to_model"),
            get("clusters", "b").alias("to_cluster"),
        )
        .agg(F.sum("count").alias("shared_rows"))
    )


def overlap(df: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Compute cluster overlap for every ordered model pair and flag each cluster's best match."""
    cluster_window = Window.partitionBy(*_MODEL_PAIR_KEY, "from_cluster")
    rank_window = cluster_window.orderBy(desc("shared_rows"), "to_cluster")
    return _contingency(
        df, models, list(permutations(range(len(models)), 2))
    ).withColumns(
        {
            "from_share": col("shared_rows")
            / F.sum("shared_rows").over(cluster_window),
            "best_match": row_number().over(rank_window) == 1,
        }
    )


def adjusted_rand(
    df: DataFrame, models: Sequence[ClusterModel], pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute the adjusted Rand index per pair of model indices; null for fewer than two rows."""

    def marginal_count(*keys: str):
        return F.sum("shared_rows").over(Window.partitionBy(*_MODEL_PAIR_KEY, *keys))

    def count_row_pairs(size_col: str):
        # Use doubles because the pair count overflows a bigint at four billion rows.
        return expr(f"sum(double(shared_rows) * ({size_col} - 1)) / 2")

    contingency_df = _contingency(df, models, pairs).withColumns(
        {
            "from_rows": marginal_count("from_cluster"),
            "to_rows": marginal_count("to_cluster"),
        }
    )
    totals_df = contingency_df.groupBy(*_MODEL_PAIR_KEY).agg(
        F.sum("shared_rows").alias("n"),
        count_row_pairs("shared_rows").alias("in_both"),
        count_row_pairs("from_rows").alias("in_a"),
        count_row_pairs("to_rows").alias("in_b"),
        expr("every(shared_rows = from_rows AND shared_rows = to_rows) AS identical"),
    )
    name_pairs = [(models[a].name, models[b].name) for a, b in pairs]
    expected = "(in_a * in_b / (double(n) * (n - 1) / 2))"
    ari_sql = (
        f"if(identical, 1, (in_both - {expected}) / ((in_a + in_b) / 2 - {expected}))"
    )
    return (
        create_local_df(
            df.sparkSession, name_pairs, "from_model string, to_model string"
        )
        .join(totals_df, _MODEL_PAIR_KEY, "left")
        .selectExpr(
            "from_model AS model_a",
            "to_model AS model_b",
            "coalesce(n, 0) AS recipe_count",
            f"if(n >= 2, {ari_sql}, null) AS adjusted_rand",
        )
    )
