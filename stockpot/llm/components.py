"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a partial aggregation and an equi-join. A node's neighbours are never collected into a
list or a window, and edges of high-degree nodes are salted. The number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from stockpot.llm.relational import MAX_BROADCAST_BYTES, skew_join
from stockpot.runtime.storage import materialize


def _smallest_parents(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_alias)).agg(
        F.min("parent").alias("smallest")
    )


def _large_star(edges: DataFrame, max_bytes: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = _smallest_parents(edges, "parent")
    return skew_join(edges, min_parents, "parent", "node", max_bytes, "left").select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, max_bytes: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("parent")
    )
    return skew_join(
        edges, _smallest_parents(edges, "node"), "node", "parent", max_bytes
    ).select(new_node.alias("node"), col("smallest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent has degree one."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter((col("is_child") == 1) & (col("n") > 1)).count() == 0


def connected_components(
    edge_list: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's smallest node.

    Roots have no row of their own. The iteration count is logarithmic in the component size.
    ``max_bytes`` limits the broadcast size per step and does not affect the result.
    """
    pairs = edge_list.toDF("one", "other").filter(col("one") != col("other"))
    edges = pairs.select(greatest(*pairs.columns), least(*pairs.columns)).toDF(
        "node", "parent"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        large_star_edges = materialize(_large_star(edges, max_bytes))
        edges = materialize(_small_star(large_star_edges, max_bytes).distinct())
    return edges.withColumnRenamed("parent", "root")
