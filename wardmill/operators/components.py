"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of edges never
grows, and the number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least, lit, when

from wardmill.operators.lookup import lookup
from wardmill.sources.scratch import materialize


def component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its connected component."""
    directed_edges = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .withColumn("moved", lit(True))
    )
    while not directed_edges.filter("moved").isEmpty():
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges.select(col("high").alias("node"), col("low").alias("root"))


def _with_min_neighbour(
    edges: DataFrame, node_col: str, neighbour_col: str
) -> DataFrame:
    """Add each node's minimum neighbour as ``lowest``.

    A root connects to its whole component, so its edges are spread across tasks to avoid a skewed join.
    """
    min_neighbours = materialize(
        edges.groupBy(node_col).agg(F.min(neighbour_col).alias("lowest"))
    )
    return lookup(edges, min_neighbours, node_col, how="inner", spread_by=neighbour_col)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    forward_edges = edges.select(
        col("high").alias("node"), col("low").alias("neighbour")
    )
    reverse_edges = edges.select(
        col("low").alias("node"), col("high").alias("neighbour")
    )
    edges_with_min = _with_min_neighbour(
        forward_edges.union(reverse_edges), "node", "neighbour"
    )
    return edges_with_min.filter(col("neighbour") > col("node")).select(
        col("neighbour").alias("high"),
        least("node", "lowest").alias("low"),
        (col("lowest") < col("node")).alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and connect its other smaller neighbours to that minimum."""
    edges_with_min = _with_min_neighbour(edges, "high", "low")
    needs_rewiring = col("low") != col("lowest")
    rewired_edges = edges_with_min.select(
        when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
