"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, the iteration count is logarithmic in component size, and high-degree nodes are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from tallyloom.llm.groups import join_salted
from tallyloom.sources.workspace import RollingScratchTable, temporary


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given edges ``(node, parent)`` with ``parent < node``.

    The minimum node itself has no output row.
    """
    checkpoint = RollingScratchTable()
    edges = checkpoint.replace_with(edges.distinct())
    while True:
        symmetric_edges = edges.unionByName(
            edges.select(col("parent").alias("node"), col("node").alias("parent"))
        )
        with temporary(_min_neighbours(symmetric_edges)) as nodes:
            if nodes.filter((col("least") < col("node")) & (col("size") > 1)).isEmpty():
                return edges
            edges = checkpoint.replace_with(_large_star(edges, nodes))
        edges = checkpoint.replace_with(_small_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("parent").alias("least"), count("*").alias("size")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each edge's parent with the minimum of that parent and its neighbours."""
    joined_df = join_salted(
        edges, nodes.withColumnRenamed("node", "parent"), "parent", col("node")
    )
    return joined_df.select("node", least("parent", "least").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and connect its other parents to that minimum."""
    joined_df = join_salted(edges, _min_neighbours(edges), "node", col("parent"))
    source_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    return joined_df.select(
        source_node.alias("node"), col("least").alias("parent")
    ).distinct()
