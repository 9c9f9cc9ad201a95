"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in the longest path, the edge list never grows, and no step collects a
node's adjacency list: each aggregates a minimum per node and joins it back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.skew import skew_join
from playmart.storage import IterationCheckpointer


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return (node, component) for every non-isolated node. The component id is its smallest node."""
    checkpointer = IterationCheckpointer(edges.sparkSession)
    current_edges = checkpointer.advance(_normalize_edges(edges, src_col, dst_col))
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.advance(
            _small_star(checkpointer.advance(_large_star(current_edges)))
        )
    leaves = current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )
    return leaves.unionByName(
        leaves.select(F.col("component").alias("node"), "component").distinct()
    )


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    return oriented.filter(F.col("high") != F.col("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _normalize_edges(
        skew_join(edges, _min_neighbours(edges), "high").withColumn("moved", src),
        "moved",
        "smallest",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()
