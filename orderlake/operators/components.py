"""Connected components using alternating large-star and small-star contractions.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations is logarithmic in the length of the longest path, and the edge count
never exceeds its initial value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import lookup
from orderlake.sources.workspace import materialize


def component_roots(input_edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    edges = materialize(
        input_edges.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if that is smaller than the target."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, "root").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other targets to its smallest target."""
    new_src = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(edges, _smallest_neighbours(edges), "node")
        .select(new_src.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    nodes = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return nodes.where((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()
