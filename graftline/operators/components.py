"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows,
and each iteration roughly halves the length of a chain. Each step is a per-node min aggregation and a lookup join,
so a node's adjacency list is never collected in a single task.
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

from graftline.operators.joins import lookup_join
from graftline.sources.scratch import Workspace


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to its ``root``, the smallest node in its component.

    Nodes that are their own root are omitted.
    """
    non_loop_df = edges_df.toDF("one", "other").filter(col("one") != col("other"))
    # Orient every edge from its larger endpoint to its smaller one.
    directed_df = non_loop_df.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    workspace = Workspace(edges_df.sparkSession)
    current_edges_df = workspace.materialize(directed_df.distinct())
    while not _is_star_forest(current_edges_df):
        current_edges_df = workspace.materialize(
            _small_star(_large_star(current_edges_df))
        )
        workspace.release(keep_last=1)
    return current_edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a leaf with a single outgoing edge or a root with only incoming edges."""
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("n_links")
    )
    return degrees_df.filter((col("points") == 1) & (col("n_links") > 1)).isEmpty()
