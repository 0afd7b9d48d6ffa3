"""Connected components by graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from lendloom.llm.kernels.graphs import smallest_reachable
from lendloom.runtime import checkpoint, join_lookup, checkpoint_and_check_size


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in edges (``a``, ``b``) to its ``component``, the smallest reachable id.

    Each iteration merges every node into its lowest-hash neighbour, which shrinks any graph by a
    constant factor, including long chains. The remaining graph is solved in a single task once it
    is known to fit in one.
    """
    merge_maps = []
    edges, fits_one_task = checkpoint_and_check_size(
        edges.select("a", "b").filter("a != b")
    )
    while not fits_one_task:
        merge_maps.append(checkpoint(_find_merge_targets(edges, seed=len(merge_maps))))
        for endpoint in ("a", "b"):
            edges = join_lookup(edges, merge_maps[-1].toDF(endpoint, "into"), endpoint)
            edges = edges.withColumn(endpoint, col("into")).drop("into")
        contracted = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, fits_one_task = checkpoint_and_check_size(contracted.distinct())
    labels = edges.repartition(1).mapInArrow(
        smallest_reachable, "node long, component long"
    )
    if not merge_maps:
        return labels
    for merge_map in reversed(merge_maps):
        labels = join_lookup(merge_map, labels.toDF("into", "component"), "into")
        labels = labels.select("node", coalesce("component", "into").alias("component"))
    labels = checkpoint(labels)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return join_lookup(labels, min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target ``into``, which may be the node itself."""
    hashed = [struct(xxhash64(lit(seed), end), col(end).alias("node")) for end in "ab"]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("into"))
