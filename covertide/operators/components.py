"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
Each iteration merges every node into the lowest-ranked node in its neighbourhood. With random ranks
the graph shrinks by a constant factor, so even a long chain converges in a logarithmic number of
iterations. High-degree nodes are handled by partial aggregation.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertide.operators.joins import lookup_join
from covertide.storage.scratch import Workspace


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the smallest node in it) and the component's `size`.

    `input_edges` holds undirected edges as two columns of the same orderable type. Nodes connected
    only to themselves or to null are omitted.
    """
    with Workspace(input_edges.sparkSession) as workspace:
        edges = workspace.table(_deduplicate_edges(input_edges.toDF("a", "b")))
        mappings = []
        while not edges.isEmpty():
            # Two iterations with the same ranks contract any star; most real components are stars.
            mapping = _find_merge_targets(edges, seed=len(mappings) // 2)
            mappings.append(mapping)
            edges = workspace.table(
                _deduplicate_edges(
                    _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
                )
            )

        roots = mappings.pop() if mappings else edges.toDF("node", "target")
        for mapping in reversed(mappings):
            roots = _relabel_nodes(mapping, "target", roots)
        roots = workspace.result(roots)
    components = roots.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, ["target"], "inner").select(
        "node", "component", "size"
    )


def links_by_shared_key(
    memberships: DataFrame, node_col: str, keys: Sequence[str]
) -> DataFrame:
    """Link each node to the smallest node with the same key, avoiding an all-pairs self-join."""
    anchors = (
        memberships.groupBy(*keys)
        .agg(F.min(node_col).alias("anchor"), F.max(node_col).alias("largest"))
        .filter(F.col("anchor") != F.col("largest"))
    )
    return lookup_join(memberships, anchors, keys, "inner").select(node_col, "anchor")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked of itself and its neighbours. Seed 0 ranks by value."""
    if seed == 0:
        lowest = F.least("a", "b")
        target = F.min("lowest")
    else:
        rank = partial(F.xxhash64, F.lit(seed))
        lowest = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
        target = F.min(F.struct(rank("lowest"), "lowest"))["lowest"]
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), lowest.alias("lowest")
    )
    return endpoints.groupBy("node").agg(target.alias("target"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its merge target, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, mapping.toDF(node_col, "_moved_to"), [node_col])
    return joined.withColumn(node_col, F.coalesce("_moved_to", node_col)).drop(
        "_moved_to"
    )
