"""Cluster duplicates into connected components from links between integer node ids."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertide.operators.components import connected_components, links_by_shared_key
from covertide.operators.joins import lookup_join
from covertide.operators.python_steps import Batches, map_batches
from covertide.storage.scratch import Workspace

LINKS_PER_TASK = 200_000


class DisjointSets(dict):
    """Union-find that maps each non-root node to its parent. A set's smallest node is its root."""

    def find(self, node: int) -> int:
        while node in self:
            self[node] = node = self.get(self[node], self[node])
        return node

    def join(self, a: int, b: int) -> bool:
        """Merge the sets containing `a` and `b`, and return whether they were disjoint."""
        low, high = sorted((self.find(a), self.find(b)))
        if low != high:
            self[high] = low
        return low != high


def find_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the `component` of each `node` in the (`a`, `b`) links, labelled by its smallest node.

    Each task first runs union-find in memory on a bounded partition of the links. The iterative
    algorithm then only has to merge components that span multiple partitions.
    """

    def find_local_components(batches: Batches) -> Iterator[list]:
        union_find = DisjointSets()
        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                union_find.join(a, b)
        nodes = list({*union_find, *union_find.values()})
        yield [nodes, list(map(union_find.find, nodes))]

    links = workspace.table(links)
    num_partitions = links.count() // LINKS_PER_TASK + 1
    local_components = map_batches(
        links.repartition(num_partitions),
        find_local_components,
        "node bigint, component bigint",
    )
    local_components = workspace.table(local_components)
    if num_partitions == 1:
        return local_components
    global_components = connected_components(
        links_by_shared_key(local_components, "component", ["node"])
    ).drop("size")
    joined = with_component(
        local_components.toDF("node", "piece"), global_components, "piece"
    )
    return workspace.table(joined.drop("piece").distinct())


def with_component(
    df: DataFrame, components: DataFrame, node: str = "node"
) -> DataFrame:
    """Add each node's `component`, defaulting to the node's own id if it has no links."""
    joined = lookup_join(df, components.toDF(node, "component"), [node])
    return joined.withColumn("component", F.coalesce("component", node))


def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Look up nodes `a` and `b` in a (node, value) table, adding columns `of_a` and `of_b`."""
    for side in ("a", "b"):
        pairs = lookup_join(pairs, values.toDF(side, f"of_{side}"), [side], "inner")
    return pairs


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct unordered pairs as `a` < `b`, dropping self-pairs."""
    pairs = pairs.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
