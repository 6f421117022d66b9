"""Resolve dense clusters: large sets of mutual candidate lines spanning several components.

Candidate pairs are never materialized as rows. Each cluster is split into tiles of bounded size,
lines are compared locally within each tile, and only edges that merge two components are emitted.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertide.llm.batches import map_buckets
from covertide.llm.line_bands import (
    SKETCH_PICKS,
    find_length_compatible_pairs,
    spanning_forest,
)
from covertide.llm.line_candidates import assign_band_buckets
from covertide.llm.line_similarity import PAIRS_PER_STEP, LinePool
from covertide.operators.joins import lookup_join
from covertide.storage.scratch import Workspace

# Clusters with at most this many slices are compared in full, without trying to rebucket by band.
SMALL_BUCKET_MAX_SLICES = 16


def find_links_in_dense_buckets(
    members_df: DataFrame,
    lines_df: DataFrame,
    bands: range,
    min_similarity: float,
    sketch_matches: int,
    rows_per_tile: int,
    workspace: Workspace,
) -> DataFrame | None:
    """Return edges (`a`, `b`) that merge connected components within dense clusters.

    `members_df` has each `node` with its cluster as `bucket` and its current `component`.
    `lines_df` has its `text` and `sketch`. Returns None if each cluster is already one component.
    """
    sliced_df = _slice_unresolved_buckets(members_df, rows_per_tile, workspace)
    (max_slices,) = sliced_df.agg(F.max("slices")).first()
    if max_slices is None:
        return None
    if max_slices > SMALL_BUCKET_MAX_SLICES:
        sliced_df = _rebucket_by_band_if_cheaper(
            sliced_df, lines_df, bands, rows_per_tile, workspace
        )
    sliced_df = lookup_join(sliced_df, lines_df, ["node"], "inner")
    compare = partial(
        _compare_in_tiles, min_similarity=min_similarity, sketch_matches=sketch_matches
    )
    return map_buckets(
        _build_comparison_tiles(sliced_df),
        ["size", "node"],
        compare,
        "a bigint, b bigint",
    )


def _slice_unresolved_buckets(
    members_df: DataFrame, rows_per_tile: int, workspace: Workspace
) -> DataFrame:
    """Keep buckets with several components and assign each row a slice (`own`) out of `slices`.

    The largest component needs no internal comparisons, so it gets separate slices after the first
    `mixed` ones. `cost` is the number of rows in the bucket outside that component.
    """
    members_df = workspace.table(members_df)
    count = F.col("count")
    component_counts_df = members_df.groupBy("bucket", "component").count()
    bucket_stats_df = component_counts_df.groupBy("bucket").agg(
        F.max(F.struct(count, "component"))["component"].alias("largest"),
        F.ceil(2 * F.max(count) / rows_per_tile).alias("pure"),
        (F.sum(count) - F.max(count)).alias("cost"),
    )
    num_mixed = F.ceil(2 * F.col("cost") / rows_per_tile)
    in_largest = F.expr("component = largest")
    slice_id = F.when(in_largest, num_mixed + F.pmod("node", "pure")).otherwise(
        F.pmod("node", num_mixed)
    )
    sliced_df = lookup_join(
        members_df, bucket_stats_df.filter(F.col("cost") > 0), ["bucket"], "inner"
    )
    sliced_df = sliced_df.withColumns(
        {"own": slice_id, "mixed": num_mixed, "slices": num_mixed + F.col("pure")}
    )
    return workspace.table(sliced_df.drop("largest", "pure"))


def _rebucket_by_band_if_cheaper(
    sliced_df: DataFrame,
    lines_df: DataFrame,
    bands: range,
    rows_per_tile: int,
    workspace: Workspace,
) -> DataFrame:
    """Replace a large cluster with its LSH band buckets if that lowers the comparison cost.

    This pays off for clusters that are closer to a chain than a clique.
    """
    large_df = sliced_df.filter(
        F.col("slices") > SMALL_BUCKET_MAX_SLICES
    ).withColumnRenamed("bucket", "crowd")
    banded_df = assign_band_buckets(
        lookup_join(lines_df, large_df.select("node"), ["node"], "left_semi"), bands
    )
    banded_df = lookup_join(
        banded_df, large_df.select("node", "crowd", "component"), ["node"], "inner"
    )
    banded_df = _slice_unresolved_buckets(
        banded_df.withColumn("bucket", F.xxhash64("crowd", "bucket")),
        rows_per_tile,
        workspace,
    )
    savings_df = large_df.select("crowd", "cost").union(
        banded_df.select("crowd", -F.col("cost"))
    )
    savings_df = savings_df.groupBy("crowd").agg(F.sum("cost").alias("saving"))
    to_rebucket_df = workspace.table(
        savings_df.filter(F.col("saving") > 0).select("crowd")
    )
    unchanged_df = lookup_join(
        sliced_df, to_rebucket_df.toDF("bucket"), ["bucket"], "left_anti"
    )
    return unchanged_df.unionByName(
        lookup_join(banded_df, to_rebucket_df, ["crowd"], "left_semi").drop("crowd")
    )


def _build_comparison_tiles(sliced_df: DataFrame) -> DataFrame:
    """Pair each mixed slice with itself and every other slice, with one `bucket` per pair."""
    num_tiles = F.when(F.col("own") < F.col("mixed"), F.col("slices")).otherwise(
        F.col("mixed")
    )
    return sliced_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias(
            "bucket"
        ),
        F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
        F.length("text").alias("size"),
        *("node", "component", "text", "sketch"),
    )


def _compare_in_tiles(
    batch: pa.RecordBatch, min_similarity: float, sketch_matches: int
) -> list:
    """Find edges between similar lines in each tile, skipping pairs that are already connected."""
    tiles, sides, components = (
        batch[name].to_numpy() for name in ("bucket", "side", "component")
    )
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8)
    sketches = sketches.reshape(-1, SKETCH_PICKS)
    pool = LinePool(batch["text"].to_pylist())
    _, first_rows, group_ids = np.unique(
        [tiles, components], axis=1, return_index=True, return_inverse=True
    )
    roots = first_rows[group_ids.ravel()]
    pending_pairs = np.empty((2, 0), np.int64)
    edges = []

    def merge_similar_pairs(pairs: np.ndarray) -> None:
        edges.append(
            spanning_forest(pairs[:, pool.similar(pairs, min_similarity)], roots)
        )

    for pairs in find_length_compatible_pairs(tiles, pool.sizes, min_similarity):
        a, b = pairs
        a, b = pairs = pairs[:, (sides[a] == -sides[b]) & (roots[a] != roots[b])]
        pairs = pairs[:, (sketches[a] == sketches[b]).sum(axis=1) >= sketch_matches]
        pending_pairs = np.hstack([pending_pairs, pairs])
        while pending_pairs.shape[1] >= PAIRS_PER_STEP:
            merge_similar_pairs(pending_pairs[:, :PAIRS_PER_STEP])
            a, b = pending_pairs = pending_pairs[:, PAIRS_PER_STEP:]
            pending_pairs = pending_pairs[:, roots[a] != roots[b]]
    merge_similar_pairs(pending_pairs)
    return list(batch["node"].to_numpy()[np.hstack(edges)])
