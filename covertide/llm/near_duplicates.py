"""Near-duplicate document detection with min-max hashing and locality-sensitive hashing (LSH).

Each random permutation of the shingles yields two signature values, its minimum and its maximum,
and each collides with a probability equal to the Jaccard similarity (Ji et al., ICDM 2013).
A signature thus needs half the hashing of MinHash, and has a slightly lower variance. Signatures
are split into bands, documents that match in a band share a bucket, and candidate pairs are
verified against the full shingle sets.

Buckets are never expanded into all pairs:

1. Documents with identical shingle sets are collapsed into one node.
2. Each member of a bucket is compared only with the bucket's most central member.
3. Buckets that still span several connected components are resolved exactly. Two nodes in
   different components are compared if they share a rare shingle early enough to still reach the
   threshold (the prefix and positional filters of Xiao et al., WWW 2008).
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covertide.llm.batches import map_texts, mix_hash64
from covertide.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    deduplicate_documents,
    document_key,
    join_by_document_key,
    text_or_empty,
)
from covertide.llm.groups import (
    deduplicate_pairs,
    find_components,
    join_pair_values,
    with_component,
)
from covertide.llm.shingles import compute_shingle_sets
from covertide.operators.joins import lookup_join
from covertide.operators.python_steps import flag_run_starts
from covertide.storage.scratch import Workspace

SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hasher for matching documents at a Jaccard similarity of at least `threshold`.

    Shingles have `shingle_words` words and bands have `band_values` values. The number of bands is
    chosen so that the false negative rate at the threshold is at most `miss_rate`. The rate is far
    lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_values: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @cached_property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_values
        return ceil(log(self.miss_rate) / log(band_miss_rate)) if band_miss_rate else 1

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers, each defining a permutation of the 32-bit integers."""
        shape = (ceil(self.bands * self.band_values / 2), 1)
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=shape, dtype=np.uint32
            )
            | 1
        )

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        return compute_shingle_sets(texts.to_pylist(), self.shingle_words)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima of a non-empty set, followed by the maxima."""
        values = shingles.astype(np.uint32)
        minima = []
        maxima = []
        for start in range(0, len(values), SHINGLES_PER_STEP):
            permuted = self._multipliers * values[start : start + SHINGLES_PER_STEP]
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.min(minima, axis=0), np.max(maxima, axis=0)])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array for an empty set."""
        if not len(shingles):
            return shingles
        values = self.signature(shingles)[: self.bands * self.band_values]
        positional_hashes = mix_hash64(
            values + (np.arange(len(values), dtype=np.uint64) << 32)
        )
        return positional_hashes.reshape(self.bands, -1).sum(axis=1).view(np.int64)

    def reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        union_size = size_a.cast("bigint") + size_b - overlap
        return (
            overlap.cast("bigint") * ratio.denominator >= union_size * ratio.numerator
        )


def find_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and the document key for each row.

    Each connected component takes the id of its earliest document, which is the one kept. A text
    shorter than one shingle yields a single shingle. A null, empty or blank text yields none and
    matches nothing. The similarity threshold is inclusive. Duplicate rows count as one document,
    but each gets an output row; see `document_key` for null and duplicate ids. Empty input
    produces an empty result.
    """
    texts = docs.select(
        docs["doc_id"].cast("bigint"),
        *document_key(),
        text_or_empty().cast("binary").alias("text"),
    )
    doc_ref = F.struct(*DOC_KEY_COLUMNS, "doc_id")
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.table(_compute_signatures(texts, hasher))
        nodes = workspace.table(
            signatures.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min(doc_ref).alias("first"), F.first("buckets").alias("buckets"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = _find_bucket_members(nodes, workspace)
        candidates = lookup_join(
            nodes, members.select("node").distinct(), ["node"], "left_semi"
        )
        shingle_sets = workspace.table(
            _compute_node_shingles(texts, candidates, hasher)
        )

        centre_pairs = deduplicate_pairs(members.select("node", "centre"))
        components = find_components(
            _verify_pairs(centre_pairs, shingle_sets, hasher), workspace
        )
        unresolved = workspace.table(
            lookup_join(
                shingle_sets,
                _find_unresolved_nodes(members, components),
                ["node"],
                "inner",
            )
        )
        if not unresolved.isEmpty():
            cross_pairs = _find_cross_component_pairs(unresolved, hasher, workspace)
            components = find_components(
                _verify_pairs(cross_pairs, shingle_sets, hasher).union(components),
                workspace,
            )

        labelled_nodes = with_component(
            nodes.select("node", "digest", "first"), components
        )
        leaders = labelled_nodes.groupBy("component").agg(
            F.min("first").alias("leader")
        )
        leader_by_digest = lookup_join(labelled_nodes, leaders, ["component"]).select(
            "digest", "leader"
        )
        leader = F.coalesce("leader", doc_ref)
        return workspace.result(
            lookup_join(signatures, leader_by_digest, ["digest"]).select(
                "doc_id",
                "n_shingles",
                leader["doc_id"].alias("component_id"),
                (leader == doc_ref).alias("kept"),
                *DOC_KEY_COLUMNS,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return one unmodified input row per component found by `find_near_duplicates`."""
    retained_keys = (
        find_near_duplicates(docs, hasher)
        .filter("kept")
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    return (
        deduplicate_documents(docs)
        .join(retained_keys, DOC_KEY_COLUMNS, "left_semi")
        .select("row.*")
    )


def _compute_signatures(texts: DataFrame, hasher: MinMaxHash) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> list:
        shingle_sets = hasher.shingles(batch["text"])
        summary_fns = (len, xxhash.xxh3_128_digest, hasher.buckets)
        return [
            *batch.select(["doc_id", *DOC_KEY_COLUMNS]).columns,
            *(list(map(f, shingle_sets)) for f in summary_fns),
        ]

    schema = f"doc_id bigint, {DOC_KEY_SCHEMA}, n_shingles bigint, digest binary, buckets array<bigint>"
    return map_texts(texts, hash_batch, schema)


def _find_bucket_members(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the members of buckets with multiple nodes, each with its bucket's `centre`.

    The centre is the member with the largest total size of shared buckets across all bands. In a
    cluster of edited copies, that is the one closest to the original, which most others match.
    """
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    members = workspace.table(
        lookup_join(node_buckets, shared_buckets, ["bucket"], "inner").select(
            "node",
            "bucket",
            F.sum("count").over(Window.partitionBy("node")).alias("company"),
        )
    )
    centre = F.max(F.struct("company", "node"))["node"].alias("centre")
    return workspace.table(
        lookup_join(members, members.groupBy("bucket").agg(centre), ["bucket"])
    )


def _compute_node_shingles(
    texts: DataFrame, nodes: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> list:
        return [batch["node"], hasher.shingles(batch["text"])]

    node_keys = nodes.select("node", "first.*").drop("doc_id")
    node_texts = (
        join_by_document_key(texts, node_keys, "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return map_texts(node_texts, shingle_batch, "node bigint, shingles array<bigint>")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    meets_threshold = hasher.reached(overlap, F.size("of_a"), F.size("of_b"))
    return (
        join_pair_values(pairs, shingle_sets).filter(meets_threshold).select("a", "b")
    )


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return nodes not yet compared with a node from another component in the same bucket."""
    non_centres = with_component(
        members.filter(F.col("node") != F.col("centre")), components
    )
    spans_components = (F.min("component") != F.max("component")).alias("divided")
    split_buckets = (
        non_centres.groupBy("bucket").agg(spans_components).filter("divided")
    )
    unresolved = lookup_join(non_centres, split_buckets, ["bucket"], "left_semi")
    return unresolved.select("node", "component").distinct()


def _find_cross_component_pairs(
    shingle_sets: DataFrame, hasher: MinMaxHash, workspace: Workspace
) -> DataFrame:
    """Return all pairs of nodes in different components that could meet the threshold.

    With each set sorted rarest shingle first, the overlap of two sets is bounded by the length of
    either suffix (`left`) starting at their first common shingle.
    """
    size, suffix_length = F.col("size"), F.col("left")
    postings = shingle_sets.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    # A shingle unique to one component can't be shared by two, so it ranks first without a count.
    spans_components = (F.min("component") != F.max("component")).alias("crosses")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("sets"), spans_components)
        .filter("crosses")
    )
    suffix_window = Window.partitionBy("node").orderBy(F.desc("sets"), "shingle")
    prefixes = workspace.table(
        lookup_join(postings, shared_shingles, ["shingle"], "inner")
        .select(*postings.columns, F.row_number().over(suffix_window).alias("left"))
        .filter(hasher.reached(suffix_length, size, suffix_length))
    )

    # Probe only from nodes outside a shingle's most frequent component, and only for sizes and
    # positions that can still meet the threshold. This avoids self-joining a large component.
    counts_by_shingle = (
        prefixes.groupBy("shingle", "component").count().groupBy("shingle")
    )
    main_components = counts_by_shingle.agg(
        F.max(F.struct("count", "component"))["component"].alias("main")
    )
    minority_prefixes = lookup_join(prefixes, main_components, ["shingle"]).filter(
        F.col("component") != F.col("main")
    )
    # Materialize, as consecutive joins on the same key stop Spark from splitting skewed partitions.
    minority_prefixes = workspace.table(minority_prefixes)
    partners = prefixes.toDF(
        "partner", "partner_component", "partner_size", "shingle", "after"
    )
    join_keys = ["shingle", "partner_size", "after"]
    probes = lookup_join(
        minority_prefixes, partners.select(*join_keys).distinct(), ["shingle"], "inner"
    ).filter(
        hasher.reached(F.least(suffix_length, "after"), size, F.col("partner_size"))
    )
    candidate_pairs = lookup_join(probes, partners, join_keys, "inner")
    cross_pairs = candidate_pairs.filter(
        F.col("component") != F.col("partner_component")
    )
    return deduplicate_pairs(cross_pairs.select("node", "partner"))
