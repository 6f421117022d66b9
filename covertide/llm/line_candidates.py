"""Generate candidate pairs of similar lines from LSH band bucket collisions.

Each line has dozens of band entries, and almost none of them collide. Entries are therefore
shuffled by shard (a subset of the buckets), packed into one row per shard instead of one row per
entry. Each field is a separate binary value, so compression quickly skips the incompressible hashes
and still shrinks the sizes.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertide.llm.batches import (
    SMALL_BATCH_BYTES,
    map_buckets,
    map_texts,
    small_batches,
    stable_argsort,
    get_text_buffers,
    slice_text_batches,
)
from covertide.llm.line_bands import (
    POSITION_BITS,
    count_fingerprint_matches,
    find_position_compatible_pairs,
    compute_band_signatures,
    spanning_forest,
    compute_signatures_and_fingerprints,
    required_fingerprint_matches,
)
from covertide.operators.joins import union_all
from covertide.operators.python_steps import (
    Batches,
    map_batches,
    flag_run_starts,
    iter_run_bounds,
)
from covertide.storage.scratch import Workspace

# Each pass shuffles about this many entries per input line, which bounds disk usage.
BANDS_PER_PASS = 16
# Passes are split by line length range, unless more than this fraction of lines would be in two.
SIZE_RANGES, MOST_OVERLAP = 3, 0.2
# A line with more candidates than this in one bucket belongs to a dense cluster.
DENSE_BUCKET_THRESHOLD = 8
# Bucket sizes are estimated from a sample with about this many rows per shard-sized bucket.
ROWS_PER_ESTIMATE = 16
FEWEST_SHARDS = 1024
ENTRIES_PER_STEP = 1 << 16
ENTRIES_HELD = 1 << 19

ENTRY_DTYPES = {"mark": "<i8", "node": "<i8", "witness": "<u8", "size": "<i4"}


def find_candidate_pairs(
    lines_df: DataFrame,
    bands: range,
    min_similarity: float,
    rows_per_shard: int,
    workspace: Workspace,
) -> DataFrame:
    """Return candidate node pairs (`a`, `b`), at least once per band in which they collide.

    A dense cluster emits only enough pairs to connect it, flagged as `spanning`. A bucket with more
    than about `rows_per_shard` rows is salted across shards and treated as dense: each of its lines
    is paired with the bucket ID, which is never the node ID of a line.

    `lines_df` has each `node` with its normalized `text`. An optional precomputed `size` column
    (the text length) avoids reading the text to measure it.
    """
    if "size" not in lines_df.columns:
        lines_df = lines_df.withColumn("size", F.length("text"))
    size_counts = np.array(
        sorted(lines_df.groupBy("size").count().collect()) or [(0, 1)]
    )
    large = _find_large_buckets(lines_df, bands, rows_per_shard)
    compare = partial(_compare_in_shards, large=large, min_similarity=min_similarity)
    schema = "a bigint, b bigint, spanning boolean"
    pair_dfs = []
    for min_size, max_size, num_lines, pass_bands in plan_passes(
        *size_counts.T, bands, min_similarity
    ):
        pass_df = lines_df.filter(F.col("size").between(min_size, max_size))
        entries_df = _shard_entries(
            pass_df,
            pass_bands,
            max(FEWEST_SHARDS, num_lines * len(pass_bands) // rows_per_shard),
            large,
        )
        with small_batches(workspace.spark):
            pair_dfs.append(
                workspace.table(map_buckets(entries_df, [], compare, schema))
            )
    return union_all(pair_dfs)


def plan_passes(
    sizes: np.ndarray, counts: np.ndarray, bands: range, min_similarity: float
) -> Iterator[tuple[int, int, int, range]]:
    """Yield (min size, max size, line count, bands) for each pass. `sizes` must be sorted.

    Every pass rehashes its lines, so processing a subset of lines in many bands is cheaper than
    processing all lines in a few. Each size range extends to the longer lines that could match its
    own, and the ranges are balanced by line count including that overlap.
    """
    offsets = np.append(0, np.cumsum(counts))
    total = offsets[-1]
    max_match_sizes = (sizes / min_similarity + 1e-6).astype(np.int64)
    match_ends = offsets[sizes.searchsorted(max_match_sizes, "right")]
    split_numbers = np.arange(1, SIZE_RANGES)
    overlaps = (match_ends - offsets[1:])[
        offsets[1:].searchsorted(split_numbers * total / SIZE_RANGES)
    ]
    split_points = np.sort(
        split_numbers * (total + overlaps.sum()) / SIZE_RANGES - np.cumsum(overlaps)
    )
    first_indices = np.flatnonzero(
        flag_run_starts(split_points.searchsorted(offsets[:-1]))
    )
    last_indices = np.roll(first_indices, -1) - 1
    line_counts = match_ends[last_indices] - offsets[first_indices]
    ranges = np.stack(
        [sizes[first_indices], max_match_sizes[last_indices], line_counts], axis=1
    )
    max_entries = max(total * BANDS_PER_PASS, ENTRIES_HELD)
    if (
        line_counts.sum() > (1 + MOST_OVERLAP) * total
        or total * len(bands) <= SIZE_RANGES * max_entries
    ):
        ranges = np.array([[sizes[0], sizes[-1], total]])
    for min_size, max_size, num_lines in ranges.tolist():
        num_bands = ceil(len(bands) / ceil(len(bands) / (max_entries // num_lines)))
        for start in range(0, len(bands), num_bands):
            yield min_size, max_size, num_lines, bands[start : start + num_bands]


def assign_band_buckets(lines_df: DataFrame, bands: range) -> DataFrame:
    """Return one (`node`, `bucket`) row per line and band."""

    def compute_buckets(batch: pa.RecordBatch) -> list:
        buckets = (
            compute_band_signatures(batch["text"].to_pylist(), bands) >> POSITION_BITS
        )
        return [np.repeat(batch["node"].to_numpy(), len(bands)), buckets.ravel()]

    return map_texts(
        lines_df.select("node", "text"), compute_buckets, "node bigint, bucket bigint"
    )


def _find_large_buckets(
    lines_df: DataFrame, bands: range, rows_per_shard: int
) -> np.ndarray:
    """Estimate by sampling which buckets exceed a shard. Collects at most about one ID per shard."""
    sample_interval = max(1, rows_per_shard // ROWS_PER_ESTIMATE)
    sample_df = assign_band_buckets(
        lines_df.filter(F.col("node") % sample_interval == 0), bands
    )
    large_df = (
        sample_df.groupBy("bucket")
        .count()
        .filter(F.col("count") * sample_interval > rows_per_shard)
    )
    return np.array([row.bucket for row in large_df.collect()], np.int64)


def _concat_batches(
    batches: Iterable[Sequence[np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate batches per column, flushing once the first column has `ENTRIES_HELD` rows."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch[0])
        if num_rows >= ENTRIES_HELD:
            columns = list(map(np.concatenate, zip(*buffered)))
            buffered = []
            num_rows = 0
            yield columns
    if num_rows:
        yield list(map(np.concatenate, zip(*buffered)))


def _pack_shard_batches(
    shard_ids: np.ndarray, columns: list[np.ndarray]
) -> Iterator[list]:
    """Yield small batches with one row per run of a shard ID: the ID and each field as binary."""
    run_starts = np.flatnonzero(flag_run_starts(shard_ids))
    packed = [shard_ids[run_starts]]
    offsets = np.append(run_starts, len(shard_ids)).astype(np.int32)
    entry_bytes = 0
    for column in map(np.ascontiguousarray, columns, ENTRY_DTYPES.values()):
        buffers = [None, pa.py_buffer(offsets * column.itemsize), pa.py_buffer(column)]
        packed.append(pa.Array.from_buffers(pa.binary(), len(run_starts), buffers))
        entry_bytes += column.itemsize
    for start, end in iter_run_bounds(run_starts * entry_bytes // SMALL_BATCH_BYTES):
        yield [column[start:end] for column in packed]


def _shard_entries(
    lines_df: DataFrame, bands: range, num_shards: int, large: np.ndarray
) -> DataFrame:
    """Compute band entries and pack them by shard, preserving input order within each row."""

    def pack_entries(batches: Batches) -> Iterator[list]:
        entry_batches = (
            _entries(batch, bands) for batch in slice_text_batches(batches)
        )
        for signatures, nodes, fingerprints, sizes in _concat_batches(entry_batches):
            buckets = signatures >> POSITION_BITS
            salted_rows = np.flatnonzero(np.isin(buckets, large))
            buckets[salted_rows] += nodes[salted_rows // len(bands)]
            shard_ids = (buckets - buckets // num_shards * num_shards).astype(
                np.min_scalar_type(num_shards)
            )
            order = stable_argsort(shard_ids)
            line_indices = order // len(bands)
            columns = [
                signatures.take(order),
                nodes.take(line_indices),
                fingerprints.take(order),
                sizes.take(line_indices),
            ]
            yield from _pack_shard_batches(shard_ids.take(order), columns)

    schema = "bucket bigint, " + ", ".join(f"{name} binary" for name in ENTRY_DTYPES)
    return map_batches(lines_df.select("node", "text"), pack_entries, schema)


def _entries(batch: pa.RecordBatch, bands: range) -> tuple[np.ndarray, ...]:
    """Compute the `ENTRY_DTYPES` fields for a batch of lines.

    Signatures (`mark`) and fingerprints (`witness`) are per line and band; nodes and sizes are per
    line.
    """
    lines = batch["text"].to_numpy(zero_copy_only=False).tolist()
    signatures, fingerprints = compute_signatures_and_fingerprints(lines, bands)
    sizes = np.fromiter(map(len, lines), np.int32)
    return (
        signatures.ravel(),
        batch["node"].to_numpy().copy(),
        fingerprints.ravel(),
        sizes,
    )


def _compare_in_shards(
    batch: pa.RecordBatch, large: np.ndarray, min_similarity: float
) -> list:
    offsets = (
        get_text_buffers(batch["mark"])[1] // np.dtype(ENTRY_DTYPES["mark"]).itemsize
    )
    shard_starts = offsets[:-1][flag_run_starts(batch["bucket"].to_numpy())]
    split_points = shard_starts[flag_run_starts(shard_starts // ENTRIES_PER_STEP)][1:]
    columns = [
        get_text_buffers(batch[name])[0].view(dtype)
        for name, dtype in ENTRY_DTYPES.items()
    ]
    chunks = zip(*(np.split(column, split_points) for column in columns))
    pairs, spanning_pairs = map(
        np.hstack,
        zip(*(_find_pairs_in_shards(x, large, min_similarity) for x in chunks)),
    )
    a, b = np.hstack([pairs, spanning_pairs])
    return [a, b, np.arange(len(a)) >= pairs.shape[1]]


def _find_pairs_in_shards(
    entries: tuple[np.ndarray, ...], large: np.ndarray, min_similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the regular and spanning node pairs. `entries` must contain complete shards."""
    signatures, nodes, _, sizes = entries
    buckets = signatures >> POSITION_BITS
    salted_rows = np.flatnonzero(np.isin(buckets, large))
    bucket_edges = np.stack([nodes[salted_rows], buckets[salted_rows]])
    rows = _find_colliding_rows(buckets)
    rows = rows[_argsort_entries(buckets[rows], sizes[rows], nodes[rows])]
    signatures, nodes, fingerprints, sizes = (column.take(rows) for column in entries)
    buckets = signatures >> POSITION_BITS

    min_matches = required_fingerprint_matches(min_similarity)
    is_dense = _find_dense_rows(buckets, fingerprints, min_matches)
    chunks = find_position_compatible_pairs(
        buckets, sizes, signatures, min_similarity, exempt=is_dense
    )
    filtered_chunks = [
        chunk[:, count_fingerprint_matches(*fingerprints[chunk]) >= min_matches]
        for chunk in chunks
    ]
    pairs = np.hstack([np.empty((2, 0), np.int64), *filtered_chunks])
    in_dense_cluster = is_dense | (
        np.bincount(pairs.ravel(), minlength=len(nodes)) > DENSE_BUCKET_THRESHOLD
    )
    is_dense_pair = in_dense_cluster[pairs].all(axis=0)
    spanning_pairs = [bucket_edges, nodes[spanning_forest(pairs[:, is_dense_pair])]]
    dense_nodes = nodes[is_dense]
    is_bucket_start = flag_run_starts(buckets[is_dense])
    min_nodes = np.minimum.reduceat(dense_nodes, np.flatnonzero(is_bucket_start))
    spanning_pairs.append(
        np.stack([dense_nodes, min_nodes[np.cumsum(is_bucket_start) - 1]])
    )
    return nodes[pairs[:, ~is_dense_pair]], np.hstack(spanning_pairs)


def _find_colliding_rows(buckets: np.ndarray) -> np.ndarray:
    """Return the indices of rows that share a bucket.

    Only the upper 32 bits are compared, so the result includes rare false positives.
    """
    upper_bits = (buckets >> 32 - POSITION_BITS).astype(np.uint32)
    order = stable_argsort(upper_bits)
    is_run_start = flag_run_starts(upper_bits.take(order))
    return order.compress(~(is_run_start & np.roll(is_run_start, -1)))


def _argsort_entries(
    buckets: np.ndarray, sizes: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the indices that sort entries by bucket, size and node."""
    order = np.argsort(nodes)
    _, bucket_ranks = np.unique(buckets, return_inverse=True)
    for key in (sizes, bucket_ranks):
        order = order[stable_argsort(key[order])]
    return order


def _find_dense_rows(
    buckets: np.ndarray, fingerprints: np.ndarray, min_matches: int
) -> np.ndarray:
    """Flag rows that exceed the density threshold counting only nearby rows in their bucket."""
    candidate_counts = np.zeros(len(buckets), np.int8)
    for offset in range(1, DENSE_BUCKET_THRESHOLD + 1):
        is_candidate = (
            count_fingerprint_matches(fingerprints[offset:], fingerprints[:-offset])
            >= min_matches
        )
        is_candidate &= buckets[offset:] == buckets[:-offset]
        candidate_counts[offset:] += is_candidate
        candidate_counts[:-offset] += is_candidate
    return candidate_counts > DENSE_BUCKET_THRESHOLD
