"""Helpers for applying Python transforms to Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from covertide.operators.python_steps import Batches, map_batches, iter_run_bounds

TEXT_BYTES_PER_BATCH = 1 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 1 << 21

BatchTransform = Callable[[pa.RecordBatch], Sequence]


def map_texts(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Apply `transform` to batches with about 1 MiB of `text` each. Texts are never split."""
    return map_batches(
        df, lambda batches: map(transform, slice_text_batches(batches)), schema
    )


def slice_text_batches(
    batches: Batches, target_bytes: int = TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices that each hold about `target_bytes` of the `text` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in iter_run_bounds(np.cumsum(sizes) // target_bytes):
            yield batch.slice(start, end - start)


def map_buckets(
    df: DataFrame, sort_cols: Sequence[str], transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply `transform` to batches of complete buckets, each bucket sorted by `sort_cols`.

    The caller must bound the number of rows per `bucket`.
    """

    def transform_batches(batches: Batches) -> Iterator[Sequence]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            buckets = batch["bucket"].to_numpy()
            last_bucket_start = np.searchsorted(buckets, buckets[-1])
            if last_bucket_start:
                yield transform(batch.slice(0, last_bucket_start))
            pending = [batch.slice(last_bucket_start)]
        yield from map(transform, pending)

    partitioned_df = df.repartition("bucket").sortWithinPartitions("bucket", *sort_cols)
    return map_batches(partitioned_df, transform_batches, schema)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches Spark sends to Python to about `SMALL_BATCH_BYTES`.

    Small batches reuse their buffers, while buffers for large batches of wide rows are
    reallocated by every task.
    """
    previous_limit = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(BATCH_LIMIT, previous_limit)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of integers from 0 to 2**32 - 1.

    Each value is packed with its index and sorted directly, which is much faster.
    """
    keys = values.astype(np.uint64) << 32
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    keys &= 0xFFFFFFFF
    return keys.view(np.int64)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of `texts`, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values so that similar inputs get unrelated hashes."""
    # The multipliers come from the SplitMix64 generator.
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values
