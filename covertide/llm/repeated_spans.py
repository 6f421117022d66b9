"""Exact substring deduplication across a corpus, using a bucketed suffix array.

A *window* is the first `min_bytes` of a suffix. Its *anchor* (minimizer) is its substring of
`anchor_bytes` with the lowest hash. Equal windows have the same anchor at the same offset, so the
suffix array can be partitioned by anchor. Adjacent windows usually share an anchor and are shuffled
as one *segment*, which keeps the shuffle size close to the input size.

1. Shuffle only the anchor hashes. A segment with a unique anchor has no duplicate windows.
2. Extract the remaining segments. Deduplicate them before the shuffle, keeping the earliest, and
   split skewed buckets using more of the context around the anchor.
3. Sort each bucket's suffixes (`suffix_sort`) to find the first occurrence of each window.
4. Remove the bytes of all other windows in those segments, which are duplicates.

Hashes only determine which suffixes are compared. Equality is always verified on the bytes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covertide.llm.batches import (
    expand_counts,
    map_buckets,
    map_texts,
    mix_hash64,
    get_text_buffers,
)
from covertide.llm.buckets import split_skewed_buckets
from covertide.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_key,
    text_or_empty,
)
from covertide.llm.suffix_sort import sort_suffixes
from covertide.operators.joins import lookup_join
from covertide.operators.python_steps import flag_run_starts
from covertide.storage.scratch import Workspace

WINDOWS_PER_BATCH = 1 << 15
POSITION_BITS = 24
SEGMENT_SCHEMA = f"bucket bigint, lead int, content binary, {DOC_KEY_SCHEMA}, start int"


class Segments(NamedTuple):
    """The segments of a batch of texts. `lead` is the anchor's offset in the first window."""

    row: np.ndarray
    number: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    anchor: np.ndarray


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    anchor_bytes: int = 32,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also starts at an earlier position.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Matches may overlap but never cross documents, and are evaluated against the original input.
    `anchor_bytes` and `bucket_rows` affect only performance.

    Returns one row per input row with `doc_id`, `n_bytes`, the `removed` spans as byte offsets, and
    the `kept` bytes, which may begin or end mid-character. Null text is treated as empty, and short
    texts are unchanged. Duplicate rows count as one document and each receives its result; see
    `document_key` for null and reused ids. Empty input produces an empty result.
    """
    if not 1 <= anchor_bytes <= min_bytes < 1 << POSITION_BITS - 1:
        raise ValueError(
            "An anchor must fit into a window, and a window into eight megabytes."
        )
    segmenter = partial(_build_segments, min_bytes=min_bytes, anchor_bytes=anchor_bytes)
    texts = docs.select(
        docs["doc_id"].cast("bigint"),
        *document_key(),
        text_or_empty().cast("binary").alias("text"),
    )

    def extract_anchors(batch: pa.RecordBatch) -> list:
        segs = segmenter(batch["text"])
        return [
            segs.anchor,
            *batch.select(DOC_KEY_COLUMNS).take(segs.row).columns,
            segs.number,
        ]

    def extract_shared_segments(batch: pa.RecordBatch) -> list:
        segs = _filter_shared_segments(segmenter(batch["text"]), batch["lone"])
        data = batch["text"].to_pylist()
        ends = segs.start + segs.windows + min_bytes - 1
        byte_ranges = zip(segs.row.tolist(), segs.start.tolist(), ends.tolist())
        content = [data[row][start:end] for row, start, end in byte_ranges]
        keys = batch.select(DOC_KEY_COLUMNS).take(segs.row).columns
        return [segs.anchor, segs.lead, content, *keys, segs.start]

    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        segs = _filter_shared_segments(segmenter(batch["text"]), batch["lone"])
        removed_spans = [[] for _ in range(len(batch))]
        for row, start, end in _find_repeated_spans(
            segs, batch["originals"], min_bytes
        ):
            removed_spans[row].append((start, end))
        deduped_texts = list(
            map(_remove_spans, batch["text"].to_pylist(), removed_spans)
        )
        return [
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            removed_spans,
            deduped_texts,
        ]

    with Workspace(docs.sparkSession) as workspace:
        hashes = map_texts(
            texts, extract_anchors, f"anchor bigint, {DOC_KEY_SCHEMA}, number int"
        )
        flagged_texts = lookup_join(
            texts, workspace.result(_find_unique_segments(hashes)), DOC_KEY_COLUMNS
        )
        segments = workspace.table(
            _deduplicate_segments(
                map_texts(flagged_texts, extract_shared_segments, SEGMENT_SCHEMA)
            )
        )
        splitters = [
            partial(_split, stride=stride, min_bytes=min_bytes) for stride in (16, 4, 1)
        ]
        first_occurrences = map_buckets(
            split_skewed_buckets(segments, splitters, bucket_rows, workspace),
            [*DOC_KEY_COLUMNS, "start"],
            partial(_find_first_occurrence_windows, min_bytes=min_bytes),
            f"{DOC_KEY_SCHEMA}, start int, end int",
        )
        ranges_agg = F.collect_list(F.struct("start", "end")).alias("originals")
        first_occurrences = workspace.result(
            first_occurrences.groupBy(*DOC_KEY_COLUMNS).agg(ranges_agg)
        )
    return map_texts(
        lookup_join(flagged_texts, first_occurrences, DOC_KEY_COLUMNS),
        deduplicate_batch,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )


def _build_segments(texts: pa.Array, min_bytes: int, anchor_bytes: int) -> Segments:
    """Group each text's windows into segments by anchor, using the leftmost anchor on ties."""
    data, bounds = get_text_buffers(texts)
    n_candidates = min_bytes - anchor_bytes + 1
    n_windows = len(data) - min_bytes + 1
    parts = [np.zeros((3, 0), np.int64)]
    for offset in range(0, n_windows, WINDOWS_PER_BATCH):
        # Start one window early to detect whether this block's first window starts a segment.
        overlap = min(offset, 1)
        block = data[offset - overlap : offset + WINDOWS_PER_BATCH + min_bytes - 1]
        hashes = _hash_substrings(block, anchor_bytes)
        anchor_pos = _sliding_argmin(hashes, n_candidates)
        is_start = flag_run_starts(anchor_pos)
        first, last = np.searchsorted(
            bounds, [offset, offset - overlap + len(anchor_pos)]
        )
        is_start[bounds[first:last] - offset + overlap] = True
        start_idx = np.flatnonzero(is_start[overlap:]) + overlap
        anchors = hashes[anchor_pos[start_idx]].view(np.int64)
        parts.append(
            np.stack(
                [
                    start_idx + offset - overlap,
                    anchor_pos[start_idx] - start_idx,
                    anchors,
                ]
            )
        )
    start, lead, anchor = np.concatenate(parts, axis=1)
    row = np.searchsorted(bounds, start, "right") - 1
    counts = np.minimum(
        np.diff(start, append=n_windows), bounds[row + 1] - min_bytes + 1 - start
    )
    row, start, counts, lead, anchor = (
        x[counts > 0] for x in (row, start, counts, lead, anchor)
    )
    segment_idx = np.arange(len(row)) - np.searchsorted(row, row)
    return Segments(row, segment_idx, start - bounds[row], counts, lead, anchor)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes, using prefix doubling from one machine word."""
    hashed_len = min(8, 1 << length.bit_length() - 1)
    words = np.ndarray(len(data) - hashed_len + 1, f"<u{hashed_len}", data, strides=1)
    hashes = mix_hash64(words.astype(np.uint64))
    while hashed_len < length:
        step = min(hashed_len, length - hashed_len)
        hashes = mix_hash64(hashes[:-step] * np.uint64(3) + hashes[step:])
        hashed_len = hashed_len + step
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window, comparing only the high bits."""
    packed = values >> POSITION_BITS << POSITION_BITS | np.arange(
        len(values), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed = np.minimum(packed[:-step], packed[step:])
        current_width = current_width + step
    return packed.view(np.int64) & (1 << POSITION_BITS) - 1


def _find_unique_segments(hashes: DataFrame) -> DataFrame:
    """Build a per-document bitmap of the segments whose anchor is unique in the corpus."""
    key_aggs = [F.min(name).alias(name) for name in (*DOC_KEY_COLUMNS, "number")]
    unique = (
        hashes.groupBy("anchor")
        .agg(F.count("*").alias("n"), *key_aggs)
        .filter(F.col("n") == 1)
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("number") % 64)
    words = unique.groupBy(*DOC_KEY_COLUMNS, F.shiftright("number", 6).alias("word"))
    bitmaps = words.agg(F.bit_or(bit).alias("bits")).groupBy(*DOC_KEY_COLUMNS)
    return bitmaps.agg(F.collect_list(F.struct("word", "bits")).alias("lone"))


def _filter_shared_segments(
    segments: Segments, unique_bitmaps: pa.ListArray
) -> Segments:
    """Return the segments that are not flagged as unique in the bitmaps."""
    row, word, bits = _entries(unique_bitmaps)
    entry, bit = np.nonzero(bits[:, None] >> np.arange(64) & 1)
    is_shared = np.ones(len(segments.row), bool)
    is_shared[(np.searchsorted(segments.row, row) + 64 * word)[entry] + bit] = False
    return Segments(*(column[is_shared] for column in segments))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    earliest = F.min(F.struct(*DOC_KEY_COLUMNS, "start")).alias("earliest")
    dedup_keys = ["bucket", "lead", "content"]
    return segments.groupBy(*dedup_keys).agg(earliest).select(*dedup_keys, "earliest.*")


def _split(segments: DataFrame, stride: int, min_bytes: int) -> DataFrame:
    """Split segments wherever the anchor offset crosses a multiple of `stride`.

    All windows in a band of offsets share a core substring, `stride - 1` bytes shorter than a
    window. Equal windows have equal cores, so the core can serve as the bucket key. At stride 1
    the core is the entire window.
    """
    lead, band = F.col("lead"), F.col("band")
    last_lead = lead - (F.length("content") - min_bytes)
    bands = F.sequence((last_lead / stride).cast("int"), (lead / stride).cast("int"))
    high = F.least(lead, band * stride + stride - 1)
    low = F.greatest(last_lead, band * stride)
    core = F.substring(
        "content", lead - band * stride + 1, F.lit(min_bytes - stride + 1)
    )
    subsegments = segments.withColumn("band", F.explode(bands)).select(
        F.xxhash64("bucket", band, core).alias("bucket"),
        high.alias("lead"),
        F.substring("content", lead - high + 1, high - low + min_bytes).alias(
            "content"
        ),
        *DOC_KEY_COLUMNS,
        (F.col("start") + lead - high).alias("start"),
    )
    return _deduplicate_segments(subsegments)


def _find_first_occurrence_windows(batch: pa.RecordBatch, min_bytes: int) -> list:
    """Return ranges of first-occurrence windows. Each bucket's segments must be in corpus order."""
    text, bounds = get_text_buffers(batch["content"])
    row, offset = expand_counts(np.diff(bounds) - min_bytes + 1)
    bucket = np.cumsum(flag_run_starts(batch["bucket"].to_numpy()))
    group = (bucket * min_bytes + batch["lead"].to_numpy())[row] - offset
    candidates = np.flatnonzero(np.bincount(group)[group] > 1)
    candidates = candidates[np.argsort(group[candidates], kind="stable")]
    order, is_duplicate = sort_suffixes(
        text, (bounds[row] + offset)[candidates], group[candidates], min_bytes
    )

    is_first = np.ones(len(row), bool)
    is_first[candidates[order[is_duplicate]]] = False
    run_starts = np.flatnonzero(flag_run_starts(2 * row + is_first))
    lengths = np.diff(run_starts, append=len(row))[is_first[run_starts]]
    run_starts = run_starts[is_first[run_starts]]
    start = batch["start"].to_numpy()[row[run_starts]] + offset[run_starts]
    return [
        *batch.select(DOC_KEY_COLUMNS).take(row[run_starts]).columns,
        start,
        start + lengths,
    ]


def _find_repeated_spans(
    segments: Segments, first_occurrences: pa.ListArray, min_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Return (row, start, end) for each maximal byte range covered by duplicate windows."""
    row, start, end = _entries(first_occurrences)
    # Pack the row index into the high bits to process the intervals of all texts as one sequence.
    segment_starts = (segments.row << 32) + segments.start
    starts = np.sort(np.concatenate([segment_starts, (row << 32) + end]))
    ends = np.sort(
        np.concatenate([segment_starts + segments.windows, (row << 32) + start])
    )
    starts, ends = starts[starts < ends], ends[starts < ends] + min_bytes - 1
    merge_idx = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, merge_idx + 1)
    ends = np.delete(ends, merge_idx)
    return zip(
        (starts >> 32).tolist(), (starts % 2**32).tolist(), (ends % 2**32).tolist()
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _entries(list_array: pa.ListArray) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices and one array per struct field."""
    row, _ = expand_counts(pc.list_value_length(list_array).fill_null(0).to_numpy())
    return [row, *(field.to_numpy() for field in list_array.flatten().flatten())]
