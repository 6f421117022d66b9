"""Remove exact and near-duplicate lines across the corpus.

Two lines are linked if their normalized texts have a high edit similarity. The earliest occurrence
in each connected component is kept.

Candidate pairs come from MinHash LSH, with the band count derived from the similarity threshold,
and are verified by edit distance. In dense buckets, where many lines are mutual candidates, a
spanning forest is verified first, and then only lines still in different components are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covertide.llm.batches import (
    expand_counts,
    map_texts,
    small_batches,
    get_text_buffers,
    slice_text_batches,
)
from covertide.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_key,
    join_by_document_key,
    pack_row,
    valid_utf8_text,
)
from covertide.llm.groups import find_components, join_pair_values, with_component
from covertide.llm.line_bands import (
    SKETCH_PICKS,
    required_band_count,
    required_sketch_matches,
    compute_sketches,
)
from covertide.llm.line_candidates import find_candidate_pairs
from covertide.llm.line_crowds import find_links_in_dense_buckets
from covertide.llm.line_similarity import LinePool, normalize_lines
from covertide.operators.hints import with_expensive_column
from covertide.operators.joins import lookup_join
from covertide.operators.python_steps import Batches, map_batches
from covertide.storage.scratch import Workspace

LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]
NORMALIZED_LINE_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, line_no int, node bigint, size int, text string"
)
# A shard of band entries carries no text, so it can hold this many times the rows of a bucket.
BUCKETS_PER_SHARD = 64
# Size of the per-task cache of emitted lines. Eviction only causes a text to be emitted again.
MAX_CACHED_LINES = 1 << 19
# Larger verification batches allow more pairs of similar length in each vectorized comparison.
VERIFY_BATCH_BYTES = 1 << 22
# Parquet readers skip whole pages, so small pages make predicate pushdown on `size` more selective.
LINE_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for line deduplication.

    `min_similarity` is the inclusive threshold for linking two lines.
    `miss_rate` is the approximate false negative rate for pairs exactly at the threshold, assuming
    random single-character edits. Closer pairs and whole-word edits are missed far less often.
    `bucket_rows` is roughly how many lines are compared at once. It affects only performance.
    """

    min_similarity: float = 0.9
    miss_rate: float = 0.01
    bucket_rows: int = 1024


def deduplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed` and the deduplicated `text` for each input row.

    Lines are split on line feeds, and the first occurrence in the document with the smallest id is
    kept. Lines without a letter or digit count as formatting and are always kept. A null text has
    no lines and stays null. Duplicate rows count as one document, and each gets its result; see
    `document_key` for null and reused ids. Empty input gives an empty result.
    """
    deduped_df = _remove_duplicate_lines(docs.select("doc_id", "text"), config)
    return deduped_df.select("row.doc_id", "n_lines", "n_removed", "row.text")


def drop_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Rewrite `text` as `deduplicate_lines` does, and drop rows reduced to formatting only."""
    has_content = F.col("row.text").rlike(r"[\p{L}\p{M}\p{N}]")
    deduped_df = _remove_duplicate_lines(docs, config)
    return deduped_df.filter((F.col("n_removed") == 0) | has_content).select("row.*")


def _remove_duplicate_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    texts = docs.select(*document_key(), valid_utf8_text().cast("binary").alias("text"))
    df = join_by_document_key(
        pack_row(docs, *document_key()), _find_duplicate_line_numbers(texts, config)
    )
    df = df.withColumn("lines", F.split("row.text", "\n"))
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "duplicates"
    )
    deduped_text = F.concat_ws(
        "\n", F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no))
    )
    text = F.when(F.col("duplicates").isNull(), F.col("row.text")).otherwise(
        deduped_text
    )
    return with_expensive_column(df, "new_text", text).select(
        F.col("row").withField("text", F.col("new_text")).alias("row"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("duplicates"), F.lit(0))
        .cast("bigint")
        .alias("n_removed"),
    )


def _find_duplicate_line_numbers(
    texts: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Return, per document, the numbers of the lines that aren't the first in their cluster."""
    with Workspace(texts.sparkSession) as workspace:
        with small_batches(workspace.spark):
            lines = workspace.table(
                _flag_first_occurrences(texts), LINE_PARQUET_OPTIONS
            )
            line_key = F.struct(*LINE_KEY_COLUMNS)
        clustered = workspace.table(
            _cluster_similar_lines(
                lines.filter("is_first").drop("is_first"), config, workspace
            )
        )
        canonical_keys = clustered.groupBy("component").agg(
            F.min(line_key).alias("keeper")
        )
        duplicates = lookup_join(clustered, canonical_keys, ["component"]).filter(
            line_key != F.col("keeper")
        )
        duplicates = duplicates.select(*LINE_KEY_COLUMNS).union(
            lines.filter(~F.col("is_first")).select(*LINE_KEY_COLUMNS)
        )
        return workspace.result(
            duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
                F.collect_set("line_no").alias("duplicates")
            )
        )


def _flag_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return content lines, setting `is_first` and `text` on each normalized line's first instance.

    Known duplicates are salted by document so that a very common line doesn't skew a window
    partition. The windows leave rows sorted by `size`, which lets readers skip unneeded sizes.
    """
    lines = map_batches(
        texts, _extract_lines, f"{NORMALIZED_LINE_SCHEMA}, repeats boolean"
    )
    lines = lines.withColumn("spread", F.when(F.col("repeats"), F.col("doc_order")))
    window = Window.partitionBy("size", "node", "spread").orderBy(*LINE_KEY_COLUMNS)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = ~F.col("repeats") & (F.row_number().over(window) == 1)
    lines = lines.withColumns(
        {
            "text": F.when(
                is_first, F.first("text", ignorenulls=True).over(unbounded_window)
            ),
            "is_first": is_first,
            # Duplicate input rows yield the same line key twice, which counts as one occurrence.
            "is_later": F.col("repeats") | (F.rank().over(window) > 1),
        }
    )
    return lines.filter("is_first or is_later").select(
        *LINE_KEY_COLUMNS, "node", "size", "text", "is_first"
    )


def _extract_lines(batches: Batches) -> Iterator[list]:
    """Yield each content line's key and the hash and length of its normalized text.

    The text itself is emitted once per task, barring cache eviction. `repeats` is true if the same
    batch contains that text under an earlier line key.
    """
    emitted_hashes = set()
    for batch in slice_text_batches(batches):
        texts = batch["text"].to_pylist()
        row_idx, line_nos = expand_counts(
            np.array([text.count(b"\n") + 1 for text in texts])
        )
        lines = normalize_lines(b"\n".join(texts))
        has_content = np.fromiter(map(bool, lines), bool)
        lines = list(filter(None, lines))
        line_keys = np.stack(
            [*(batch[name].to_numpy()[row_idx] for name in DOC_KEY_COLUMNS), line_nos]
        )[:, has_content]
        hashes = _hash_lines(lines)
        order = np.lexsort(line_keys[::-1])
        unique_hashes, first_idx = np.unique(hashes[order], return_index=True)
        is_duplicate = (
            line_keys
            != line_keys[:, order[first_idx[unique_hashes.searchsorted(hashes)]]]
        ).any(axis=0)
        if len(emitted_hashes) > MAX_CACHED_LINES:
            emitted_hashes.clear()
        emit_text = np.zeros(len(hashes), bool)
        emit_text[order[first_idx]] = [
            line_hash not in emitted_hashes for line_hash in unique_hashes.tolist()
        ]
        emitted_hashes.update(unique_hashes.tolist())
        lines = pa.array(lines, pa.binary()).view(pa.string())
        yield [
            *line_keys,
            hashes,
            pc.utf8_length(lines),
            pc.if_else(emit_text, lines, None),
            is_duplicate,
        ]


def _hash_lines(lines: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64).view(np.int64)


def _cluster_similar_lines(
    lines: DataFrame, config: LineDedupConfig, workspace: Workspace
) -> DataFrame:
    """Return the line key and `component` of each normalized line that has a near-duplicate."""
    bands = range(required_band_count(config.min_similarity, config.miss_rate))
    min_matches = required_sketch_matches(config.min_similarity, config.miss_rate)
    shard_rows = config.bucket_rows * BUCKETS_PER_SHARD
    candidates = find_candidate_pairs(
        lines, bands, config.min_similarity, shard_rows, workspace
    )
    by_pair = candidates.filter("a != b").groupBy(
        F.least("a", "b"), F.greatest("a", "b")
    )
    candidates = workspace.table(
        by_pair.agg(F.max("spanning")).toDF("a", "b", "spanning")
    )
    pairs = candidates.select("a", "b")
    candidate_nodes = pairs.select(
        F.explode(F.array("a", "b")).alias("node")
    ).distinct()
    lines = lookup_join(
        lines, candidate_nodes.hint("shuffle_hash"), ["node"], "left_semi"
    )
    lines = workspace.table(
        map_texts(lines, _append_sketches, f"{NORMALIZED_LINE_SCHEMA}, sketch binary")
    )
    components = find_components(
        _verify_pairs(
            _filter_by_sketch_similarity(pairs, lines, min_matches), lines, config
        ),
        workspace,
    )

    spanning_links = candidates.filter("spanning").select("a", "b")
    if not spanning_links.isEmpty():
        dense_buckets = find_components(spanning_links, workspace)
        members = with_component(
            dense_buckets.withColumnRenamed("component", "bucket"), components
        )
        links = find_links_in_dense_buckets(
            members,
            lines,
            bands,
            config.min_similarity,
            min_matches,
            config.bucket_rows,
            workspace,
        )
        components = (
            components
            if links is None
            else find_components(links.union(components), workspace)
        )
    return lookup_join(
        lines.select("node", *LINE_KEY_COLUMNS), components, ["node"], "inner"
    )


def _append_sketches(batch: pa.RecordBatch) -> list:
    return [*batch.columns, compute_sketches(batch["text"].to_pylist())]


def _filter_by_sketch_similarity(
    pairs: DataFrame, lines: DataFrame, min_matches: int
) -> DataFrame:
    """Keep pairs with at least `min_matches` equal sketch values, before their texts are joined."""

    def filter_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            matches = (
                get_text_buffers(batch["of_a"])[0] == get_text_buffers(batch["of_b"])[0]
            )
            is_candidate = matches.reshape(-1, SKETCH_PICKS).sum(axis=1) >= min_matches
            yield batch.select(["a", "b"]).filter(pa.array(is_candidate)).columns

    with_sketches = join_pair_values(pairs, lines.select("node", "sketch"))
    return map_batches(with_sketches, filter_batches, "a bigint, b bigint")


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, config: LineDedupConfig
) -> DataFrame:
    def verify_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches, VERIFY_BATCH_BYTES):
            pool = LinePool(batch["text"].to_pylist() + batch["of_b"].to_pylist())
            is_similar = pool.similar(
                np.arange(2 * len(batch)).reshape(2, -1), config.min_similarity
            )
            yield batch.select(["a", "b"]).filter(pa.array(is_similar)).columns

    with_texts = join_pair_values(
        pairs, lines.select("node", "text").hint("shuffle_hash")
    )
    # Sort by length, since vectorized comparison needs pairs of similar length.
    with_size = with_texts.withColumnRenamed("of_a", "text").withColumn(
        "size", F.length("text")
    )
    return map_batches(
        with_size.sortWithinPartitions("size"), verify_batches, "a bigint, b bigint"
    )
