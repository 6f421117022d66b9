from collections import Counter

import pytest
from pyspark.sql import functions as F

from covertide.llm.mixing import (
    MixtureConfig,
    allocate_copies,
    mix_sources,
    named_weights,
)
from covertide.llm.queries import TRAINING_MIXTURE, source_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # In code point order the weights are 5, 2, 1, 5, 2 and 1. Of 3,000 words, `B` is capped at 200
    # and `b` at 0. The excess pushes `é` past its cap of 900; the remaining 1,900 split 2 : 1 : 1.
    source_sizes = {"B": 100, "Z": 500, "a": 450, "b": 0, "é": 450, None: 500}
    sources = [
        source for source, size in source_sizes.items() for _ in range(size // 10)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 10), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs = create_corpus_df(spark, [*rows, (-1, None, "en", "b")])
    allocations_df = allocate_copies(docs, TRAINING_MIXTURE)
    totals_df = allocations_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert collect_sorted_rows(totals_df) == [
        ("B", 100, 200.0, 200, 2, 2),
        ("Z", 500, 950.0, 950, 1, 2),
        ("a", 450, 475.0, 470, 1, 2),
        ("b", 0, 0.0, 0, 0, 0),
        ("é", 450, 900.0, 900, 2, 2),
        (None, 500, 475.0, 470, 0, 1),
    ]
    assert_same_rows(
        allocate_copies(docs.repartition(5), TRAINING_MIXTURE), allocations_df
    )


def test_source_totals_are_within_half_a_document_of_target(spark, sample_dir):
    allocations_df = source_mix(spark, sample_dir)
    totals_df = allocations_df.groupBy("source", "target").agg(
        F.sum("taken"), F.max("size"), F.sum("size")
    )
    rows = totals_df.collect()
    assert all(
        abs(sampled_size - target) <= max_doc_size / 2
        for _, target, sampled_size, max_doc_size, _ in rows
    )
    assert sum(row.target for row in rows) == pytest.approx(
        1.5 * sum(row[-1] for row in rows)
    )
    assert allocations_df.filter("taken NOT IN (0, size, 2 * size)").isEmpty()


def test_sampling_is_weighted_by_document_quality(spark):
    docs = create_corpus_df(spark, ["same"] * 9000)
    quality_scores = F.array(F.lit(1.0), F.lit(3.0), F.lit(float("nan")))
    config = MixtureConfig(
        named_weights({"web": 1}),
        0.1,
        quality=lambda: quality_scores[(F.col("doc_id") % 3).cast("int")],
    )
    sample_counts = Counter(
        row.doc_id % 3 for row in mix_sources(docs, config).collect()
    )
    assert sample_counts.total() == 900 and sample_counts[2] == 0
    # If a fraction s of the weight-1 documents is unsampled, expect s³ for the weight-3 documents.
    assert 1 - sample_counts[1] / 3000 == pytest.approx(
        (1 - sample_counts[0] / 3000) ** 3, abs=0.04
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        (50, "twin"),
        (50, "twin"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        create_corpus_df(spark, [*rows, (60, "unwanted", "en", "forum")])
    )
    mixed_df = mix_sources(
        docs, MixtureConfig(named_weights({"web": 1}), total_share=5)
    )
    web_df = docs.filter("source = 'web'")
    assert_same_rows(mixed_df, web_df.union(web_df))
    assert_columns_preserved(mixed_df, docs)


def test_empty_table(spark):
    assert allocate_copies(create_corpus_df(spark, []), TRAINING_MIXTURE).isEmpty()
