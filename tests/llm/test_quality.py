import re
from collections import Counter

import numpy as np
import pytest

from covertide.llm import quality
from covertide.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_scalable_plan, collect_sorted_rows


def compute_expected_metrics(text: str | None) -> tuple:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 50 or 100 * repeated_word_count > 50 * len(words),
    )


def test_counts_match_brute_force(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(small_dir),
        "a a",
        "a a a",
        "a a a a",
        "a b c a b",
        "a b c x a b c",
        "x\nx\r\nx\n \n \n",
        " ".join([generate_text(1, 15), generate_text(2, 30), generate_text(1, 15)]),
        " ".join([generate_text(1, 15), generate_text(2, 29), generate_text(1, 15)]),
        generate_text(3, 60_000, 10) + "\n" + generate_text(3, 20_000, 10),
    ]
    result = quality_verdicts(
        spark, write_corpus(create_corpus_df(spark, texts), tmp_path)
    )
    expected = [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(result, "doc_id", *quality.COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert result.filter("kept AND base_failed").isEmpty()
    assert_scalable_plan(quality.measure(create_corpus_df(spark, texts)))


def test_outlier_bounds_adapt_to_language_and_source(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed, 60).replace(" ", "| ")

    def generate_compound_words(seed: int) -> str:
        return generate_text(seed, 120, 2).replace(" ", "")

    rows = [(i, generate_text(i, 60), "en", "news") for i in range(30)]
    rows += [(100 + i, generate_table_text(i), "en", "wiki") for i in range(8)]
    rows += [(200 + i, generate_compound_words(i), None, None) for i in range(8)]
    rows += [
        (300, generate_table_text(1), "en", "news"),
        (301, generate_compound_words(1), "en", "news"),
        (302, generate_text(1, 60), None, None),
        # These groups are too small, so they fall back to language-level or corpus-level bounds.
        (303, generate_compound_words(2), "en", "blog"),
        (304, generate_text(2, 60), "en", "blog"),
        (305, generate_table_text(3), "xx", "blog"),
    ]
    result = quality.assess_quality(
        create_corpus_df(spark, rows), quality.QualityRules(min_documents=8)
    )
    assert collect_sorted_rows(
        result.filter("NOT kept"), "doc_id", "failed_signals"
    ) == [
        (300, ["symbols"]),
        (301, ["word_length"]),
        (302, ["word_length"]),
        (303, ["word_length"]),
        (305, ["symbols"]),
    ]


def test_merged_sketches_match_full_dataset_quartiles(spark):
    texts = [generate_text(i, 60) + "#" * i for i in range(1, 200)]
    counts = quality.measure(create_corpus_df(spark, texts))
    sketches = [
        quality.sketch(counts.filter(f"doc_id % 2 = {parity}")) for parity in (0, 1)
    ]
    rules = quality.QualityRules(fence_spreads=0.0)
    merged_bounds = quality.fences(sketches[0].union(sketches[1]), rules).first().fences
    assert merged_bounds == quality.fences(quality.sketch(counts), rules).first().fences
    exact_quartiles = np.quantile(
        np.arange(1, 200) / 60, [0.25, 0.75], method="inverted_cdf"
    )
    assert list(merged_bounds["symbols"]) == pytest.approx(exact_quartiles, rel=0.01)


def test_quality_verdicts_match_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    joined = (
        quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_rows(joined, "quality", "kept"))
    assert confusion_matrix[0, True] == 0 < confusion_matrix[0, False]
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]


def test_filter_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    valid_text = generate_text(1, 60)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, "short"),
        (None, valid_text),
        (None, None),
        (2, ""),
    ]
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    filtered = quality.filter_quality(docs)
    assert collect_sorted_rows(filtered, "doc_id", "text") == [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
    ]
    assert_columns_preserved(filtered, docs)


def test_empty_table(spark):
    assert quality.assess_quality(create_corpus_df(spark, [])).isEmpty()
