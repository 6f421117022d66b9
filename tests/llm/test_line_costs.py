"""Tests that line deduplication avoids redundant computation. All lines are synthetic."""

import gc
import random

import numpy as np
import pytest

from covertide.llm import line_candidates, line_similarity
from covertide.llm.batches import BATCH_LIMIT, small_batches
from covertide.llm.duplicate_lines import LineDedupConfig, deduplicate_lines
from covertide.llm.line_similarity import LinePool, edit_distance
from covertide.operators.python_steps import map_batches
from tests.llm.corpora import create_corpus_df, generate_text, add_typos
from tests.llm.test_duplicate_lines import deduplicate_lines_brute_force
from tests.support import collect_sorted_rows


def generate_edited_pairs(alphabet: str, lengths: list[int]) -> list[str]:
    """Return lines, each followed by a copy with few to well over 10% edits, some truncated."""
    rng, lines = random.Random(1), []
    for i, length in enumerate(lengths):
        chars = rng.choices(alphabet, k=length)
        lines.append("".join(chars))
        if i % 3 == 0:
            prefix_length = rng.randint(0, length // 16)
            chars = chars[prefix_length:] + rng.choices(
                alphabet, k=prefix_length * (i % 2)
            )
        for _ in range(rng.randint(0, length // 8 + 1)):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randint(0, 2)] = rng.choices(
                alphabet, k=i % 3
            )
        lines.append("".join(chars))
    return lines


def test_documents_are_split_into_lines_once(spark, tmp_path, written_plans):
    rows = [
        (9, "a\nb\na"),
        (7, "b\nc"),
        (7, "b\nc"),
        (3, "c\nA!"),
        (7, "b\nc"),
        (8, "d\nb"),
    ]
    create_corpus_df(spark, rows).repartition(3).write.parquet(
        path := str(tmp_path / "documents")
    )
    written_plans.clear()
    result = deduplicate_lines(spark.read.parquet(path))
    expected = [
        (3, 2, 0, "c\nA!"),
        *[(7, 2, 1, "b")] * 3,
        (8, 2, 1, "d"),
        (9, 3, 3, ""),
    ]
    assert sorted(collect_sorted_rows(result)) == expected
    assert sum("doc_id#" in plan for plan in written_plans) == 1


@pytest.mark.parametrize(
    "layout", ["", "\n" + "-" * 400_000], ids=["one step", "several steps"]
)
def test_keeps_first_occurrence_when_input_order_is_reversed(spark, layout):
    line = generate_text(1, 20)
    texts = [
        f"{add_typos(line, 1, i % 2)}\n{generate_text(2 + i // 2, 9)}{layout}"
        for i in range(9)
    ]
    docs = (
        create_corpus_df(spark, texts)
        .coalesce(1)
        .sortWithinPartitions("doc_id", ascending=False)
    )
    assert sorted(
        collect_sorted_rows(deduplicate_lines(docs))
    ) == deduplicate_lines_brute_force(texts, LineDedupConfig())


def test_handles_empty_and_punctuation_only_documents(spark):
    texts = [None, "", "--\n--"]
    result = deduplicate_lines(create_corpus_df(spark, texts))
    assert sorted(collect_sorted_rows(result)) == deduplicate_lines_brute_force(
        texts, LineDedupConfig()
    )


@pytest.mark.parametrize("longest, most_hashings", [(100, 5), (108, 5), (500, 2.5)])
def test_passes_cover_all_compatible_lengths_with_bounded_rehashing(
    longest, most_hashings
):
    lengths = np.arange(100, longest + 1)
    bands = range(76)
    num_hashed = 0
    counts = np.full_like(lengths, 100_000)
    covered = np.zeros((len(bands), len(lengths), len(lengths)), bool)
    for low, high, num_lines, pass_bands in line_candidates.plan_passes(
        lengths, counts, bands, 0.9
    ):
        in_range = (low <= lengths) & (lengths <= high)
        assert num_lines == counts[in_range].sum()
        assert (
            num_lines * len(pass_bands) <= counts.sum() * line_candidates.BANDS_PER_PASS
        )
        covered[pass_bands] |= in_range & in_range[:, None]
        num_hashed += num_lines
    assert covered[
        :,
        10 * np.minimum.outer(lengths, lengths)
        >= 9 * np.maximum.outer(lengths, lengths),
    ].all()
    assert num_hashed <= most_hashings * counts.sum()


def test_matches_lines_across_length_ranges(spark, monkeypatch):
    monkeypatch.setattr(line_candidates, "ENTRIES_HELD", 1)
    base_text = "".join(generate_text(1, 900).split())
    lengths = [2000]
    while lengths[-1] > 30:
        lengths.append(lengths[-1] - lengths[-1] // 10)
    texts = [base_text[:length] for length in lengths]
    result = sorted(
        collect_sorted_rows(deduplicate_lines(create_corpus_df(spark, texts)))
    )
    assert result == deduplicate_lines_brute_force(texts, LineDedupConfig())
    assert sum(n_removed for _, _, n_removed, _ in result) == len(texts) - 1


def test_small_batch_of_long_pairs_skips_full_edit_distance(monkeypatch):
    monkeypatch.delattr(line_similarity, "edit_distance")
    line = generate_text(1, 900)[:3000]
    edited = [line[:900] + "#" * count + line[900 + count :] for count in (300, 301)]
    pool = LinePool([line, *edited, add_typos(line, 1, 20)])
    assert pool.similar(np.array([[0, 0, 0], [1, 2, 3]]), 0.9).tolist() == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("letters", ["ab", "abcdefgé😀 "])
@pytest.mark.parametrize("shortest, longest", [(0, 40), (40, 560), (700, 1100)])
def test_large_batch_similarity_is_exact_without_per_edit_iteration(
    monkeypatch, letters, shortest, longest
):
    monkeypatch.delattr(LinePool, "_within")
    lines = generate_edited_pairs(
        letters, random.Random(2).choices(range(shortest, longest), k=150)
    )
    pool = LinePool(lines)
    pairs = np.arange(len(lines)).reshape(-1, 2).T
    distances = np.array([edit_distance(lines[a], lines[b]) for a, b in pairs.T])
    expected = 10 * distances <= pool.sizes[pairs].max(axis=0)
    assert expected.any() and not expected.all()
    assert (pool.similar(pairs, 0.9) == expected).all()


@pytest.mark.parametrize("size", [20, 630, 640, 1270, 1280])
def test_shifts_along_outermost_diagonals_match_up_to_threshold(size):
    base_text = "".join(map(chr, range(0x4E00, 0x4E00 + 2 * size)))
    max_edits = size // 10
    shifted = [
        base_text[shift : shift + size]
        for shift in (max_edits // 2, max_edits // 2 + 1)
    ]
    truncated = [
        base_text[max_edits:size],
        "#" + base_text[max_edits + 1 : size],
        base_text[: size - max_edits],
    ]
    pool = LinePool([base_text[:size], *shifted, *truncated])
    pairs = np.tile([[0] * 5, range(1, 6)], 20)
    for ordered_pairs in (pairs, pairs[::-1]):
        assert (
            pool.similar(ordered_pairs, 0.9).tolist()
            == [True, False, True, False, True] * 20
        )


@pytest.mark.parametrize("letters", ["ab", "abcdefgé😀 "])
def test_similarity_of_long_unequal_length_lines_is_exact_without_per_edit_iteration(
    monkeypatch, letters
):
    monkeypatch.delattr(LinePool, "_within")
    lines = generate_edited_pairs(letters, [3000] * 12)
    for i, (line, edited) in enumerate(zip(lines[::2], lines[1::2])):
        pool = LinePool([line, edited[: 200 * i] + edited[200 * i + 700 :]])
        distance = edit_distance(*pool.lines)
        pair = np.array([[0], [1]])
        assert pool.similar(pair, 1 - distance / len(line)).all()
        assert not pool.similar(pair, 1 - (distance - 1) / len(line)).any()


def test_small_batches_limits_batch_size_for_wide_rows_and_restores_config(spark):
    def get_batch_sizes(batches):
        return [[[batch.nbytes]] for batch in batches]

    wide_df = spark.range(0, 2000, 1, 1).selectExpr("repeat(id % 10, 10000) as text")
    original_limit = spark.conf.get(BATCH_LIMIT)
    with small_batches(spark):
        batch_sizes = [
            row.size
            for row in map_batches(wide_df, get_batch_sizes, "size bigint").collect()
        ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 3_000_000
    assert spark.conf.get(BATCH_LIMIT) == original_limit


def test_worker_excludes_loaded_modules_from_garbage_collection(spark):
    def get_freeze_counts(batches):
        return [[[gc.get_freeze_count()]] for _ in batches]

    counts_df = map_batches(
        spark.range(0, 64, 1, 64), get_freeze_counts, "objects bigint"
    )
    assert max(row.objects for row in counts_df.collect()) > 10_000
