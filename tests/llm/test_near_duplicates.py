from itertools import combinations

import numpy as np
import pytest

from covertide.llm.near_duplicates import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from covertide.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    assert_columns_preserved,
    create_corpus_df,
    generate_text,
    find_connected_components,
    read_sample_texts,
    with_conflicting_columns,
    add_typos,
)
from tests.support import collect_sorted_rows


def find_near_duplicates_brute_force(texts: list, shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    component_ids = find_connected_components(range(len(shingle_sets)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(shingle_sets))
    ]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHash()
    rng = np.random.default_rng(1)
    matches = []
    for _ in range(200):
        shingles = rng.integers(2**63, size=100)
        matches.append(
            hasher.signature(shingles[:80]) == hasher.signature(shingles[20:])
        )
    for half in np.split(np.array(matches), 2, axis=1):
        assert half.mean() == pytest.approx(0.6, abs=0.015)
    independent_variance = 0.6 * 0.4 / len(matches[0])
    assert np.mean(matches, axis=1).var() < 1.25 * independent_variance


def test_matches_brute_force(spark, small_dir, tmp_path):
    words = generate_text(1, 400).split()
    original = generate_text(2, 150)
    footer = generate_text(3, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *read_sample_texts(small_dir),
        "One two",
        "one\tTWO ",
        "two one",
        "École",
        "école",
        # A Jaccard similarity of 8/10 meets the threshold; 7/9 does not.
        generate_text(4, 13),
        generate_text(4, 11),
        generate_text(5, 12),
        generate_text(5, 10),
        # A transitive chain of near-duplicates whose first and last texts share no shingles.
        *(" ".join(words[start : start + 100]) for start in range(300, 0, -10)),
        # Variants of one text near the similarity threshold, excluding the original.
        *(add_typos(original, seed, 1 + seed % 6) for seed in range(120)),
        *(f"{generate_text(100 + seed, 1 + seed % 5)} {footer}" for seed in range(100)),
        generate_text(6, 50_000),
        add_typos(generate_text(6, 50_000), 1, 500),
    ]
    result = near_duplicate_groups(
        spark, write_corpus(create_corpus_df(spark, texts), tmp_path)
    )
    assert collect_sorted_rows(result) == find_near_duplicates_brute_force(texts, 4)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (None, first),
        (7, first, "en", "web"),
        (7, first, "en", "books"),
        (7, second),
        (9, add_typos(first, 1, 1)),
        (None, third),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(create_corpus_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    expected = {(3, None), (4, None), (7, first), (7, second), (None, third)}
    assert sorted(
        collect_sorted_rows(deduplicated, "doc_id", "text"), key=str
    ) == sorted(expected, key=str)
    assert_columns_preserved(deduplicated, docs)


def test_empty_table(spark):
    assert find_near_duplicates(create_corpus_df(spark, [])).isEmpty()
