from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covertide.llm import line_bands
from covertide.llm.line_bands import (
    find_position_compatible_pairs,
    compute_band_signatures,
    compute_sketches,
    spanning_forest,
)
from tests.llm.corpora import generate_text, find_connected_components, add_typos

ROW = st.tuples(st.integers(0, 2), st.integers(80, 110), st.integers(0, 63))
ROWS = st.lists(ROW, min_size=1, max_size=60).map(sorted)
EDGES = st.lists(
    st.tuples(st.integers(0, 29), st.integers(0, 29)).filter(lambda x: x[0] != x[1])
)


def compute_candidate_recall(left_lines: list[str], right_lines: list[str]) -> float:
    """Return the fraction of corresponding lines paired as candidates at a 0.9 threshold."""
    lines = left_lines + right_lines
    num_pairs = len(left_lines)
    lengths = np.array(list(map(len, lines)))
    is_candidate = np.zeros(num_pairs, bool)
    for signatures in compute_band_signatures(
        lines, range(line_bands.required_band_count(0.9, 0.01))
    ).T:
        buckets = signatures >> line_bands.POSITION_BITS
        order = np.lexsort((lengths, buckets))
        for batch in find_position_compatible_pairs(
            buckets[order], lengths[order], signatures[order], 0.9
        ):
            a, b = order[batch] % num_pairs
            is_candidate[a[a == b]] = True
    a, b = np.frombuffer(b"".join(compute_sketches(lines)), np.uint8).reshape(
        2, num_pairs, -1
    )
    return (
        is_candidate
        & ((a == b).sum(axis=1) >= line_bands.required_sketch_matches(0.9, 0.01))
    ).mean()


@pytest.mark.parametrize("words", [3, 10, 35, 100])
def test_candidates_include_near_duplicates_and_exclude_unrelated_lines(words):
    lines = [generate_text(seed, words) for seed in range(500)]
    assert (
        compute_candidate_recall(
            lines, [add_typos(x, i, 1) for i, x in enumerate(lines)]
        )
        == 1
    )
    assert compute_candidate_recall(lines, [x[len(x) // 10 :] for x in lines]) == 1
    assert (
        compute_candidate_recall(
            lines, [x[len(x) // 20 :] + "é" * (len(x) // 20) for x in lines]
        )
        == 1
    )
    lines_with_typos = [add_typos(x, i, len(x) // 10) for i, x in enumerate(lines)]
    assert compute_candidate_recall(lines, lines_with_typos) > 0.97
    assert compute_candidate_recall(lines[1:], lines[:-1]) == 0
    unbatched_signatures = np.vstack(
        [compute_band_signatures([line], range(2, 4)) for line in lines]
    )
    assert (
        unbatched_signatures == compute_band_signatures(lines, range(4))[:, 2:]
    ).all()


@settings(deadline=None, database=None)
@given(ROWS)
def test_position_compatible_pairs_match_brute_force(rows):
    def compute_center_offset(length: int, position: int) -> float:
        return (length + 4) * position / 128 - length

    buckets, lengths, positions = np.array(rows).T
    expected = [
        [i, j]
        for (i, a), (j, b) in combinations(enumerate(rows), 2)
        if a[0] == b[0]
        and b[1] - a[1] <= b[1] / 8
        and abs(compute_center_offset(*a[1:]) - compute_center_offset(*b[1:]))
        <= b[1] / 8 + (b[1] + 4) / 128
    ]
    batches = find_position_compatible_pairs(
        buckets, lengths, positions * 0x010101, 7 / 8
    )
    assert sorted(np.hstack(list(batches)).T.tolist()) == expected


def test_returns_all_pairs_when_batch_size_is_exceeded():
    buckets = np.arange(400_000) // 2
    lengths = np.full(400_000, 50)
    pairs = np.hstack(
        list(find_position_compatible_pairs(buckets, lengths, lengths, 0.9))
    )
    assert pairs.T.ravel().tolist() == list(range(400_000))


@settings(deadline=None, database=None, max_examples=300)
@given(EDGES)
def test_spanning_forest_preserves_components_without_redundant_edges(links):
    forest = spanning_forest(np.array(links, np.int64).reshape(-1, 2).T).T.tolist()
    components = find_connected_components(range(30), links)
    assert find_connected_components(range(30), forest) == components
    assert len(forest) == 30 - len(set(components.values()))
    assert set(map(tuple, forest)) <= set(links)
