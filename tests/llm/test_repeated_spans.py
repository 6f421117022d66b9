import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from covertide.llm.queries import repeated_span_removal
from covertide.llm.repeated_spans import remove_repeated_spans
from covertide.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus,
    create_corpus_df,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def remove_repeated_spans_brute_force(texts: list, min_length: int) -> list[tuple]:
    """Return (byte count, removed byte count, removed span count, remaining bytes) per text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                len(data),
                sum(removal_mask),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                remaining,
            )
        )
    return results


@settings(deadline=None, database=None)
@given(
    letters=st.lists(st.integers(0, 2), min_size=12, max_size=120),
    depth=st.integers(1, 12),
    group_size=st.integers(1, 99),
)
def test_suffixes_are_sorted_stably_within_groups(letters, depth, group_size):
    text = np.array(letters, np.uint8)
    starts = np.arange(len(letters) - depth + 1)
    order, is_duplicate = sort_suffixes(text, starts, starts // group_size, depth)
    expected = sorted(
        (start // group_size, letters[start : start + depth], start) for start in starts
    )
    assert list(order) == [start for _, _, start in expected]
    assert list(is_duplicate[1:]) == [
        a[:2] == b[:2] for a, b in zip(expected, expected[1:])
    ]


def test_detects_hash_collisions_and_retries_with_next_base():
    # With base 1 the hash is the sum of the bytes, so all rotations of `abc` collide.
    text = np.frombuffer(b"cabcabc", np.uint8)
    starts = np.arange(5)
    with pytest.raises(ArithmeticError):
        sort_suffixes(text, starts, np.zeros(5), 3, bases=[1])
    order, is_duplicate = sort_suffixes(text, starts, np.zeros(5), 3, bases=[1, 257])
    assert (list(order), list(is_duplicate)) == (
        [1, 4, 2, 0, 3],
        [False, True, False, False, True],
    )


def test_matches_brute_force(spark, small_dir, tmp_path):
    passage = generate_text(1, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(small_dir),
        passage,
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
        # A repeated span must not match across document boundaries.
        passage[:60],
        passage[60:120],
        passage[:100] + passage[120:220],
        "a" * 100,
        "a" * 101,
        "\0é" * 70_000,
        generate_text(2, 200_000) + passage + generate_text(2, 30_000),
    ]
    result = repeated_span_removal(
        spark, write_corpus(create_corpus_df(spark, texts), tmp_path)
    )
    assert collect_sorted_rows(result) == [
        (doc_id, *counts, sha256(remaining).hexdigest())
        for doc_id, (*counts, remaining) in enumerate(
            remove_repeated_spans_brute_force(texts, 100)
        )
    ]


def test_splitting_skewed_buckets_preserves_results(spark):
    rng = random.Random(1)
    boilerplate = generate_text(1, 7)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(40)))

    texts = [generate_noise() + boilerplate + generate_noise() for _ in range(300)]
    result = remove_repeated_spans(
        create_corpus_df(spark, texts), 50, anchor_bytes=5, bucket_rows=2
    )
    expected = [
        (doc_id, row[-1])
        for doc_id, row in enumerate(remove_repeated_spans_brute_force(texts, 50))
    ]
    assert collect_sorted_rows(result, "doc_id", "kept") == expected


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    first = generate_text(1, 30)
    second = generate_text(2, 30)
    rows = [
        (None, first),
        (5, first),
        (5, first),
        (5, second),
        (-1, second),
        (None, None),
    ]
    result = remove_repeated_spans(
        with_conflicting_columns(create_corpus_df(spark, rows))
    )
    assert collect_sorted_rows(result, "doc_id", "kept") == [
        (-1, second.encode()),
        (5, b""),
        (5, first.encode()),
        (5, first.encode()),
        (None, b""),
        (None, b""),
    ]


def test_empty_table(spark):
    assert remove_repeated_spans(create_corpus_df(spark, [])).isEmpty()
