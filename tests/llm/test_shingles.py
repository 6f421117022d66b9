from itertools import combinations_with_replacement

from hypothesis import given, settings
from hypothesis import strategies as st

from covertide.llm.shingles import compute_shingle_sets

FRAGMENTS = [
    b"abcdefgh",
    b"ABCDEFG",
    *(bytes([code]) for code in b"aA \t\r\n\0\x08\x0e\xc9"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map(b"".join), max_size=6
)


def compute_expected_shingles(text: bytes, shingle_size: int) -> set[tuple]:
    words = text.lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS, st.integers(1, 5))
def test_hash_overlap_matches_shingle_overlap(texts, width):
    hashes = [shingles.tolist() for shingles in compute_shingle_sets(texts, width)]
    assert hashes == [
        sorted(set(compute_shingle_sets([text], width)[0].tolist())) for text in texts
    ]
    for i, j in combinations_with_replacement(range(len(texts)), 2):
        shared_shingles = compute_expected_shingles(
            texts[i], width
        ) & compute_expected_shingles(texts[j], width)
        assert len(set(hashes[i]) & set(hashes[j])) == len(shared_shingles)


def test_hash_depends_on_every_byte_and_word_length():
    words = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    words += [filler * length for filler in (b"a", b"\0") for length in range(1, 80)]
    assert len(compute_shingle_sets([b" ".join(words)], 1)[0]) == len(words)
