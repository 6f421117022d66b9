"""Vectorised word shingle hashing that avoids allocating a Python object per word."""

from collections.abc import Sequence

import numpy as np

from covertide.llm.batches import expand_counts, mix_hash64
from covertide.operators.python_steps import flag_run_starts

CHUNK_BYTES = 8


def compute_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `shingle_size`-word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_size` words produces one shingle, and a text with no words produces none.
    """
    word_hashes, counts = _hash_words(texts)
    # Zero-pad each text to complete short shingles and keep shingles from crossing into the next.
    padding = shingle_size - 1
    padded = np.zeros(len(word_hashes) + padding * len(texts), np.uint64)
    padded[
        np.arange(len(word_hashes)) + np.repeat(padding * np.arange(len(texts)), counts)
    ] = word_hashes
    hashes = padded
    for offset in range(1, shingle_size):
        hashes = mix_hash64(hashes[:-1]) + padded[offset:]
    hashes = mix_hash64(hashes).view(np.int64)

    starts = np.cumsum(counts + padding) - counts - padding
    ends = starts + np.maximum(counts - padding, counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [shingles[flag_run_starts(shingles)] for shingles in sorted_hashes]


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text.

    A word's hash is the sum of its chunk hashes. The first chunk is salted with the word's
    length, and each subsequent chunk with its offset.
    """
    data = b" ".join([b"", *texts, b" " * CHUNK_BYTES]).lower()
    codes = np.frombuffer(data, np.uint8)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    chunk_view = np.ndarray(len(data) - CHUNK_BYTES + 1, "<u8", data, strides=1)

    def hash_with_salt(chunks: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return mix_hash64(mix_hash64(chunks) + salts.view(np.uint64))

    excess_bits = 8 * np.maximum(CHUNK_BYTES - lengths, 0)
    hashes = hash_with_salt(chunk_view[starts] << excess_bits.view(np.uint64), lengths)

    long_words = np.flatnonzero(lengths > CHUNK_BYTES)
    parent_idx, chunk_idx = expand_counts((lengths[long_words] - 1) // CHUNK_BYTES)
    word_idx = long_words[parent_idx]
    offsets = np.minimum((chunk_idx + 1) * CHUNK_BYTES, lengths[word_idx] - CHUNK_BYTES)
    np.add.at(
        hashes,
        word_idx,
        hash_with_salt(chunk_view[starts[word_idx] + offsets], offsets),
    )

    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)
