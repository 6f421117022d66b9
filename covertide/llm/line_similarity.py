"""Near-duplicate detection for lines: normalization, n-gram hashing and edit distance."""

import re
from collections.abc import Iterator
from functools import cached_property
from math import floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from covertide.operators.python_steps import flag_run_starts, iter_run_bounds

NGRAM_SIZE = 5
# Greedy alignment commits to a match of this length, and stops after this many edits without one.
TRUSTED_MATCH, LONGEST_DETOUR = 16, 32
# Pairs allowed more edits than this go through the linear-time checks first.
LARGE_EDIT_THRESHOLD = 1 << 12
PAIRS_PER_STEP = 1 << 12
LETTERS_PER_STEP = 1 << 15
# The batched bit-parallel path needs enough pairs, with diagonals that fit in two 64-bit words.
FEWEST_SWEPT = 64
MOST_SWEPT = 1 << 11
MOST_EDITS_SWEPT = 127
# The batched path reads this many characters per line at a time, then drops the finished pairs.
STRETCH = 128
# Pairs whose lengths differ by at least this many characters and this fraction are not batched.
WIDE_GAP, WIDE_SHARE = 256, 1 / 32

_ASCII = bytes(range(128))
_ASCII_NORMALIZATION_TABLE = re.sub(
    rb"[^a-z0\n\x80-\xff]", b" ", re.sub(rb"[0-9]", b"0", bytes(range(256)))
)


def normalize_lines(text: bytes) -> list[bytes]:
    """Normalize each line to lowercase, single-spaced words, collapsing each run of 0-9 to `0`."""
    lowered = pc.utf8_lower(pa.array([text], pa.binary()).view(pa.string()))
    if not text.isascii() and not text.translate(None, _ASCII).decode().isalpha():
        lowered = pc.replace_substring_regex(
            lowered, r"[^\p{L}\p{M}\p{N}\x00-\x7F]", " "
        )
    data = np.frombuffer(
        lowered[0].as_buffer().to_pybytes().translate(_ASCII_NORMALIZATION_TABLE),
        np.uint8,
    )
    keep_mask = flag_run_starts(data) | ((data != ord(" ")) & (data != ord("0")))
    return list(map(bytes.strip, data[keep_mask].tobytes().split(b"\n")))


def hash_ngrams(text: str) -> np.ndarray:
    """Return a 32-bit hash of each character n-gram of length `NGRAM_SIZE`."""
    codepoints = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = np.zeros(max(len(codepoints) - NGRAM_SIZE + 1, 0), np.uint32)
    for start in range(0, len(hashes), LETTERS_PER_STEP):
        chunk = hashes[start : start + LETTERS_PER_STEP]
        for offset in range(start, start + NGRAM_SIZE):
            chunk += codepoints[offset : offset + len(chunk)]
            chunk *= 0x9E3779B1
        chunk ^= chunk >> 15
        chunk *= 0x85EBCA6B
    return hashes


def similar(a: str, b: str, threshold: float) -> bool:
    """Return whether 1 - Levenshtein distance / the longer length is at least `threshold`."""
    max_edits = floor(round((1 - threshold) * max(len(a), len(b)), 9))
    if (
        abs(len(a) - len(b)) > max_edits
        or _count_missing_ngrams(a, b) > NGRAM_SIZE * max_edits
    ):
        return False
    return _has_greedy_alignment(a, b, max_edits) or edit_distance(a, b) <= max_edits


class LinePool:
    """A collection of lines that supports batched pairwise similarity checks."""

    def __init__(self, lines: list[str]):
        self.lines = lines
        self.sizes = np.fromiter(map(len, lines), np.int64)

    def similar(self, pairs: np.ndarray, threshold: float) -> np.ndarray:
        """Evaluate `similar` for each column of `pairs`, a 2 x N array of line indices."""
        a, b = np.where(
            self.sizes[pairs[0]] <= self.sizes[pairs[1]], pairs, pairs[::-1]
        )
        max_edits = np.floor(np.round((1 - threshold) * self.sizes[b], 9)).astype(
            np.int64
        )
        is_similar = self.sizes[b] - self.sizes[a] <= max_edits
        is_pending = is_similar.copy()
        for i in np.flatnonzero(is_similar & (max_edits > LARGE_EDIT_THRESHOLD)):
            pair = (self.lines[a[i]], self.lines[b[i]])
            edit_limit = int(max_edits[i])
            is_similar[i] = _count_missing_ngrams(*pair) <= NGRAM_SIZE * edit_limit
            is_pending[i] = is_similar[i] and not _has_greedy_alignment(
                *pair, edit_limit
            )
        gap_thresholds = np.maximum(WIDE_GAP, WIDE_SHARE * self.sizes[b])
        for i in np.flatnonzero(
            is_pending & (self.sizes[b] - self.sizes[a] >= gap_thresholds)
        ):
            is_similar[i] = _is_within_edit_distance(
                self.lines[a[i]], self.lines[b[i]], int(max_edits[i])
            )
            is_pending[i] = False
        for batch in _batch_pairs_by_band_width(
            np.flatnonzero(is_pending & (max_edits <= MOST_EDITS_SWEPT)), max_edits
        ):
            is_similar[batch] = (
                self._swept_edits(a[batch], b[batch], max_edits[batch])
                <= max_edits[batch]
            )
            is_pending[batch] = False
        order = np.flatnonzero(is_pending)[np.argsort(max_edits[is_pending])]
        for start, end in iter_run_bounds(
            np.cumsum(max_edits[order] + 1) // LETTERS_PER_STEP
        ):
            batch = order[start:end]
            is_similar[batch] = self._within(a[batch], b[batch], max_edits[batch])
        return is_similar

    @cached_property
    def _letters(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset of each line, and the concatenated code points padded at both ends."""
        padding = "\n" * (MOST_EDITS_SWEPT + STRETCH)
        codepoints = np.frombuffer(
            "".join([padding, *self.lines, padding]).encode("utf-32-le"), "<u4"
        )
        starts = len(padding) + np.cumsum(self.sizes) - self.sizes
        return starts, codepoints.astype(np.min_scalar_type(codepoints.max()))

    def _swept_edits(
        self, a: np.ndarray, b: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Compute banded edit distances: exact up to `max_edits`, and an upper bound beyond that.

        Each diagonal reachable within `max_edits` is one bit of a word (Hyyrö, 2003), so a
        pair with many edits costs no more than one with few. No `a` may be longer than its `b`.
        """
        starts, codepoints = self._letters
        length_diff = self.sizes[b] - self.sizes[a]
        band_width = max_edits.max() + 1
        band_offset, distances, active = (
            (max_edits - length_diff) // 2,
            self.sizes[b],
            np.arange(len(a)),
        )
        target_bit = _build_low_bit_masks(
            band_offset + length_diff + 1, band_width
        ) ^ _build_low_bit_masks(band_offset + length_diff, band_width)
        vert_pos, vert_neg = ~_build_low_bit_masks(
            band_offset, band_width
        ), _build_low_bit_masks(band_offset, band_width)
        for offset in range(0, self.sizes[a].max(), STRETCH):
            unfinished = np.flatnonzero(self.sizes[a[active]] > offset)
            active, target_bit, vert_pos, vert_neg = (
                x.take(unfinished, -1) for x in (active, target_bit, vert_pos, vert_neg)
            )
            remaining = self.sizes[a[active]] - offset
            chunk_size = min(STRETCH, remaining.max())
            a_chars = sliding_window_view(codepoints, chunk_size)[
                starts[a[active]] + offset
            ]
            b_chars = sliding_window_view(codepoints, chunk_size + band_width)[
                starts[b[active]] + offset - band_offset[active]
            ]
            for masks in _build_match_masks(
                a_chars.T.copy(), b_chars.T.copy(), band_width
            ):
                _advance_bit_vectors(masks, vert_pos, vert_neg)
                in_bounds = np.arange(len(masks))[:, None] < remaining
                remaining = remaining - len(masks)
                distances[active] -= ((masks & target_bit).any(axis=1) & in_bounds).sum(
                    axis=0
                )
        return distances

    def _within(
        self, a: np.ndarray, b: np.ndarray, edit_budget: np.ndarray
    ) -> np.ndarray:
        """Check whether `edit_distance` is at most `edit_budget`, vectorized over pairs.

        `rows` holds the furthest row reached with the edits so far on each diagonal from `min_diag`
        upwards (Ukkonen, 1985). Distances never decrease along a diagonal, so reading past the end
        of a line into the next is safe.
        """
        starts, codepoints = self._letters
        ends = starts[a] + self.sizes[a]
        start_diff = starts[b] - starts[a]
        rows = starts[a][None]
        min_diag = 0
        target_diag = self.sizes[b] - self.sizes[a]
        is_within = np.zeros(len(a), bool)
        active = np.arange(len(a))
        while True:
            columns = rows + start_diff
            columns += np.arange(min_diag, min_diag + len(rows))[:, None]
            _extend_matches(codepoints, rows.reshape(-1), columns.reshape(-1), ends)
            furthest = rows[
                np.minimum(target_diag - min_diag, len(rows) - 1),
                np.arange(len(active)),
            ]
            is_within[active] = is_aligned = (target_diag - min_diag < len(rows)) & (
                furthest >= ends
            )
            unfinished = np.flatnonzero(~is_aligned & (edit_budget > 0))
            if not len(unfinished):
                return is_within
            if len(unfinished) < len(active):
                active = active[unfinished]
                edit_budget = edit_budget[unfinished]
                target_diag = target_diag[unfinished]
                ends = ends[unfinished]
                start_diff = start_diff[unfinished]
                rows = rows.take(unfinished, axis=1)
            next_rows = np.concatenate([np.zeros((2, len(active)), rows.dtype), rows])
            rows += 1
            for neighbours in (next_rows[1:-1], next_rows[:-2]):
                np.maximum(neighbours, rows, out=neighbours)
            edit_budget = edit_budget - 1
            min_diag = min_diag - 1
            first_diag = max((target_diag - edit_budget).min(), min_diag)
            last_diag = (target_diag + edit_budget).max()
            rows = next_rows[first_diag - min_diag : last_diag - min_diag + 1]
            min_diag = first_diag


def _batch_pairs_by_band_width(
    pair_indices: np.ndarray, max_edits: np.ndarray
) -> Iterator[np.ndarray]:
    """Batch pair indices by the number of 64-bit words needed, skipping undersized groups."""
    pair_indices = pair_indices[np.argsort(max_edits[pair_indices])]
    for start, end in iter_run_bounds(max_edits[pair_indices] // 64):
        if end - start >= FEWEST_SWEPT:
            yield from np.array_split(
                pair_indices[start:end], (end - start) // MOST_SWEPT + 1
            )


def _advance_bit_vectors(
    masks: np.ndarray, vert_pos: np.ndarray, vert_neg: np.ndarray
) -> None:
    """Advance the DP matrix's positive and negative vertical delta vectors in place.

    `masks` holds one match mask per character. Each is overwritten with the diagonals on which that
    character costs no edit.
    """
    one = np.array(1, np.uint64)
    top_bit = np.array(63, np.uint64)
    for diag_zero in masks:
        scratch = diag_zero & vert_pos
        scratch += vert_pos
        if len(diag_zero) > 1:
            scratch[1] += scratch[0] < vert_pos[0]
        scratch ^= vert_pos
        diag_zero |= scratch
        diag_zero |= vert_neg
        np.bitwise_or(diag_zero, vert_pos, scratch)
        vert_neg |= np.invert(scratch, scratch)
        np.right_shift(diag_zero, one, scratch)
        if len(diag_zero) > 1:
            scratch[0] |= diag_zero[1] << top_bit
        vert_pos &= diag_zero
        vert_pos |= ~(scratch | vert_neg)
        vert_neg &= scratch


def _build_match_masks(
    own: np.ndarray, other: np.ndarray, band_width: int
) -> Iterator[np.ndarray]:
    """Yield chunks of match masks, indexed by character, word and pair.

    Each mask marks which of the next `band_width` characters of `other` equal that of `own`.
    """
    chunk_size = 2 * LETTERS_PER_STEP // own.shape[1] + 1
    for start in range(0, len(own), chunk_size):
        chunk = own[start : start + chunk_size]
        mask_bytes = np.zeros(
            (len(chunk), (band_width + 63) // 64, chunk.shape[1], 8), np.uint8
        )
        for first_bit in range(0, band_width, 8):
            bits = np.zeros(chunk.shape, np.uint8)
            for offset in reversed(
                range(start + first_bit, start + min(first_bit + 8, band_width))
            ):
                bits += bits
                bits += (chunk == other[offset : offset + len(chunk)]).view(np.uint8)
            mask_bytes[:, first_bit // 64, :, first_bit // 8 % 8] = bits
        yield mask_bytes.view("<u8")[..., 0]


def _build_low_bit_masks(counts: np.ndarray, width: int) -> np.ndarray:
    """Build `width`-bit masks with the lowest `counts` bits set, one row per 64-bit word."""
    bits_per_word = np.clip(counts - np.arange(0, width, 64)[:, None], 0, 64)
    return np.array([(1 << count) - 1 for count in range(65)], np.uint64)[bits_per_word]


def _is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Check whether `edit_distance` is at most `max_edits`, packing all diagonals in one integer.

    Requires `0 <= len(b) - len(a) <= max_edits`.
    """
    band_offset = (max_edits - len(b) + len(a)) // 2
    band_mask = (2 << max_edits) - 1
    codepoints = np.frombuffer(("\n" * band_offset + b).encode("utf-32-le"), "<u4")
    target_bit = 1 << band_offset + len(b) - len(a)
    distance = len(b)
    vert_pos = band_mask >> band_offset << band_offset
    vert_neg = (1 << band_offset) - 1
    for start in range(0, len(a), max_edits):
        chunk = a[start : start + max_edits]
        position_masks = _build_position_masks(
            codepoints[start : start + 2 * max_edits], chunk
        )
        for offset, char in enumerate(chunk):
            matches = position_masks[char] >> offset
            diag_zero = (
                (matches & vert_pos) + vert_pos ^ vert_pos | vert_neg | matches
            ) & band_mask
            horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
            diag_shifted = diag_zero >> 1
            vert_pos = diag_zero & vert_pos | band_mask ^ (diag_shifted | horiz_pos)
            vert_neg = diag_shifted & horiz_pos
            distance -= bool(diag_zero & target_bit)
    return distance <= max_edits


def _build_position_masks(codepoints: np.ndarray, letters: str) -> dict[str, int]:
    """Map each character in `letters` to a bit mask of its positions in `codepoints`."""
    return {
        char: int.from_bytes(
            np.packbits(codepoints == ord(char), bitorder="little"), "little"
        )
        for char in set(letters)
    }


def _extend_matches(
    codepoints: np.ndarray, rows: np.ndarray, columns: np.ndarray, ends: np.ndarray
) -> None:
    """Advance `rows` in place along their diagonals until a mismatch or the end of the line."""
    active = np.flatnonzero(
        codepoints.take(rows, mode="clip") == codepoints.take(columns, mode="clip")
    )
    positions = np.array([rows[active], columns[active]]) + 1
    window_size = 1
    rows[active] = positions[0]
    unfinished = np.flatnonzero(np.equal(*codepoints.take(positions, mode="clip")))
    while len(unfinished):
        active = active[unfinished]
        positions = positions.take(unfinished, axis=1)
        window_size = min(8 * window_size, LETTERS_PER_STEP // len(active) + 1)
        is_equal = np.equal(
            *codepoints.take(
                positions[:, :, None] + np.arange(window_size), mode="clip"
            )
        )
        match_lengths = is_equal.argmin(axis=1)
        is_full_match = (match_lengths == 0) & is_equal[:, 0]
        positions += match_lengths + window_size * is_full_match
        rows[active] = positions[0]
        unfinished = np.flatnonzero(
            is_full_match & (positions[0] < ends[active % len(ends)])
        )


def _count_missing_ngrams(a: str, b: str) -> int:
    """Count the n-grams of `a` missing from `b`. One edit changes at most `NGRAM_SIZE` n-grams."""
    if min(len(a), len(b)) < NGRAM_SIZE:
        return 0
    hashes = hash_ngrams(a + b)
    a_hashes = np.sort(hashes[: len(a) - NGRAM_SIZE + 1])
    b_hashes = np.sort(hashes[len(a) :])
    return np.count_nonzero(
        b_hashes.take(b_hashes.searchsorted(a_hashes), mode="clip") != a_hashes
    )


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance, encoding each DP column as two bit vectors (Myers, 1999)."""
    position_masks = _build_position_masks(
        np.frombuffer(a.encode("utf-32-le"), "<u4"), b
    )
    column_mask = (1 << len(a)) - 1
    vert_pos, vert_neg = column_mask, 0
    for char in b:
        matches = position_masks[char] | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos | matches) & column_mask
        horiz_pos = (vert_neg | column_mask ^ (diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = diag_zero & horiz_pos
    return len(b) + vert_pos.bit_count() - vert_neg.bit_count()


def _has_greedy_alignment(a: str, b: str, max_edits: int) -> bool:
    """Search for an alignment within `max_edits` in linear time. False negatives are possible.

    Extends each diagonal as far as possible with 0, 1, 2, ... edits (Ukkonen, 1985), but prunes all
    other diagonals once one finds a long match.
    """
    furthest = {0: _common_prefix_length(a, 0, b, 0)}
    for _ in range(max_edits):
        if (
            furthest.get(len(b) - len(a)) == len(a)
            or len(furthest) > 2 * LONGEST_DETOUR
        ):
            break
        diagonals = range(
            max(min(furthest) - 1, -len(a)), min(max(furthest) + 1, len(b)) + 1
        )
        get_previous, furthest = furthest.get, {}
        for diag in diagonals:
            row = max(
                get_previous(diag, -1) + 1,
                get_previous(diag + 1, -1) + 1,
                get_previous(diag - 1, -1),
            )
            row = min(row, len(a), len(b) - diag)
            furthest[diag] = row + _common_prefix_length(a, row, b, row + diag)
            if furthest[diag] - row >= TRUSTED_MATCH:
                furthest = {diag: furthest[diag]}
                break
    return furthest.get(len(b) - len(a)) == len(a)


def _common_prefix_length(a: str, i: int, b: str, j: int) -> int:
    length = 0
    step = 1
    max_length = min(len(a) - i, len(b) - j)
    while step := min(step, max_length - length):
        if a[i + length : i + length + step] == b[j + length : j + length + step]:
            length, step = length + step, step * 2
        else:
            step //= 2
    return length
