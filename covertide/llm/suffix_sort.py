"""Sort suffixes by a fixed-length prefix, using hashes instead of byte comparisons.

Polynomial prefix hashes test substring equality in constant time. A binary search over that test
finds the longest common prefix of two suffixes, and the next byte determines their order, so each
comparison takes logarithmic time. A vectorised mergesort runs these comparisons in bulk. Hashes can
collide, so the result is verified against the bytes and retried with another base on failure.
"""

from collections.abc import Iterable
from functools import lru_cache
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from covertide.llm.batches import expand_counts
from covertide.operators.python_steps import flag_run_starts

PRIME = 2**31 - 1


class PrefixHashes:
    """Polynomial prefix hashes for comparing the first `depth` bytes of a text's suffixes."""

    def __init__(self, text: np.ndarray, depth: int, base: int):
        self._text, self._depth = text, depth
        self._powers = _powers(base, len(text).bit_length())
        self._sums = np.zeros(len(text) + 1, np.int64)
        np.cumsum(_mod_prime(text * self._powers[: len(text)]), out=self._sums[1:])
        self._sums = _mod_prime(self._sums)

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return whether the `length`-byte substrings at each pair of offsets have equal hashes."""
        sums, powers = self._sums, self._powers
        hash_diff = (sums[left + length] - sums[left]) * powers[right]
        hash_diff -= (sums[right + length] - sums[right]) * powers[left]
        return _mod_prime(hash_diff) == 0

    def less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts strictly before the corresponding right suffix."""
        remaining = self._depth - 1
        while remaining:
            half = (remaining + 1) // 2
            match_len = self.agree(left, right, half) * half
            left = left + match_len
            right = right + match_len
            remaining = remaining - half
        return self._text[left] < self._text[right]


def sort_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    groups: np.ndarray,
    depth: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the suffixes at `starts` within each run of equal `groups`.

    Returns the sort order as indices into `starts`, and a mask of the sorted suffixes whose first
    `depth` bytes match the previous suffix. Every suffix must be at least `depth` bytes long.
    """
    non_first = np.flatnonzero(~flag_run_starts(groups))
    windows = sliding_window_view(text, depth)
    for base in bases or count(1_000_003, 1_000_033):
        hashes = PrefixHashes(text, depth, base)
        order = _mergesort(hashes, starts, groups)
        suffixes = starts[order]
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[non_first] = hashes.agree(
            suffixes[non_first - 1], suffixes[non_first], depth
        )

        prefixes = windows[suffixes].view(f"S{depth}").ravel()
        is_valid = np.where(
            is_duplicate[1:],
            prefixes[:-1] == prefixes[1:],
            prefixes[:-1] < prefixes[1:],
        )
        if is_valid[non_first - 1].all():
            return order, is_duplicate
    raise ArithmeticError("Hashes collided under every base.")


def _mergesort(
    hashes: PrefixHashes, starts: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort, vectorised across all groups."""
    group_starts = np.flatnonzero(flag_run_starts(groups))
    sizes = np.diff(group_starts, append=len(groups))
    order, width = np.arange(len(starts)), 1
    while (is_unsorted := sizes > width).any():
        group_starts = group_starts[is_unsorted]
        sizes = sizes[is_unsorted]
        group, merge_idx = expand_counts((sizes + width - 1) // (2 * width))
        left = group_starts[group] + 2 * width * merge_idx
        right_sizes = np.minimum(width, sizes[group] - 2 * width * merge_idx - width)
        ranks = _ranks_in_right_run(hashes, starts[order], left, right_sizes, width)

        # Shift each left suffix past the smaller right ones; right suffixes fill the free slots.
        left_idx = left[:, None] + np.arange(width)
        pair, offset = expand_counts(right_sizes)
        right_idx = left[pair] + width + offset
        is_free = np.zeros(len(order), bool)
        is_free[left_idx] = is_free[right_idx] = True
        is_free[left_idx + ranks] = False
        order[left_idx + ranks], order[is_free] = order[left_idx], order[right_idx]
        width *= 2
    return order


def _ranks_in_right_run(
    hashes: PrefixHashes,
    suffixes: np.ndarray,
    left: np.ndarray,
    sizes: np.ndarray,
    width: int,
) -> np.ndarray:
    """For each suffix in a left run, count the smaller suffixes in the paired right run.

    The middle suffixes are ranked first and bound the binary searches for those between them,
    which keeps the number of comparisons linear.
    """
    ranks = np.zeros((len(left), width + 2), np.int64)
    ranks[:, -1] = sizes
    gap = width
    while gap:
        columns = np.arange(gap, width + 1, 2 * gap)
        low = ranks[:, columns - gap].ravel()
        high = ranks[:, np.minimum(columns + gap, width + 1)].ravel()
        targets = suffixes[left[:, None] + columns - 1].ravel()
        right = np.repeat(left + width, len(columns))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_smaller = hashes.less(suffixes[right[active] + middle], targets[active])
            low[active[is_smaller]] = middle[is_smaller] + 1
            high[active[~is_smaller]] = middle[~is_smaller]
        ranks[:, columns] = low.reshape(len(left), -1)
        gap //= 2
    return ranks[:, 1:-1]


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    for _ in range(bits):
        powers = np.concatenate(
            [powers, _mod_prime(powers * pow(base, len(powers), PRIME))]
        )
    return powers


def _mod_prime(values: np.ndarray) -> np.ndarray:
    """Return `values` modulo `PRIME`. In NumPy, division by a constant is faster than `%`."""
    return values - values // PRIME * PRIME
