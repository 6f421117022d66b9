"""Vectorized MinHash LSH for finding lines that may meet an edit similarity threshold.

Each band uses MinHash to select one character n-gram from each of several regions of a line. Two
lines are candidates if, in any band, they select the same n-grams at positions that the allowed
edits can align, and enough of the band's fingerprint (a few bits of additional MinHashes) matches.
This filters out lines that only share frequent words before they become a candidate pair.
"""

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb, log

import numpy as np

from covertide.llm.batches import expand_counts, mix_hash64, stable_argsort
from covertide.llm.line_similarity import NGRAM_SIZE, hash_ngrams
from covertide.operators.python_steps import flag_run_starts, iter_run_bounds

PICKS, WITNESS_PICKS, SKETCH_PICKS = 3, 16, 64
# At this region width, edits that shift a line lose fewer n-grams per region than scattered edits.
# Regions overlap by a few n-grams so that this also holds for short lines.
REGIONS, OVERLAP = 2 * PICKS, 2
# Fraction of band collisions that the fingerprint check may reject for a pair at the threshold.
# Additional bands compensate for the loss.
FINGERPRINT_MISS_RATE = 0.1
# A signature stores the bucket in its high bits, followed by one byte per MinHash: the position of
# the selected n-gram in 256ths of the line length.
POSITION_BITS = 8 * PICKS
GRAMS_PER_STEP = 1 << 15
COMPARISONS_PER_STEP = 1 << 16
FEWEST_REGIONS, CACHE_LINE = 64, 64

# Each hash permutation serves two bands. These are all the ways to split the regions between them.
_REGION_SPLITS = np.array(
    [
        [*band_regions, *sorted({*range(REGIONS)} - {*band_regions})]
        for band_regions in combinations(range(REGIONS), PICKS)
        if 0 in band_regions
    ]
)


def required_band_count(min_similarity: float, miss_rate: float) -> int:
    """Return the number of bands needed to find a pair at the threshold, assuming random edits.

    Half of `miss_rate` is reserved for n-grams that edits shift into another region.
    """
    if not (0 < min_similarity <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_similarity must be in (0, 1] and miss_rate in (0, 1).")
    rejection_prob = _fingerprint_match_pmf(min_similarity)[
        : required_fingerprint_matches(min_similarity)
    ].sum()
    collision_prob = _minhash_match_probability(min_similarity) ** PICKS * (
        1 - rejection_prob
    )
    return (
        1 if collision_prob == 1 else ceil(log(miss_rate / 2) / log(1 - collision_prob))
    )


def required_fingerprint_matches(min_similarity: float) -> int:
    """Return the minimum number of fingerprint values that must match.

    A pair at the threshold falls short with probability at most `FINGERPRINT_MISS_RATE`.
    """
    return int(
        np.searchsorted(
            np.cumsum(_fingerprint_match_pmf(min_similarity)), FINGERPRINT_MISS_RATE
        )
    )


def required_sketch_matches(min_similarity: float, miss_rate: float) -> int:
    """Return the minimum number of sketch values that must match.

    A pair at the threshold falls short with probability at most `miss_rate` / 100.
    """
    pmf = _binomial_pmf(SKETCH_PICKS, _minhash_match_probability(min_similarity))
    return int(np.searchsorted(np.cumsum(pmf), miss_rate / 100))


def _fingerprint_match_pmf(similarity: float) -> np.ndarray:
    """Return the match count PMF, allowing for 1-in-16 chance collisions of the 4-bit values."""
    return _binomial_pmf(
        WITNESS_PICKS, 1 - (1 - _minhash_match_probability(similarity)) * 15 / 16
    )


def _binomial_pmf(n: int, p: float) -> np.ndarray:
    return np.array([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])


def _minhash_match_probability(similarity: float) -> float:
    """Estimate the MinHash collision probability of two lines: their n-gram Jaccard similarity."""
    intact_fraction = similarity**NGRAM_SIZE
    return intact_fraction / (2 - intact_fraction)


def compute_band_signatures(lines: list[str], bands: range) -> np.ndarray:
    """Return the signature of each line (row) in each band (column)."""
    return compute_signatures_and_fingerprints(lines, bands)[0]


def compute_signatures_and_fingerprints(
    lines: list[str], bands: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signature and fingerprint of each line (row) in each band (column).

    A fingerprint packs four bits from each of the `WITNESS_PICKS` MinHashes after the band's own.
    """
    first_hash = bands.start * PICKS
    num_hashes = len(bands) * PICKS
    permutations = np.arange(
        first_hash // REGIONS, ceil((first_hash + num_hashes + WITNESS_PICKS) / REGIONS)
    )
    minhashes = _compute_minhashes(lines, SKETCH_PICKS + permutations, REGIONS)
    minhashes = minhashes[
        np.arange(len(permutations))[:, None],
        _REGION_SPLITS[permutations % len(_REGION_SPLITS)],
    ]
    minhashes = np.concatenate(minhashes)[first_hash % REGIONS :]
    buckets = np.array(bands, np.uint64)[:, None] << 32
    positions = 0
    for i in range(PICKS):
        buckets = mix_hash64(buckets ^ minhashes[i:num_hashes:PICKS] >> 8)
        positions = positions << 8 | minhashes[i:num_hashes:PICKS] & 255
    nibbles = (minhashes[PICKS:] >> 9).astype(np.uint8) & 15
    nibble_pairs = nibbles[:-1] * 16 | nibbles[1:]
    fingerprints = np.zeros_like(buckets)
    for i in range(0, WITNESS_PICKS, 2):
        fingerprints <<= 8
        fingerprints |= nibble_pairs[i::PICKS][: len(bands)]
    return (buckets << POSITION_BITS | positions).T.view(np.int64), fingerprints.T


def count_fingerprint_matches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count the matching 4-bit values in each pair of fingerprints."""
    diff_bits = a ^ b
    diff_bits |= diff_bits >> 2
    diff_bits |= diff_bits >> 1
    return WITNESS_PICKS - np.bitwise_count(diff_bits & 0x1111111111111111)


def compute_sketches(lines: list[str]) -> list[bytes]:
    """Return a sketch per line: one byte from each of `SKETCH_PICKS` MinHashes no band uses."""
    minhashes = (
        _compute_minhashes(lines, np.arange(SKETCH_PICKS), 1, placed=False)[:, 0] >> 9
    ).astype(np.uint8)
    return [sketch.tobytes() for sketch in minhashes.T]


def _compute_minhashes(
    lines: list[str], seeds: np.ndarray, num_regions: int, placed: bool = True
) -> np.ndarray:
    """Return the 24-bit MinHash per seed, region and line, with its 8-bit position if `placed`.

    Hashes are salted per region; otherwise a frequent n-gram could be selected in all of them.
    Regions of similar width are batched, padding the shorter ones with their last n-gram.
    """
    multipliers = mix_hash64(seeds.astype(np.uint64) + 1).astype(np.uint32) | 1
    padding = "\n" * (NGRAM_SIZE - 1)
    all_hashes = hash_ngrams(padding.join(["", *lines, ""]))
    ngram_counts = np.fromiter(map(len, lines), np.int64) + len(padding)
    line_offsets = np.cumsum(ngram_counts) - ngram_counts
    position_scales = ((1 << 32) // ngram_counts).astype(np.uint32)
    salts = mix_hash64(np.arange(num_regions, dtype=np.uint64)).astype(np.uint32)
    bounds = ngram_counts * np.arange(num_regions + 1)[:, None] // num_regions
    first_pos = np.maximum(bounds[:-1] - OVERLAP, 0).ravel().astype(np.uint32)
    last_pos = (
        np.minimum(bounds[1:] + OVERLAP, ngram_counts).ravel().astype(np.uint32) - 1
    )
    order = stable_argsort(last_pos - first_pos)
    widths = (last_pos - first_pos + 1)[order].astype(np.int64)
    (region_idx, line_idx), first_pos, last_pos = (
        np.divmod(order, len(lines)),
        first_pos[order],
        last_pos[order],
    )
    line_offsets = line_offsets[line_idx]
    position_scales = position_scales[line_idx]
    salts = salts[region_idx]
    minhashes = np.empty((len(seeds), len(order)), np.uint32)
    for start, end in iter_run_bounds(
        np.cumsum(widths) // GRAMS_PER_STEP + np.frexp(widths)[1]
    ):
        batch, min_width, max_width = slice(start, end), widths[start], widths[end - 1]
        hashes, positions, permuted = (
            _allocate_gram_buffer(max_width, end - start) for _ in range(3)
        )
        np.add(
            np.arange(max_width, dtype=np.uint32)[:, None],
            first_pos[batch],
            out=positions,
        )
        np.minimum(positions[min_width:], last_pos[batch], out=positions[min_width:])
        shape = len(all_hashes) - min_width + 1, min_width
        windows = np.ndarray(
            shape, np.uint32, all_hashes, strides=all_hashes.strides * 2
        )
        hashes[:min_width] = windows[line_offsets[batch] + first_pos[batch]].T
        hashes[min_width:] = all_hashes.take(
            line_offsets[batch] + positions[min_width:]
        )
        hashes ^= salts[batch]
        hashes &= 0xFFFFFF00
        hashes |= 0x100
        positions *= position_scales[batch]
        positions >>= 24
        for multiplier, seed_minhashes in zip(multipliers, minhashes[:, batch]):
            np.multiply(hashes, multiplier, out=permuted)
            if placed:
                permuted |= positions
            np.minimum.reduce(permuted, out=seed_minhashes)
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return minhashes.take(inverse_order, axis=1).reshape(
        len(seeds), num_regions, len(lines)
    )


def _allocate_gram_buffer(width: int, num_regions: int) -> np.ndarray:
    """Allocate a buffer with one column per region.

    NumPy is fastest on long contiguous runs of memory aligned to a cache line.
    """
    buffer = np.empty(4 * width * num_regions + CACHE_LINE, np.uint8)
    offset = -buffer.ctypes.data % CACHE_LINE
    order = "C" if num_regions >= FEWEST_REGIONS else "F"
    return np.ndarray((width, num_regions), np.uint32, buffer, offset, order=order)


def find_position_compatible_pairs(
    buckets: np.ndarray,
    sizes: np.ndarray,
    signatures: np.ndarray,
    min_similarity: float,
    exempt: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """Filter `find_length_compatible_pairs` to pairs whose n-gram positions allow `min_similarity`.

    Aligning an n-gram takes as many edits as the prefix and suffix length differences combined.
    """
    position_step = (sizes + NGRAM_SIZE - 1) / 256
    centre_offsets = [
        2 * position_step * (signatures >> 8 * i & 255) - sizes for i in range(PICKS)
    ]
    tolerance = (1 - min_similarity) * sizes + 2 * position_step
    for a, b in find_length_compatible_pairs(buckets, sizes, min_similarity, exempt):
        for offsets in centre_offsets:
            compatible_idx = np.flatnonzero(
                np.abs(offsets[a] - offsets[b]) <= tolerance[b]
            )
            a, b = a[compatible_idx], b[compatible_idx]
        yield np.stack([a, b])


def find_length_compatible_pairs(
    buckets: np.ndarray,
    sizes: np.ndarray,
    min_similarity: float,
    exempt: np.ndarray | None = None,
) -> Iterator[np.ndarray]:
    """Yield batches of same-bucket row pairs whose lengths allow `min_similarity`.

    Rows must be grouped by bucket and sorted by size. Each column of a batch is a pair. Pairs of
    two `exempt` rows are never generated, so they add no cost.
    """
    bucket_offsets = np.cumsum(flag_run_starts(buckets)) << 36
    sizes = sizes.astype(np.int64)
    max_sizes = (sizes / min_similarity + 1e-6).astype(np.int64)
    range_ends = np.searchsorted(
        bucket_offsets + sizes, bucket_offsets + max_sizes, "right"
    )
    candidates = np.arange(len(sizes))
    range_starts = candidates + 1
    if exempt is not None:
        # Exempt rows draw their candidates from an appended list of only the non-exempt rows.
        candidates = np.append(candidates, candidates[~exempt])
        non_exempt_offsets = len(sizes) + np.cumsum(~exempt)
        range_starts, range_ends = (
            np.where(exempt, non_exempt_offsets[bound - 1], bound)
            for bound in (range_starts, range_ends)
        )
    pair_counts = range_ends - range_starts
    for start, end in iter_run_bounds(np.cumsum(pair_counts) // COMPARISONS_PER_STEP):
        a, offsets = expand_counts(pair_counts[start:end])
        a += start
        yield np.stack([a, candidates[range_starts[a] + offsets]])


def spanning_forest(pairs: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
    """Return a minimal subset of `pairs` with the same connected components.

    Each pass attaches every tree to its adjacent tree with the smallest root. To extend an existing
    forest, pass the root of each row's tree as `roots`, which is updated in place.
    """
    if roots is None:
        roots = np.arange(pairs.max(initial=-1) + 1)
    pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
    forest = [pairs[:, :0]]
    while pairs.size:
        low = np.minimum(*roots[pairs])
        high = np.maximum(*roots[pairs])
        np.minimum.at(roots, high, low)
        min_link_idx = np.flatnonzero(roots[high] == low)
        _, first_per_tree = np.unique(high[min_link_idx], return_index=True)
        forest.append(pairs[:, min_link_idx[first_per_tree]])
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
    return np.concatenate(forest, axis=1)
