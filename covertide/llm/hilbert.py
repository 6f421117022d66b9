"""Sort keys for unit vectors along randomly projected and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

KEY_BITS = 62


@dataclass(frozen=True)
class Curves:
    """Hilbert curves, each with projection directions in `axes` and a grid offset in `origins`."""

    axes: np.ndarray
    origins: np.ndarray

    @classmethod
    def around(
        cls, sample: np.ndarray, num_curves: int, dimensions: int, seed: int
    ) -> "Curves":
        """Build random orthogonal projections, centred and scaled to fit a sample.

        Each grid is shifted at random, so that neighbours separated by a cell boundary in one grid
        share a cell in another.
        """
        rng = np.random.default_rng(seed)
        input_dim = sample.shape[1]
        axes = np.linalg.qr(
            rng.normal(size=(num_curves, input_dim, min(dimensions, input_dim)))
        ).Q
        axes /= np.sqrt(sample.var(axis=0).mean()) or 1.0
        centres = sample.mean(axis=0) @ axes
        return cls(axes, centres + rng.uniform(-0.25, 0.25, centres.shape))

    def keys(self, vectors: np.ndarray, curve_idx: int) -> np.ndarray:
        """Return each vector's Hilbert index on the given curve."""
        projected = vectors @ self.axes[curve_idx] - self.origins[curve_idx]
        bits = min(KEY_BITS // projected.shape[1], 31)
        # tanh spreads normally distributed coordinates roughly uniformly over the cells.
        cells = (1 + np.tanh(0.8 * projected)) * 2 ** (bits - 1)
        return hilbert_index(np.minimum(cells.astype(np.int64), 2**bits - 1), bits)


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates.

    Uses Skilling's algorithm ("Programming the Hilbert curve", 2004): from the coarsest level down,
    undo the rotations and reflections of the enclosing cells, then decode the bits as a Gray code.
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = axis >> level & 1
            swap_bits = (axes[0] ^ axis) & low_mask * (1 - level_bit)
            axis ^= swap_bits
            axes[0] ^= swap_bits | low_mask * level_bit
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
