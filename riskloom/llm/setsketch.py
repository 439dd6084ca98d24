"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element generates exponentially spaced points, and each register stores the truncated
logarithm of the smallest point assigned to it. Sketches merge by element-wise maximum. They are
locality-sensitive: the fraction of matching registers approximates the sets' Jaccard similarity.
"""

import numpy as np

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_bounded_slices,
    mix64,
    offsets_to_row_indices,
)

# The paper's parameters for 16-bit registers, which suit sets of 1 to 10^18 elements.
BASE = 1.001
RATE = 20.0

_POINTS_PER_PASS = 1 << 17


def sketch(hashes: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros."""
    minima = np.empty((len(offsets) - 1, num_registers))
    for chunk in iter_bounded_slices(
        np.diff(offsets) + 8 * num_registers, _POINTS_PER_PASS
    ):
        bounds = offsets[chunk.start : chunk.stop + 1]
        minima[chunk] = _compute_register_minima(
            hashes[bounds[0] : bounds[-1]], bounds, num_registers
        )
    levels = np.floor(1 - np.log(minima / (RATE * num_registers)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(np.uint16).max).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def compute_band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute LSH keys by hashing each band of consecutive registers with its band index."""
    bands = sketches.reshape(len(sketches), -1, rows_per_band)
    keys = mix64(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    candidates: np.ndarray,
    query_size: int,
    candidate_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of a query to each candidate from sketches and set sizes.

    The joint maximum-likelihood estimator uses larger and smaller registers as well as equal
    ones. It has a closed form because `BASE` is close to 1.
    """
    frac_larger = (query > candidates).mean(axis=-1)
    frac_smaller = (query < candidates).mean(axis=-1)
    u = query_size / (query_size + candidate_sizes)
    v = 1 - u
    u_term = u**2 * (1 - frac_larger)
    v_term = v**2 * (1 - frac_smaller)
    root = np.sqrt(
        (u_term - v_term) ** 2 + 4 * frac_larger * frac_smaller * (u * v) ** 2
    )
    return (u_term + v_term - root) / (2 * u * v)


def _compute_register_minima(
    hashes: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Simulate a Poisson process per element until it cannot lower any of its set's minima.

    Assigning points to registers at random gives each one an independent exponential minimum.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    set_ids = offsets_to_row_indices(offsets)
    last_points = np.zeros(len(hashes))
    num_drawn = 0
    while len(hashes):
        steps = np.arange(
            num_drawn + 1, num_drawn + num_drawn // 2 + 2, dtype=np.uint64
        )
        draws = mix64(hashes[:, None] + steps * GOLDEN_RATIO_64)
        spacings = -np.log(((draws >> 24) + 0.5) / 2.0**40)
        points = last_points[:, None] + (
            spacings.cumsum(axis=1) if len(steps) > 1 else spacings
        )
        register_ids = (((draws & 0xFFFFFF) * num_registers) >> 24).view(np.int64)
        flat_indices = set_ids[:, None] * num_registers + register_ids
        np.minimum.at(minima.reshape(-1), flat_indices.ravel(), points.ravel())
        is_active = points[:, -1] < minima.max(axis=1)[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        last_points = points[is_active, -1]
        num_drawn += len(steps)
    return minima
