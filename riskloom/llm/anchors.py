"""Minimizers: a content-defined anchor for every sliding window of a text.

A window's anchor is the minimum hash of its byte n-grams, which are about a third of the window
size. Identical windows have the same anchor regardless of position, and adjacent windows usually
share one, so a text splits into runs of a few dozen windows.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import GOLDEN_RATIO_64, sliding_byte_view, run_start_mask

MIN_WINDOW = 8

_CHUNK_SIZE = 1 << 15
_LONG_RUN_THRESHOLD = 1 << 10


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that belong to the same text and share an anchor.

    `periodic` flags runs in which the anchor n-gram occurs more than once.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchorRuns:
    """Group all windows into anchor runs. At least one text must contain a full window."""
    chunk_minimizers = [
        _find_minimizers(
            data[start : start + _CHUNK_SIZE + window_size - 1], start, window_size
        )
        for start in range(0, len(data) - window_size + 1, _CHUNK_SIZE)
    ]
    change_points, positions, anchors = map(np.concatenate, zip(*chunk_minimizers))

    start_limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    bounds = np.sort(
        np.concatenate([change_points, offsets, start_limits]), kind="stable"
    )
    bounds = bounds[run_start_mask(bounds)]
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < start_limits[row]
    row, start, window_counts = (
        row[is_valid],
        bounds[:-1][is_valid],
        np.diff(bounds)[is_valid],
    )
    minimizer_idx = np.searchsorted(change_points, start, "right") - 1
    position, anchor, start = (
        positions[minimizer_idx],
        anchors[minimizer_idx],
        start - offsets[row],
    )

    run_starts = np.flatnonzero(
        run_start_mask(row, anchor, start // _LONG_RUN_THRESHOLD)
    )
    periodic = np.maximum.reduceat(position, run_starts) > position[run_starts]
    window_counts = np.add.reduceat(window_counts, run_starts)
    return AnchorRuns(
        row[run_starts],
        start[run_starts],
        window_counts,
        anchor[run_starts].view(np.int64),
        periodic,
    )


def _find_minimizers(
    chunk: np.ndarray, chunk_offset: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the leftmost minimizer changes, with its position and hash."""
    hashes = sliding_byte_view(chunk, "<u8")[:-7] * GOLDEN_RATIO_64
    ngram_size = 8
    while 2 * ngram_size <= window_size // 3:
        left = hashes[:-ngram_size]
        hashes = (
            (left ^ (left >> 31)) * GOLDEN_RATIO_64 + hashes[ngram_size:]
        ) * GOLDEN_RATIO_64
        ngram_size = 2 * ngram_size

    index_bits = len(hashes).bit_length()
    rolling_min = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    ngrams_per_window = window_size - ngram_size + 1
    span = 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step

    change_points = np.flatnonzero(run_start_mask(rolling_min))
    position = (rolling_min[change_points] & ((1 << index_bits) - 1)).astype(np.int64)
    return chunk_offset + change_points, chunk_offset + position, hashes[position]
