"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

For any two positions, some shift smaller than the period maps both into the difference cover
sample. Once the sampled suffixes are ranked, two suffixes that share their first `PERIOD` bytes can
be ordered with one rank comparison, regardless of their common prefix length. Suffixes can then be
sorted one bucket at a time, using memory only for the sample and the current bucket.
"""

from collections.abc import Iterator

import numpy as np

from riskloom.llm.arrays import sliding_byte_view, run_start_mask

# A minimum difference cover modulo 64: every residue is the difference of two of these values.
PERIOD = 64
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

BUCKET_SIZE = 1 << 14

_SPLITTER_CANDIDATES = 31


def _build_shift_table() -> np.ndarray:
    """Compute, for each pair of residues, the smallest shift that maps both into the cover."""
    residues = np.arange(PERIOD)
    in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
    return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)


_SHIFT_TABLE = _build_shift_table()
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts arbitrary subsets of a text's suffixes."""

    def __init__(self, text: np.ndarray):
        self._words = sliding_byte_view(text, ">u8")
        self._heads = sliding_byte_view(text, f"S{PERIOD}")
        self._ranks = self._rank_sample(len(text))

    def buckets(
        self, suffixes: np.ndarray, size: int = BUCKET_SIZE
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in ordered buckets of at most `size`."""
        pending = [suffixes] if len(suffixes) else []
        while pending:
            suffixes = pending.pop()
            if len(suffixes) <= size:
                yield self._sort_bucket(suffixes)
                continue
            candidates = self._sort_bucket(
                suffixes[:: len(suffixes) // _SPLITTER_CANDIDATES + 1]
            )
            is_less = self._precedes(suffixes, candidates[len(candidates) // 2])
            pending += [suffixes[~is_less], suffixes[is_less]]

    def _rank_sample(self, length: int) -> np.ndarray:
        """Rank sampled suffixes by their first `PERIOD` bytes, breaking ties by prefix doubling."""
        positions = (
            np.arange(length // PERIOD + 2)[:, None] * PERIOD + DIFFERENCE_COVER
        ).ravel()
        # Past the end of the text, ranks decrease with position so shorter suffixes sort first.
        ranks = -1 - positions
        order, is_run_start = self._sort_heads(positions[positions < length])
        indices = np.arange(len(order))
        stride = len(DIFFERENCE_COVER)
        while len(order):
            ranks[order] = np.maximum.accumulate(np.where(is_run_start, indices, 0))
            is_tied = _tie_mask(is_run_start)
            order, indices = order[is_tied], indices[is_tied]
            next_idx = order + stride
            clipped_ranks = ranks.take(next_idx, mode="clip")
            next_ranks = np.where(
                next_idx < len(ranks), clipped_ranks, -PERIOD * next_idx
            )
            refined_order = np.lexsort((next_ranks, ranks[order]))
            order, stride = order[refined_order], 2 * stride
            is_run_start = run_start_mask(ranks[order], next_ranks[refined_order])
        return ranks

    def _sort_heads(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by `PERIOD`-byte prefix and a mask of where the prefix changes."""
        prefixes = self._heads[suffixes]
        order = np.argsort(prefixes, kind="stable")
        return order, run_start_mask(prefixes[order])

    def _sort_bucket(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by `PERIOD`-byte prefix, then quicksort all tied groups at once by sample rank."""
        order, is_run_start = self._sort_heads(suffixes)
        suffixes = suffixes[order]
        indices = np.arange(len(order))
        while (is_tied := _tie_mask(is_run_start)).any():
            indices = indices[is_tied]
            is_run_start = is_run_start[is_tied]
            tied_suffixes = suffixes[indices]
            group_ids = np.cumsum(is_run_start) - 1
            bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
            pivots = tied_suffixes[(bounds[:-1] + bounds[1:]) // 2]
            sort_keys = 3 * group_ids + self._compare_tied(
                tied_suffixes, pivots[group_ids]
            )
            order = np.argsort(sort_keys, kind="stable")
            suffixes[indices], is_run_start = tied_suffixes[order], run_start_mask(
                sort_keys[order]
            )
        return suffixes

    def _precedes(self, suffixes: np.ndarray, splitter: np.integer) -> np.ndarray:
        words = self._words[suffixes]
        is_less = words < self._words[splitter]
        tied_idx = np.flatnonzero(words == self._words[splitter])
        for start in range(0, len(tied_idx), BUCKET_SIZE):
            chunk = tied_idx[start : start + BUCKET_SIZE]
            prefixes = self._heads[suffixes[chunk]]
            splitter_prefix = self._heads[splitter]
            has_lower_rank = self._compare_tied(suffixes[chunk], splitter) < 0
            is_less[chunk] = np.where(
                prefixes == splitter_prefix, has_lower_rank, prefixes < splitter_prefix
            )
        return is_less

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that share their first `PERIOD` bytes, returning -1, 0 or 1."""
        shift = _SHIFT_TABLE[left % PERIOD, right % PERIOD]
        return np.sign(self._rank_at(left + shift) - self._rank_at(right + shift))

    def _rank_at(self, sample_pos: np.ndarray) -> np.ndarray:
        return self._ranks[
            sample_pos // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[sample_pos % PERIOD]
        ]


def find_repeated_suffixes(
    text: np.ndarray, suffixes: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the suffixes that share their first `prefix_length` bytes with an earlier one.

    Only the given suffixes are compared, and the result is in text order. Suffixes with a common
    prefix of that length are adjacent in the suffix array.
    """
    if not len(suffixes):
        return suffixes
    windows = sliding_byte_view(text, f"S{prefix_length}")
    prev_prefix = None
    sorted_buckets, start_masks = [], []
    for bucket in SuffixSorter(text).buckets(suffixes):
        prefixes = windows[bucket]
        is_run_start = run_start_mask(prefixes)
        is_run_start[0], prev_prefix = prefixes[0] != prev_prefix, prefixes[-1]
        sorted_buckets.append(bucket)
        start_masks.append(is_run_start)
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffixes] = True
    group_starts = np.flatnonzero(np.concatenate(start_masks))
    is_duplicate[np.minimum.reduceat(np.concatenate(sorted_buckets), group_starts)] = (
        False
    )
    return np.flatnonzero(is_duplicate)


def _tie_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to a run of two or more."""
    return ~(is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)])
