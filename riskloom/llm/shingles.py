"""Word shingling and similarity settings for near-duplicate detection."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    distinct_per_row,
    mix64,
    concat_ranges,
    text_to_ragged,
)
from riskloom.llm.words import hash_spans, find_word_spans

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity threshold and LSH banding settings.

    Sets of `words`-word shingles are near duplicates if their similarity is at least `percent`
    percent. The band count limits the false negative rate to `miss_chance` for pairs exactly at
    the threshold. The rate is much lower for more similar pairs.
    """

    percent: int = 80
    words: int = 5
    rows_per_band: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.words < 1:
            raise ValueError(
                "Similarity needs a percentage from 1 to 100 and at least one word"
            )

    @property
    def bands(self) -> int:
        """The number of bands in a sketch."""
        mismatch_prob = 1 - (self.percent / 100) ** self.rows_per_band
        return (
            math.ceil(math.log(self.miss_chance) / math.log(mismatch_prob))
            if mismatch_prob
            else 1
        )

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.rows_per_band

    @property
    def lowest_estimate(self) -> float:
        """The minimum estimate that needs verification: six standard errors below the threshold."""
        threshold = self.percent / 100
        return threshold - 6 * math.sqrt(
            max(threshold * (1 - threshold), 0.1) / self.registers
        )

    def links(
        self, overlap: np.ndarray, query_size: int, candidate_sizes: np.ndarray
    ) -> np.ndarray:
        """Return which pairs meet the Jaccard threshold, given their intersection and set sizes."""
        return 100 * overlap >= self.percent * (query_size + candidate_sizes - overlap)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_size`
    words yields a single shingle, and a text with no words yields none.
    """
    data, offsets = text_to_ragged(pc.ascii_lower(texts))
    starts, lengths, offsets = find_word_spans(_IS_WORD_BYTE[data], offsets)
    word_counts = np.diff(offsets)

    # Zero-pad each text so that shingles do not cross text boundaries.
    text_starts = offsets[:-1] + shingle_size * np.arange(len(word_counts))
    padded = np.zeros(len(starts) + shingle_size * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = hash_spans(data, starts, lengths)
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for i in range(shingle_size):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64 + padded[
            i : i + len(hashes)
        ]

    counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return distinct_per_row(
        mix64(hashes[concat_ranges(text_starts, counts)]),
        np.append(0, np.cumsum(counts)),
    )
