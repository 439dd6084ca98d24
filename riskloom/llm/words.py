"""Vectorized word splitting, hashing and deduplication for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    sliding_byte_view,
    concat_ranges,
    row_sums,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def find_word_spans(in_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the start and length of each span of word bytes, and per-text offsets into them."""
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
    return starts, ends - starts, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    block_counts = (lengths + 7) // 8
    byte_offsets = concat_ranges(0, block_counts) * 8
    blocks = sliding_byte_view(data, "<u8")[
        np.repeat(starts, block_counts) + byte_offsets
    ]
    remaining = np.repeat(lengths, block_counts) - byte_offsets
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return row_sums(
        mix64(mix64(blocks) + remaining.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(block_counts),
    )


@dataclass(frozen=True)
class WordTable:
    """A batch of texts as dictionary-encoded words, so each distinct word is processed once."""

    words: pa.Array
    references: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> "WordTable":
        """Split UTF-8 texts before each byte flagged in `is_word_start`. No bytes are dropped."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        encoded = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, *buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given one value per distinct word."""
        return row_sums(word_values.astype(np.int64)[self.references], self.offsets)

    def concatenate(
        self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Concatenate values for the words of each text, given one slice per distinct word."""
        lengths = lengths[self.references]
        return (
            values[concat_ranges(starts[self.references], lengths)],
            lengths_to_offsets(lengths)[self.offsets],
        )
