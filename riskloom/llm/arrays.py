"""Array helpers for code that runs inside tasks.

A ragged array is a flat array of values plus offsets: row `i` is `values[offsets[i]:offsets[i+1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RaggedArray = tuple[np.ndarray, np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def text_to_ragged(texts: pa.Array) -> RaggedArray:
    """The bytes of a string or binary column; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def list_to_ragged(lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """The values of a list column without nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths()
    )


def ragged_to_list(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A ragged array as a list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray | list[int] | pa.Array) -> np.ndarray:
    """Prefix sums that start with 0 and end with the total."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row that each value of a ragged array belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of every row of a ragged array; 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled])
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The runs `start, start + 1, ...` of the given lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each element differs from the one before it in any of the columns."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray, repeats: int = 1
) -> RaggedArray:
    """Every row of a ragged array sorted, with each value at most `repeats` times."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    first = run_start_mask(values)
    first[offsets[offsets < len(values)]] = True
    kept = first.copy()
    for distance in range(1, repeats):
        kept[distance:] |= first[:-distance]
    return values[kept], lengths_to_offsets(kept)[offsets]


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """A value of the given type at every byte position; zeros are read past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray((len(data),), dtype, padded, strides=(1,))


def iter_bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most the limit, or else hold a single element."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end
