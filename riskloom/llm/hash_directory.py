"""The directory of an extendible hash table (Fagin et al., 1979).

A bucket holds the keys that start with its bit prefix. Its id is a 1 bit followed by that prefix:
bucket 1 holds all keys, and bucket `b` splits into `2b` and `2b + 1`. The directory has one slot
per prefix at the global depth, and doubles in size when a bucket at that depth has to split.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import from_json, get, lit, shiftrightunsigned

# Caps the directory at about a million slots. Buckets at this depth grow instead of splitting.
MAX_DEPTH = 20


def key_prefix(key: Column, num_bits: int) -> Column:
    """Return the leading `num_bits` bits of a 64-bit key."""
    return shiftrightunsigned(key, 64 - num_bits).cast("int") if num_bits else lit(0)


def bucket_prefix_range(bucket: int, depth: int) -> range:
    """Return the `depth`-bit key prefixes a bucket covers. `depth` must be at least its local depth."""
    suffix_bits = depth - (bucket.bit_length() - 1)
    start = (bucket << suffix_bits) - (1 << depth)
    return range(start, start + (1 << suffix_bits))


@dataclass(frozen=True)
class Directory:
    """A mapping from each key prefix at the global depth to its bucket id."""

    slots: tuple[int, ...] = (1,)

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    def bucket_of(self, key: Column) -> Column:
        """Look up a key's bucket id in an array literal, avoiding a join."""
        slots = from_json(lit(json.dumps(self.slots)), "array<int>")
        return get(slots, key_prefix(key, self.depth))

    def split(self, is_oversized: Callable[[int], bool], max_depth: int) -> "Directory":
        """Return a new directory with oversized buckets split until they fit or reach `max_depth`."""
        slots, depth, pending = list(self.slots), self.depth, sorted(set(self.slots))
        while pending:
            bucket = pending.pop()
            if bucket.bit_length() > max_depth or not is_oversized(bucket):
                continue
            if bucket.bit_length() > depth:
                slots, depth = [slot for slot in slots for _ in range(2)], depth + 1
            for child in (2 * bucket, 2 * bucket + 1):
                prefixes = bucket_prefix_range(child, depth)
                slots[prefixes.start : prefixes.stop] = [child] * len(prefixes)
                pending.append(child)
        return Directory(tuple(slots))
