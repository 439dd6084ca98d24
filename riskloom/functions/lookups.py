"""Lookups against small literal arrays embedded in the query plan, which avoid a join."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    from_json,
    get,
    lit,
    try_element_at,
    when,
    zeroifnull,
)

from riskloom.functions.missing import ColumnOrName

# Up to this length, a code-generated linear scan is faster than an interpreted binary search.
_MAX_LINEAR_SCAN_CHOICES = 64


def value_at(
    choices: Sequence[object], index: ColumnOrName, element_type: str = "string"
) -> Column:
    """Return the element of `choices` at a zero-based index, or null if it is out of range."""
    return get(constant_array(choices, element_type), index)


def index_of(value: Column, choices: Sequence[str]) -> Column:
    """Return the zero-based index of a string in `choices`, or -1 if it is null or not found."""
    if len(choices) <= _MAX_LINEAR_SCAN_CHOICES:
        position = array_position(constant_array(choices, "string"), value)
        return (zeroifnull(position) - 1).cast("int")
    sorted_pairs = sorted((choice, index) for index, choice in enumerate(choices))
    insertion_point = bisect_left(
        value,
        constant_array([choice for choice, _ in sorted_pairs], "string"),
        len(sorted_pairs),
    )
    # A single-entry map both checks the match and returns the index, so the search runs only once.
    candidate = value_at(
        [{choice: index} for choice, index in sorted_pairs],
        insertion_point,
        "map<string, int>",
    )
    return coalesce(try_element_at(candidate, value), lit(-1))


def bisect_left(value: Column, sorted_array: Column, max_length: int) -> Column:
    """Count the elements less than `value` by binary search; return 0 if either input is null."""

    def advance(acc: Column, step: Column) -> Column:
        return when(get(sorted_array, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    steps = [1 << bit for bit in reversed(range(max_length.bit_length()))]
    return aggregate(constant_array(steps, "int"), lit(0), advance)


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal via constant folding. `lit` would make one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
