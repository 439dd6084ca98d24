"""Strict parsing and type validation of raw CSV lines.

`from_csv` repairs stray quotes and accepts numbers such as `1d` or ` 7`, so unlike these
expressions it cannot report why a line is malformed. The patterns use possessive quantifiers to
keep matching linear and avoid stack overflows on very long lines.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    find_in_set,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from riskloom.functions.missing import finite_or_null

# CSV field values that are treated as null.
NULL_VALUES = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_NUMBER_PATTERNS = {
    "bigint": r"[+-]?[0-9]{1,18}+",
    "double": r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if its quoting is malformed."""

    def unquote_field(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    parsed_fields = when(
        line.rlike(_LINE_PATTERN), transform(raw_fields, unquote_field)
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def unless_null_spelling(text: Column) -> Column:
    """Return the text, or null if it is one of `NULL_VALUES`."""
    # Across dozens of columns, `isin` would generate code that exceeds the JVM's compile limit.
    return when(find_in_set(text, lit(",".join(NULL_VALUES))) == 0, text)


def is_number(text: Column, data_type: str) -> Column:
    """Check whether the text is a well-formed bigint or finite double literal."""
    is_match = text.rlike(rf"\A{_NUMBER_PATTERNS[data_type]}\z")
    return (
        is_match & finite_or_null(text.try_cast("double")).isNotNull()
        if data_type == "double"
        else is_match
    )


def has_field_types(line: Column, data_types: Iterable[str]) -> Column:
    """Check whether each field of a line is missing or matches its type: bigint, double or string.

    One regex match per line is much cheaper than one per field. It does not detect double
    overflow: a value such as `1e999` passes and becomes infinity when cast.
    """

    def build_field_pattern(data_type: str) -> str:
        if data_type == "string":
            return f"(?:{_FIELD_PATTERN})"
        value_pattern = "|".join(
            [_NUMBER_PATTERNS[data_type], *map(re.escape, NULL_VALUES)]
        )
        return f'(?:{value_pattern}|"(?:{value_pattern})")'

    return line.rlike(
        r"\A" + r"(?:,|\z)".join(map(build_field_pattern, data_types)) + r"\z"
    )
