"""Parallel record parsing for large CSV files with multiline quoted fields.

Spark reads such a file in one task, as a split cannot tell whether it starts inside quotes. Here
a first pass computes each split's ending quote state for both possible starting states. Chaining
those results gives the actual starting state of every split.

Functions that run on executors are nested, so executors do not need this package installed.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_or,
    col,
    collect_list,
    count_if,
    struct,
    xxhash64,
)

from riskloom.storage import read_first_bytes

# A quote opens a quoted field only as its first character; elsewhere in an unquoted field it is
# a literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"[^,]*+|(?!")[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'(?:(?:{_FIELD_PATTERN}),)*+"{_QUOTED_CONTENT_PATTERN}'
_OPENS_QUOTE_PATTERN = rf"\A{_UNCLOSED_QUOTE_PATTERN}\z"
_CONTINUES_QUOTE_PATTERN = (
    rf'\A{_QUOTED_CONTENT_PATTERN}(?:"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})?\z'
)

_MAX_HEADER_BYTES = 1 << 20
_ROWS_PER_BATCH = 4096

# The hash of a file's path and the split's byte offset in that file.
Split = tuple[int, int]
# A line's bytes, and whether it ends inside quotes when starting outside and inside, respectively.
Line = tuple[bytes, bool, bool]


def detect_line_ending(spark: SparkSession, path: str) -> str:
    """Detect the line ending (LF, CRLF or CR) from the header of an uncompressed file."""
    match = re.search(rb"\r\n?|\n", read_first_bytes(spark, path, _MAX_HEADER_BYTES))
    return match[0].decode() if match else "\n"


def read_records(
    spark: SparkSession, paths: Sequence[str], line_ending: str
) -> DataFrame:
    """Read the raw text of each non-header CSV record into a `record` column.

    All files must have the same header and line ending. Only records that cross a split boundary
    are shuffled. As in Spark's CSV reader, line endings inside quotes are normalized to LF and
    empty lines are skipped.
    """
    lines_df = spark.read.text(list(paths), lineSep=line_ending).select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("value").cast("binary"),
        col("value").rlike(_OPENS_QUOTE_PATTERN).alias("opens"),
        col("value").rlike(_CONTINUES_QUOTE_PATTERN).alias("stays_open"),
    )
    fragments_df = _pieces(lines_df, _find_splits_starting_in_quotes(lines_df))
    is_complete = col("begins") & col("ends")
    file_window = Window.partitionBy("file").orderBy("start", "place")
    sorted_texts = array_sort(collect_list(struct("start", "place", "record")))[
        "record"
    ]
    reassembled_df = (
        fragments_df.filter(~is_complete)
        .withColumn("record_no", count_if("begins").over(file_window))
        .groupBy("file", "record_no")
        .agg(
            bool_or("header").alias("header"),
            array_join(sorted_texts, "\n").alias("record"),
        )
    )
    records_df = fragments_df.filter(is_complete).unionByName(
        reassembled_df, allowMissingColumns=True
    )
    return records_df.filter("NOT header AND record != ''").select("record")


def _find_splits_starting_in_quotes(lines_df: DataFrame) -> set[Split]:
    """Return the splits that start inside a quoted field. Collects one row per split."""

    def summarize_split(split: Split, lines: Iterator[Line]) -> Iterator[dict]:
        first_line, from_outside, from_inside = next(lines)
        for _, *ends_in_quotes in lines:
            from_outside = ends_in_quotes[from_outside]
            from_inside = ends_in_quotes[from_inside]
        header = b"" if split[1] else first_line.replace(b'"', b"").lower()
        yield {"header": header, "ends_inside": [from_outside, from_inside]}

    splits = _map_splits(
        lines_df, summarize_split, "header binary, ends_inside array<boolean>"
    ).collect()
    if len({bytes(split.header) for split in splits if split.header}) > 1:
        raise ValueError("The CSV files do not all have the same header")
    splits_in_quotes = set()
    for file_hash, file_splits in groupby(sorted(splits), itemgetter(0)):
        in_quotes = False
        for split in file_splits:
            if in_quotes:
                splits_in_quotes.add((file_hash, split.start))
            in_quotes = split.ends_inside[in_quotes]
    return splits_in_quotes


def _pieces(lines_df: DataFrame, splits_in_quotes: set[Split]) -> DataFrame:
    """Merge each split's lines into records, of which the first and last may be incomplete."""

    def merge_lines(
        lines: Iterator[Line], in_quotes: bool
    ) -> Iterator[tuple[bytes, bool]]:
        buffer = []
        for text, *ends_in_quotes in lines:
            buffer.append(text)
            if not (in_quotes := ends_in_quotes[in_quotes]):
                yield b"\n".join(buffer), True
                buffer = []
        if buffer:
            yield b"\n".join(buffer), False

    def build_fragments(split: Split, lines: Iterator[Line]) -> Iterator[dict]:
        in_quotes = split in splits_in_quotes
        is_header = split[1] == 0
        for index, (text, is_end) in enumerate(merge_lines(lines, in_quotes)):
            is_start = index > 0 or not in_quotes
            yield {
                "place": index,
                "header": is_header,
                "begins": is_start,
                "ends": is_end,
                "record": text,
            }
            is_header = is_header and not text

    schema = "place bigint, header boolean, begins boolean, ends boolean, record binary"
    return _map_splits(lines_df, build_fragments, schema).withColumn(
        "record", col("record").cast("string")
    )


def _map_splits(
    lines_df: DataFrame,
    map_fn: Callable[[Split, Iterator[Line]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Stream each split's lines, in order, through `map_fn` in the task that reads them."""

    def iter_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns)
            )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, lines in groupby(iter_lines(batches), itemgetter(0, 1)):
            split_key = dict(zip(("file", "start"), split))
            rows = (
                split_key | row
                for row in map_fn(split, map(itemgetter(2, 3, 4), lines))
            )
            while batch := list(islice(rows, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch)

    return lines_df.mapInArrow(map_partition, f"file bigint, start bigint, {schema}")
