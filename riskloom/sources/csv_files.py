"""Read and write CSV files with a header, preserving string values on a round trip."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    from_csv,
    inline,
    lit,
    raise_error,
    regexp_count,
    size,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.csv_fields import is_number, split_fields, unless_null_spelling
from riskloom.functions.lookups import value_at
from riskloom.functions.names import quoted
from riskloom.operators.cleaning import union_tables
from riskloom.operators.columns import melt, get_string_columns
from riskloom.sources.csv_records import detect_line_ending, read_records

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Holds the raw text of a record whose field count does not match the header.
_CORRUPT_RECORD_COL = "_uneven_record"


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or directory, lowercasing the column names.

    Columns listed in `types` are cast to the given type, and an invalid value fails the read. The
    remaining column types are inferred from all their values, which requires an extra pass.
    """
    raw_df = read_csv_as_strings(spark, path)
    return cast_string_columns(raw_df, resolve_column_types(raw_df, types or {}))


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read every column as a string, converting common missing-value markers to null.

    All files in a directory must have the same header. Records with too few fields are padded
    with nulls. Records with too many fields raise an error when all columns are read.

    Files are read in parallel input splits. A first pass detects files that may contain multiline
    quoted fields by looking for a line with an odd number of quotes. Of those, files spanning
    multiple splits go through `read_records`; small or compressed files are read without splitting.
    """
    lines = spark.read.text(path)
    has_unbalanced_quotes = col("value").contains('"') & (
        regexp_count("value", lit('"')) % 2 == 1
    )
    has_multiple_splits = F.expr(
        "file_block_length < file_size AND NOT endswith(file_name, '.bz2')"
    )
    files_df = (
        lines.filter(has_unbalanced_quotes)
        .select("_metadata.*")
        .select("file_path", has_multiple_splits)
    )
    multiline_files = {
        _decode_uri(file): is_split for file, is_split in files_df.distinct().collect()
    }
    if not multiline_files:
        return _read_files(spark, [path], multiline=False)
    unsplit_files = []
    files_by_line_ending = defaultdict(list)
    for file, is_split in sorted(multiline_files.items()):
        (
            files_by_line_ending[detect_line_ending(spark, file)]
            if is_split
            else unsplit_files
        ).append(file)
    single_line_files = sorted(
        {_decode_uri(file) for file in lines.inputFiles()} - multiline_files.keys()
    )
    dfs = [
        _read_files(spark, paths, paths is unsplit_files)
        for paths in (unsplit_files, single_line_files)
        if paths
    ]
    dfs += [
        _read_in_splits(spark, paths, line_ending)
        for line_ending, paths in files_by_line_ending.items()
    ]
    return union_tables(dfs)


def resolve_column_types(
    df: DataFrame, declared_types: Mapping[str, str]
) -> dict[str, str]:
    """Return the declared types plus inferred types for an all-string DataFrame's other columns."""
    types = dict(declared_types)
    if undeclared_columns := [column for column in df.columns if column not in types]:
        inferred_df = infer_types(
            melt(df, undeclared_columns, as_type="string"), ["column_no"], "value"
        )
        types |= {
            undeclared_columns[row.column_no]: row.inferred_type
            for row in inferred_df.collect()
        }
    return types


def cast_string_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns in `types`, leaving the rest as strings. Integer casts also accept `3.0`."""

    def build_cast_expr(column: str) -> str:
        expr = quoted(column)
        data_type = types.get(column, "string")
        if data_type in ("int", "bigint"):
            expr = f"regexp_replace({expr}, '[.]0*$', '')"
        return f"CAST({expr} AS {data_type}) AS {quoted(column)}"

    return df.selectExpr(*map(build_cast_expr, df.columns))


def infer_types(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Return the narrowest `inferred_type`, `value_count` and `null_count` per group of strings.

    Integer groups without nulls are bigint. Other numeric groups are double, including integers
    with nulls and all-null groups. Anything else is string.
    """
    value = col(value_column)
    type_rank = (
        when(is_number(value, "bigint"), 0)
        .when(value.isNull() | is_number(value, "double"), 1)
        .otherwise(2)
    )
    return df.groupBy(*group_columns).agg(
        value_at(["bigint", "double", "string"], F.max(type_rank)).alias(
            "inferred_type"
        ),
        count(value).alias("value_count"),
        count_if(value.isNull()).alias("null_count"),
    )


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite `path` with UTF-8 CSV part files and read the written rows back."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        path, compression=compression
    )
    reader = df.sparkSession.read.options(
        **_CSV_OPTIONS, multiLine=bool(get_string_columns(df))
    )
    return reader.schema(df.schema).csv(path)


def _read_files(spark: SparkSession, paths: list[str], multiline: bool) -> DataFrame:
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False
    )
    schema = StructType(
        [*reader.csv(paths).schema, StructField(_CORRUPT_RECORD_COL, StringType())]
    )
    return _validate_fields(
        reader.schema(schema).csv(paths, columnNameOfCorruptRecord=_CORRUPT_RECORD_COL)
    )


def _read_in_splits(
    spark: SparkSession, paths: list[str], line_ending: str
) -> DataFrame:
    header_schema = (
        spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(paths[0]).schema
    )
    schema = StructType(
        [*header_schema, StructField(_CORRUPT_RECORD_COL, StringType())]
    )
    options = {
        **_CSV_OPTIONS,
        "header": False,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
    }
    parsed_record = from_csv("record", schema.json(), options)
    # Unlike a projection, `inline` prevents each downstream filter from re-parsing the record.
    return _validate_fields(
        read_records(spark, paths, line_ending).select(inline(array(parsed_record)))
    )


def _validate_fields(df: DataFrame) -> DataFrame:
    column_names = [name for name in df.columns if name != _CORRUPT_RECORD_COL]
    fields = {
        name.lower(): unless_null_spelling(col(quoted(name))) for name in column_names
    }
    has_extra_fields = size(split_fields(col(_CORRUPT_RECORD_COL))) > len(fields)
    error_expr = raise_error(
        concat(lit("A record has too many fields: "), _CORRUPT_RECORD_COL)
    )
    for last_column in list(fields)[-1:]:
        fields[last_column] = when(has_extra_fields, error_expr).otherwise(
            fields[last_column]
        )
    return df.select(*(value.alias(name) for name, value in fields.items()))


def _decode_uri(uri: str) -> str:
    return unquote(urlsplit(uri).geturl())
