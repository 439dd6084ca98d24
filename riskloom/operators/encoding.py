"""Categorical encoding: one-hot indicators and label codes in order of first occurrence.

Both have separate fit and transform steps, so scoring can reuse the encoding from training.
One-hot levels become columns, so their cardinality must be low. This is checked when they are
collected, and applying them then needs neither a join nor a shuffle. Label codes stay in one column
and support any cardinality: they are stored as a table, which is joined or, if small, collected.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    ifnull,
    lit,
    nullif,
    row_number,
    struct,
)

from riskloom.functions.lookups import value_at, index_of
from riskloom.functions.missing import ColumnOrName
from riskloom.functions.names import (
    build_feature_columns,
    quoted,
    make_unique_column_name,
)
from riskloom.operators.cleaning import union_tables, union_with_tag
from riskloom.operators.columns import melt, get_string_columns
from riskloom.operators.joins import join_many_to_one
from riskloom.operators.ordering import with_row_number
from riskloom.storage import collect_bounded, create_small_df

# Sentinel level for null. The same string in the data is also treated as null.
NULL_LEVEL = "nan"
MAX_LEVELS = 50_000

# Maps each string column to the ordered levels that get an indicator.
Vocabulary = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class EncodingOptions:
    """Options controlling which levels of a table's string columns get an indicator.

    Attributes:
        null_level: Add an indicator for null, even if the column has no nulls.
        drop_first: Drop the first non-null level, which is implied by the others.
    """

    null_level: bool = True
    drop_first: bool = False


def build_vocabulary_table(
    tables: Mapping[str, DataFrame], options: Mapping[str, EncodingOptions]
) -> DataFrame:
    """Build one row per table, string column and level, numbered in code-point order, null last."""
    counts = union_with_tag(
        {name: _count_levels(df, options[name]) for name, df in tables.items()},
        "source_name",
    )
    is_null_level = col("level_name") == NULL_LEVEL
    window = Window.partitionBy("source_name", "column_name").orderBy(
        is_null_level, "level_name"
    )
    drops_first = col("source_name").isin(
        [name for name in tables if options[name].drop_first]
    )
    return counts.withColumn("level_no", row_number().over(window) - 1).select(
        "source_name",
        "column_name",
        "level_name",
        "level_no",
        "row_count",
        concat_ws("_", "column_name", "level_name").alias("indicator_name"),
        (~drops_first | is_null_level | (col("level_no") > 0)).alias("kept"),
    )


def collect_vocabularies(
    vocabulary_df: DataFrame, max_levels: int = MAX_LEVELS
) -> dict[str, Vocabulary]:
    """Collect each source's vocabulary from a new or saved vocabulary table; empty if absent."""
    levels = vocabulary_df.filter("kept").select(
        "source_name", "column_name", "level_no", "level_name"
    )
    vocabularies = defaultdict(dict)
    for source, column, _, level in sorted(
        collect_bounded(levels, max_levels, "category levels")
    ):
        vocabularies[source].setdefault(column, []).append(level)
    return vocabularies


def learn_vocabulary(
    df: DataFrame, options: EncodingOptions = EncodingOptions()
) -> Vocabulary:
    """Fit a vocabulary on all string columns of a DataFrame."""
    if not get_string_columns(df):
        return {}
    return collect_vocabularies(
        build_vocabulary_table({"rows": df}, {"rows": options})
    )["rows"]


def indicator_name(column: str, level: str) -> str:
    """Return the indicator column name for a level, using the level verbatim."""
    return f"{column}_{level}"


def get_indicator_names(vocabulary: Vocabulary) -> list[str]:
    """Return all indicator column names for a vocabulary."""
    return [
        indicator_name(column, level)
        for column in vocabulary
        for level in vocabulary[column]
    ]


def one_hot_encode(
    df: DataFrame, vocabulary: Vocabulary
) -> tuple[DataFrame, list[str]]:
    """Replace every string column with 0/1 `COLUMN_LEVEL` indicators, appended at the end.

    Out-of-vocabulary values encode as all zeros. Also returns the indicator column names.
    """
    vocabulary = _align_vocabulary(vocabulary, df)
    names = get_indicator_names(vocabulary)
    indicator_exprs = [
        f"CAST({quoted(column)} <=> {position} AS INT)"
        for column, levels in vocabulary.items()
        for position in range(len(levels))
    ]
    level_indices = {
        c: level_no(quoted(c), levels) for c, levels in vocabulary.items() if levels
    }
    passthrough_cols = [column for column in df.columns if column not in vocabulary]
    indicators = build_feature_columns(
        zip(names, indicator_exprs), beside=passthrough_cols
    )
    return (
        df.withColumns(level_indices).select(
            *map(quoted, passthrough_cols), *indicators
        ),
        names,
    )


def sparse_one_hot_encode(df: DataFrame, key: str, vocabulary: Vocabulary) -> DataFrame:
    """Return `one_hot_encode` in sparse form: the active indicator per row and string column.

    `level_no` is its index in the column's vocabulary and `feature_no` its index among all
    indicators. Both are null, as is `feature_name`, when no indicator is set.
    """
    vocabulary = _align_vocabulary(vocabulary, df)
    level_indices = {
        column: level_no(quoted(column), levels)
        for column, levels in vocabulary.items()
    }
    feature_offsets = list(accumulate(map(len, vocabulary.values()), initial=0))
    position = nullif("value", lit(-1))
    feature_no = value_at(feature_offsets, "column_no", "int") + position
    return melt(df.withColumns(level_indices), list(vocabulary), [key], "int").select(
        key,
        value_at(list(vocabulary), "column_no").alias("column_name"),
        position.alias("level_no"),
        value_at(get_indicator_names(vocabulary), feature_no).alias("feature_name"),
        feature_no.alias("feature_no"),
    )


def sparse_level_shares(
    df: DataFrame, key: str, prefix: str | None = None
) -> DataFrame:
    """Compute each level's relative frequency per key, as `feature_name` and `feature_value`.

    Only levels observed for a key are emitted, so no vocabulary is needed.
    """
    columns = get_string_columns(df)
    long_df = melt(df.filter(col(key).isNotNull()), columns, [key], "string")
    counts = long_df.groupBy(
        key, "column_no", level_name("value").alias("level")
    ).count()
    share = col("count") / F.sum("count").over(Window.partitionBy(key, "column_no"))
    name = concat_ws(
        "_", lit(prefix), value_at(columns, "column_no"), "level", lit("mean")
    )
    return counts.select(key, name.alias("feature_name"), share.alias("feature_value"))


def build_code_table(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign a zero-based `code` per `column_name` and non-null `value`, by first occurrence."""
    first_seen = _find_first_occurrences(df, columns, order_by)
    return with_row_number(first_seen, ["first_row", "value"], ["column_no"]).select(
        value_at(columns, "column_no").alias("column_name"),
        "value",
        (col("row_no") - 1).cast("int").alias("code"),
    )


def join_codes(
    df: DataFrame, code_table: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Label-encode columns by joining a code table of any size. Null and unseen values get -1."""
    encoded = df
    code_col = make_unique_column_name("code", df)
    for column in columns:
        lookup = (
            code_table.filter(col("column_name") == column)
            .select("value", "code")
            .toDF(column, code_col)
        )
        encoded = join_many_to_one(encoded, lookup, column, "left", key_source=df)
        encoded = encoded.withColumn(column, coalesce(code_col, lit(-1))).drop(code_col)
    return encoded.select(*map(quoted, df.columns))


def fit_label_codes(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> dict[str, list[str]]:
    """Collect each column's distinct non-null values, by first occurrence in `order_by` order."""
    first_seen = _find_first_occurrences(df, columns, order_by)
    codes = {column: [] for column in columns}
    for _, column_no, value in sorted(
        collect_bounded(first_seen, MAX_LEVELS, "category codes")
    ):
        codes[columns[column_no]].append(value)
    return codes


def apply_label_codes(df: DataFrame, codes: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace values with their zero-based index from `fit_label_codes`; -1 if null or unseen."""
    return df.withColumns(
        {
            column: index_of(col(quoted(column)), values)
            for column, values in codes.items()
        }
    )


def level_name(value: ColumnOrName) -> Column:
    """Return the level for a string value, mapping null to `NULL_LEVEL`."""
    return ifnull(value, lit(NULL_LEVEL))


def level_no(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the zero-based index of a value's level in `levels`, or -1 if it is not found."""
    return index_of(level_name(value), levels)


def _find_first_occurrences(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return (
        melt(df, columns, order_by, "string")
        .filter(col("value").isNotNull())
        .groupBy("column_no", "value")
        .agg(F.min(struct(*order_by)).alias("first_row"))
        .select("first_row", "column_no", "value")
    )


def _align_vocabulary(vocabulary: Vocabulary, df: DataFrame) -> Vocabulary:
    """Return the vocabulary with an entry, possibly empty, for each string column of `df`."""
    string_cols = get_string_columns(df)
    if missing_cols := sorted(set(vocabulary) - set(string_cols)):
        raise ValueError(f"No such text columns: {missing_cols}")
    return {column: vocabulary.get(column, ()) for column in string_cols}


def _count_levels(df: DataFrame, options: EncodingOptions) -> DataFrame:
    columns = get_string_columns(df)
    levels = melt(df, columns, as_type="string").select(
        "column_no", level_name("value").alias("level_name"), lit(1).alias("n")
    )
    if options.null_level:
        null_level_rows = [
            (column_no, NULL_LEVEL, 0) for column_no in range(len(columns))
        ]
        schema = "column_no int, level_name string, n int"
        levels = union_tables(
            [levels, create_small_df(df.sparkSession, null_level_rows, schema)]
        )
    else:
        levels = levels.filter(col("level_name") != NULL_LEVEL)
    return (
        levels.groupBy("column_no", "level_name")
        .agg(F.sum("n").alias("row_count"))
        .select(
            value_at(columns, "column_no").alias("column_name"),
            "level_name",
            "row_count",
        )
    )
