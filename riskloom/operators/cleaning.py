"""Filter rows, union DataFrames and handle missing values."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit
from pyspark.sql.types import DoubleType, FloatType

from riskloom.functions.missing import number, null_if_sentinel
from riskloom.functions.names import quoted


def exclude_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where `column` equals `value`. Rows where it is null are kept."""
    # Unlike a negated null-safe comparison, this predicate is pushed down to Parquet.
    return df.filter(col(column).isNull() | (col(column) != value))


def filter_by_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where `column` equals `value`."""
    return df.filter(col(column) == value)


def split_by_label(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split into labelled rows for training and unlabelled rows for scoring."""
    return df.filter(col(label_col).isNotNull()), df.filter(col(label_col).isNull())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
    ]
    return df.withColumns({name: number(quoted(name)) for name in float_cols})


def sentinel_to_null(
    df: DataFrame, columns: Iterable[str], sentinel: float
) -> DataFrame:
    """Replace a sentinel value with null in the given columns."""
    return df.withColumns({name: null_if_sentinel(name, sentinel) for name in columns})


def column_mean(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the `mean` of a column's non-missing values."""
    return df.agg(avg(number(column)).alias("mean"))


def fill_with_mean(df: DataFrame, column: str) -> DataFrame:
    """Impute a column's missing values with its global mean, computed as a scalar subquery."""
    return df.withColumn(
        column, coalesce(number(column), column_mean(df, column).scalar())
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_tag(tables: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union tables, adding each table's mapping key as the first column, `tag_col`."""
    return union_tables(
        df.select(lit(key).alias(tag_col), "*") for key, df in tables.items()
    )
