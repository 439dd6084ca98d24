"""Select, drop, rename and melt columns, identified by their exact feature names."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, NumericType, StringType

from riskloom.functions.lookups import value_at
from riskloom.functions.names import resolve_feature_columns, get_feature_names, quoted
from riskloom.storage import create_small_df


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, all of which are treated as categorical."""
    return _get_columns_of_type(df, StringType)


def get_numeric_columns(df: DataFrame, excluding: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        name for name in _get_columns_of_type(df, NumericType) if name not in excluding
    ]


def filter_names_containing(
    names: Iterable[str], substring: str, but_not: Collection[str] = ()
) -> list[str]:
    """Return the names that contain `substring` and none of the substrings in `but_not`."""
    return [
        name
        for name in names
        if substring in name and not any(x in name for x in but_not)
    ]


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.select(*map(quoted, resolve_feature_columns(df, names)))


def drop_columns(df: DataFrame, names: Iterable[str], strict: bool = True) -> DataFrame:
    """Drop the named columns. Duplicate names are allowed; unknown names raise if `strict`."""
    to_drop = set(names)
    existing = get_feature_names(df).values()
    if strict and (missing := sorted(to_drop.difference(existing))):
        raise ValueError(f"No such columns: {missing}")
    return select_columns(df, [name for name in existing if name not in to_drop])


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"Expected {len(names)} columns but found {df.columns}")
    return df.toDF(*names)


def melt(
    df: DataFrame,
    value_cols: Sequence[str],
    id_cols: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot `value_cols` to long format: `id_cols`, then `column_no` (0-based) and `value`.

    Shuffling and grouping by index is cheaper than by name. Use `value_at` to map the index back
    to a name afterwards.
    """
    values_sql = ", ".join(
        f"CAST({quoted(c)} AS {as_type})"
        for c in resolve_feature_columns(df, value_cols)
    )
    id_exprs = [quoted(column) for column in id_cols]
    # Building the array first keeps the explode narrow enough for codegen, and `posexplode_outer`
    # stops Spark from building the array a second time to test whether it is empty.
    packed = df.selectExpr(
        *id_exprs, f"CAST(array({values_sql}) AS array<{as_type}>) AS _values"
    )
    melted = packed.selectExpr(
        *id_exprs, "posexplode_outer(_values) AS (column_no, value)"
    )
    return melted if value_cols else melted.limit(0)


def with_column_names(column_stats: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace `column_no` with `column_name` in a summary of melted rows, including every name."""
    name_lookup = create_small_df(
        column_stats.sparkSession, enumerate(names), "column_no int, column_name string"
    )
    return name_lookup.join(column_stats, "column_no", "left").drop("column_no")


def melt_features(df: DataFrame, key: str) -> DataFrame:
    """Unpivot a wide feature table into rows of key, `feature_name` and `feature_value`."""
    names = get_numeric_columns(df, excluding=[key])
    return melt(df, names, [key]).select(
        key,
        value_at(names, "column_no").alias("feature_name"),
        col("value").alias("feature_value"),
    )


def _get_columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    names = get_feature_names(df)
    return [
        names[field.name]
        for field in df.schema
        if isinstance(field.dataType, data_type)
    ]
