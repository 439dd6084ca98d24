"""Read source tables from the Parquet or CSV files in a data folder."""

from collections import ChainMap
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.names import quoted
from riskloom.operators.cleaning import union_tables
from riskloom.operators.sampling import first_rows
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import (
    cast_string_columns,
    resolve_column_types,
    read_csv_as_strings,
)
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    CREDIT_ID,
    SCHEMAS,
    SOURCE_SCHEMAS,
    require_columns,
)
from riskloom.storage import exists, list_folder, write_table

Sources = Mapping[str, DataFrame]

# The row limit per source in a debug run.
DEBUG_ROWS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `NAME.parquet`, falling back to `NAME.csv`; either may be a file or a folder.

    Column names are lowercased and declared columns are cast to their declared types. Extra
    columns are kept, so a wider source yields more features. Raises an error if the source or a
    required column is missing.
    """
    return _read_with_consistent_types(spark, data_dir, [name], {}, csv_only=False)[
        name
    ]


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in `data_dir` as Parquet or CSV."""
    entries = {entry.lower() for entry in list_folder(spark, data_dir)}
    return not entries.isdisjoint({f"{name}.parquet", f"{name}.csv"})


def read_sources(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = tuple(SOURCE_SCHEMAS),
    types: Mapping[str, Mapping[str, str]] | None = None,
    csv_only: bool = False,
) -> dict[str, DataFrame]:
    """Read several tables by name, defaulting to the eight that features are built from.

    `types` sets the types of extra columns per table, such as those a model was trained with.
    Otherwise, the type of an undeclared CSV column in the application tables is inferred from
    both tables together.
    """
    names = list(names)
    application_names = [name for name in names if name in APPLICATION_TABLES]
    groups = [
        application_names,
        *([name] for name in names if name not in application_names),
    ]
    read_group = partial(
        _read_with_consistent_types,
        spark,
        data_dir,
        types=types or {},
        csv_only=csv_only,
    )
    tables = ChainMap(*run_concurrently(spark, read_group, groups))
    return {name: tables[name] for name in names}


def write_sources(
    spark: SparkSession, tables: Sources, data_dir: str
) -> dict[str, DataFrame]:
    """Write tables in the layout that `read_table` expects, overwriting existing copies."""

    def write_source(name: str) -> DataFrame:
        return write_table(tables[name], f"{data_dir}/{name}.parquet")

    return dict(zip(tables, run_concurrently(spark, write_source, tables)))


def limit_source_rows(df: DataFrame, num_rows: int = DEBUG_ROWS) -> DataFrame:
    """Return a source's first rows by applicant ID, or by credit ID if that column is absent."""
    return first_rows(
        df, APPLICANT_ID if APPLICANT_ID in df.columns else CREDIT_ID, num_rows
    )


def _read_with_consistent_types(
    spark: SparkSession,
    data_dir: str,
    names: list[str],
    types: Mapping[str, Mapping[str, str]],
    csv_only: bool,
) -> dict[str, DataFrame]:
    """Read a group of tables whose shared columns must have the same type."""
    declared_types, tables, raw_csv_tables = {}, {}, {}
    for name in names:
        declared_types |= {**types.get(name, {}), **SCHEMAS.get(name, {})}
        path = f"{data_dir}/{name}.parquet"
        if csv_only or not exists(spark, path):
            raw_csv_tables[name] = read_csv_as_strings(
                spark, _resolve_csv_path(spark, data_dir, name)
            )
        else:
            tables[name] = _cast_to_schema(spark.read.parquet(path), declared_types)
    if raw_csv_tables:
        parquet_types = {
            column: dtype for df in tables.values() for column, dtype in df.dtypes
        }
        resolved_types = resolve_column_types(
            union_tables(raw_csv_tables.values()), parquet_types | declared_types
        )
        tables |= {
            name: cast_string_columns(raw_df, resolved_types)
            for name, raw_df in raw_csv_tables.items()
        }
    for name, df in tables.items():
        require_columns(name, df.columns)
    return tables


def _resolve_csv_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of `NAME.csv`, ignoring the case of the file name."""
    matches = [
        entry
        for entry in list_folder(spark, data_dir)
        if entry.lower() == f"{name}.csv"
    ]
    if not matches:
        raise FileNotFoundError(f"Source {name} is missing from {data_dir}")
    return f"{data_dir}/{matches[0]}"


def _cast_to_schema(df: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    lowercase_cols = [column.lower() for column in df.columns]
    if lowercase_cols != df.columns:
        df = df.toDF(*lowercase_cols)
    casts = {
        column: col(quoted(column)).cast(declared_types[column])
        for column, actual_type in df.dtypes
        if declared_types.get(column, actual_type) != actual_type
    }
    return df.withColumns(casts) if casts else df
