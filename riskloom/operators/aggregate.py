"""Aggregate history tables to one row per key from a declarative list of statistics.

Every statistic has a fixed-size partial aggregate, and the exact distinct count is partitioned by
value. Even a skewed key holding a third of all rows is therefore reduced before the shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from riskloom.functions.names import (
    resolve_feature_columns,
    build_feature_columns,
    quoted,
    format_statistic_name,
)
from riskloom.operators.cleaning import union_tables
from riskloom.operators.encoding import Vocabulary, indicator_name, level_no
from riskloom.operators.joins import join_aggregate

AggregationSpec = Mapping[str, Sequence[str]]

# Merging partial variances of equal values leaves rounding error; the factor makes it exactly 0.
_VARIANCE_SQL = "nanvl(var_samp({x}) * IF(min({x}) = max({x}), 0, 1), NULL)"

# Spark computes each aggregate once, even if several statistics reference it.
_STATISTIC_SQL = {
    "min": "min({x})",
    "max": "max({x})",
    "mean": "nanvl(try_divide(sum({x}), count({x})), NULL)",
    "sum": "nanvl(coalesce(sum({x}), 0), NULL)",
    "var": _VARIANCE_SQL,
    "std": f"sqrt({_VARIANCE_SQL})",
    "size": "count({row})",
    "nunique": "count(DISTINCT {x})",
}
_ZERO_DEFAULT_STATISTICS = {"sum", "size", "nunique"}


@dataclass(frozen=True)
class AggregationBlock:
    """A group of output columns named `PREFIX_COLUMN_STATISTIC`.

    Attributes:
        prefix: Prefix for every output column name; may be empty.
        spec: The statistics for each column: min, max, mean, sum, var, std, size or nunique.
        where: Filter condition for the block. A key with no matching rows gets null in all of
            the block's columns.
        count: Whether to add the row count as `PREFIX_count`.
        shares: Adds `PREFIX_COLUMN_LEVEL_mean`, the fraction of all rows with that level. This
            equals the mean of a `one_hot_encode` indicator, without widening every row first.
    """

    prefix: str
    spec: AggregationSpec = field(default_factory=dict)
    where: Column | None = None
    count: bool = False
    shares: Vocabulary = field(default_factory=dict)


def build_spec(columns: Iterable[str], *statistics: str) -> AggregationSpec:
    """Build a spec that applies the same statistics to every column."""
    return dict.fromkeys(columns, statistics)


def aggregate_by_key(
    df: DataFrame, by: str | Sequence[str], *blocks: AggregationBlock
) -> DataFrame:
    """Compute all blocks in a single `groupBy`, returning one row per non-null key.

    Statistics ignore null and NaN. With no values, sum and nunique are 0 and the others are null.
    var and std are sample statistics: null with fewer than two values or any infinite value.
    size counts all rows, including those where the value is missing.
    """
    keys = [by] if isinstance(by, str) else list(by)
    temp_cols, expressions = {}, []
    for block_no, block in enumerate(blocks):
        filter_col = None
        if block.where is not None:
            filter_col = f"_in_block_{block_no}"
            temp_cols[filter_col] = block.where
        expressions += _block_aggregate_exprs(df, block, filter_col)
        for column, levels in block.shares.items():
            index_col = f"_level_no_{len(temp_cols)}"
            temp_cols[index_col] = level_no(quoted(column), levels)
            for index, level in enumerate(levels):
                name = format_statistic_name(
                    block.prefix, indicator_name(column, level), "mean"
                )
                expressions.append(
                    (name, _share_sql(f"{index_col} = {index}", filter_col or "true"))
                )
    return _group_by_non_null_keys(df.withColumns(temp_cols), keys).agg(
        *build_feature_columns(expressions, beside=keys)
    )


def join_child_aggregates(
    parent_df: DataFrame, child_df: DataFrame, key: str, *blocks: AggregationBlock
) -> DataFrame:
    """Join aggregated child rows onto each parent. Parents without children get nulls.

    Aggregating the result again weights every parent equally, regardless of its child count.
    """
    return join_aggregate(parent_df, aggregate_by_key(child_df, key, *blocks), key)


def count_rows_per_key(tables: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Count rows per non-null key in any table, with one count column named after each table."""
    indicator_dfs = [
        df.select(*keys, *(lit(int(other == name)).alias(other) for other in tables))
        for name, df in tables.items()
    ]
    return _group_by_non_null_keys(union_tables(indicator_dfs), keys).agg(
        *(F.sum(name).alias(name) for name in tables)
    )


def _group_by_non_null_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return df.filter(
        " AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys)
    ).groupBy(*keys)


def _block_aggregate_exprs(
    df: DataFrame, block: AggregationBlock, filter_col: str | None
) -> Iterator[tuple[str, str]]:
    types = {column.name: column.dataType for column in df.schema}
    for feature, column in zip(block.spec, resolve_feature_columns(df, block.spec)):
        for statistic in block.spec[feature]:
            value_sql = _nan_to_null_sql(
                quoted(column), types[column], as_double=statistic != "nunique"
            )
            yield format_statistic_name(
                block.prefix, feature, statistic
            ), _aggregate_sql(statistic, value_sql, filter_col)
    if block.count:
        yield format_statistic_name(block.prefix, "", "count"), _aggregate_sql(
            "size", "1", filter_col
        )


def _share_sql(condition: str, filter_sql: str) -> str:
    return f"try_divide(count(IF({filter_sql} AND {condition}, 1, NULL)), count_if({filter_sql}))"


def _nan_to_null_sql(column: str, data_type: DataType, as_double: bool) -> str:
    if isinstance(data_type, DoubleType | FloatType):
        return f"nanvl(CAST({column} AS DOUBLE), NULL)"
    if as_double and isinstance(data_type, NumericType):
        return f"CAST({column} AS DOUBLE)"
    return column


def _aggregate_sql(statistic: str, value_sql: str, filter_col: str | None) -> str:
    if statistic not in _STATISTIC_SQL:
        raise ValueError(
            f"Unknown statistic {statistic!r}; choose from {list(_STATISTIC_SQL)}"
        )
    template = _STATISTIC_SQL[statistic]
    if filter_col is None:
        return template.format(x=value_sql, row="1")
    sql = template.format(
        x=f"IF({filter_col}, {value_sql}, NULL)", row=f"IF({filter_col}, 1, NULL)"
    )
    return (
        f"IF(bool_or({filter_col}), {sql}, NULL)"
        if statistic in _ZERO_DEFAULT_STATISTICS
        else sql
    )
