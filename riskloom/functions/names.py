"""Mapping between feature names and Spark column names.

A feature name includes its category level verbatim, so it may contain dots or backticks, or
differ from another name only in case. A column uses its feature name unless that would be
ambiguous to Spark. On a collision, it gets a suffix such as `~2`, and the exact feature name is
stored percent-encoded in the column metadata, which survives a Parquet round trip.
"""

import unicodedata
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

FEATURE_NAME_KEY = "feature_name"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark reads it literally."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_column_name(name: str, *tables: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the tables."""
    used_names = {column.lower() for df in tables for column in df.columns}
    while name.lower() in used_names:
        name = f"_{name}"
    return name


def format_statistic_name(prefix: str, column: str, statistic: str) -> str:
    """Format an aggregate's name as `PREFIX_COLUMN_STATISTIC`, omitting empty parts."""
    return "_".join(part for part in (prefix, column, statistic) if part)


def get_feature_names(df: DataFrame) -> dict[str, str]:
    """Map each column name to its exact feature name."""
    return {
        f.name: (
            unquote(f.metadata[FEATURE_NAME_KEY])
            if FEATURE_NAME_KEY in f.metadata
            else f.name
        )
        for f in df.schema
    }


def resolve_feature_columns(df: DataFrame, features: Iterable[str]) -> list[str]:
    """Resolve feature names to column names, raising `ValueError` if any are missing."""
    column_by_feature = {
        feature: column for column, feature in get_feature_names(df).items()
    }
    features = list(features)
    if missing := [feature for feature in features if feature not in column_by_feature]:
        raise ValueError(f"No such columns: {missing}")
    return [column_by_feature[feature] for feature in features]


def build_feature_columns(
    expressions: Iterable[tuple[str, str]], beside: Iterable[str] = ()
) -> list[Column]:
    """Build columns from (feature name, SQL expression) pairs.

    `beside` lists the existing names that the new columns must not collide with.
    """
    features = set(beside)
    used_names = {_fold_case(name) for name in features}
    columns = []
    for feature, sql in expressions:
        if feature in features:
            raise ValueError(f"Two features would be named {feature!r}")
        name = _resolve_name_collision(feature, used_names)
        features.add(feature)
        used_names.add(_fold_case(name))
        if name == feature:
            columns.append(expr(f"{sql} AS {quoted(name)}"))
        else:
            columns.append(
                expr(sql).alias(name, metadata={FEATURE_NAME_KEY: quote(feature)})
            )
    return columns


def _resolve_name_collision(feature: str, used_names: set[str]) -> str:
    # Spark and Hadoop expand ${...} in SQL text and in schemas, even inside a quoted name.
    base_name = feature.replace("${", "$_{")
    name, suffix = base_name, 1
    while _fold_case(name) in used_names:
        suffix += 1
        name = f"{base_name}~{suffix}"
    return name


def _fold_case(name: str) -> str:
    """Normalize case and accents so that names that could collide case-insensitively are equal."""
    decomposed = unicodedata.normalize("NFD", name.upper())
    return "".join(
        char for char in decomposed if not unicodedata.combining(char)
    ).casefold()
