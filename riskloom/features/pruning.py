"""Feature pruning based on a drop list maintained by analysts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when, zeroifnull

from riskloom.functions.lookups import index_of
from riskloom.functions.names import get_feature_names
from riskloom.operators.columns import drop_columns, get_numeric_columns
from riskloom.sources.schemas import APPLICANT_ID, ID_COLUMNS, TARGET
from riskloom.storage import create_small_df

_RESERVED_COLUMNS = (APPLICANT_ID, TARGET)


def get_model_features(matrix: DataFrame) -> list[str]:
    """Return the model's input features: all numeric columns except IDs and the label."""
    return get_numeric_columns(matrix, excluding=[*ID_COLUMNS, TARGET])


def build_pruning_report(
    tables: Iterable[DataFrame], drop_list: DataFrame
) -> DataFrame:
    """Report `times_listed` and `outcome` for every feature name in the tables or the drop list.

    The ID and label are `reserved` and never dropped. A listed name is `dropped`, or `absent`
    if no feature matches it exactly. All other features are `input`.
    """
    feature_rows = [(name, True) for name in _get_all_feature_names(tables)]
    features_df = create_small_df(
        drop_list.sparkSession, feature_rows, "feature_name string, found boolean"
    )
    drop_counts_df = drop_list.groupBy("feature_name").agg(
        count("*").alias("times_listed")
    )
    outcome = (
        when(col("feature_name").isin(*_RESERVED_COLUMNS), "reserved")
        .when(col("found").isNull(), "absent")
        .when(col("times_listed").isNotNull(), "dropped")
        .otherwise("input")
    )
    return features_df.join(drop_counts_df, "feature_name", "full").select(
        "feature_name",
        zeroifnull("times_listed").alias("times_listed"),
        outcome.alias("outcome"),
    )


def prune_stages(
    stages: Mapping[str, DataFrame], drop_list: DataFrame, strict: bool = False
) -> dict[str, DataFrame]:
    """Drop the listed features from each stage so that Spark never computes them.

    If `strict` is set, raise `ValueError` when a listed name matches no feature.
    """
    is_known = (
        index_of(col("feature_name"), _get_all_feature_names(stages.values())) >= 0
    )
    drop_names_df = drop_list.select("feature_name").distinct()
    if strict and (
        unknown_rows := drop_names_df.filter(~is_known).orderBy("feature_name").take(10)
    ):
        raise ValueError(
            f"The drop list has unknown features: {[row[0] for row in unknown_rows]}"
        )
    # Collect only existing feature names, so the result is bounded regardless of drop list size.
    to_drop = {
        row.feature_name for row in drop_names_df.filter(is_known).collect()
    }.difference(_RESERVED_COLUMNS)
    return {
        name: drop_columns(df, to_drop, strict=False) for name, df in stages.items()
    }


def select_features(
    stages: Mapping[str, DataFrame], features: Iterable[str]
) -> dict[str, DataFrame]:
    """Drop all features except the given ones (e.g. a saved model's inputs) from each stage."""
    to_keep = set(features)
    return {
        name: drop_columns(df, set(get_model_features(df)) - to_keep)
        for name, df in stages.items()
    }


def _get_all_feature_names(tables: Iterable[DataFrame]) -> list[str]:
    return sorted({name for df in tables for name in get_feature_names(df).values()})
