"""Load saved tree models as DataFrames and compute feature importances."""

from collections.abc import Mapping
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.operators.cleaning import union_with_tag
from riskloom.operators.folds import FOLD_COL
from riskloom.operators.ordering import with_row_number
from riskloom.operators.sampling import highest_first, top_rows
from riskloom.sources.csv_files import write_csv
from riskloom.storage import read_json, create_small_df

NUM_TOP_FEATURES = 40

# The subset of MLlib's persisted node schema that this module reads.
_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurityStats: array<double>, gain: double,
    rawCount: bigint, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def describe_tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Return one row per node of a saved model, for inspection.

    A row goes to the child with the lower `node_no` if its feature is at most the `threshold`;
    missing values sort below all others. `leaf_value` is the leaf's contribution to the log odds.
    """
    nodes = read_saved_nodes(spark, model_path)
    children = nodes.filter("left >= 0").select(
        "tree_no",
        col("node_no").alias("parent_no"),
        explode(array("left", "right")).alias("node_no"),
    )
    # A tree has only a few dozen nodes, and parents are numbered before their children.
    edges = collect_list(struct("node_no", "parent_no")).over(
        Window.partitionBy("tree_no")
    )
    depths = aggregate(
        array_sort(edges),
        array().cast("array<int>"),
        lambda acc, node: array_append(acc, zeroifnull(get(acc, node.parent_no) + 1)),
    )
    return (
        nodes.join(children, ["tree_no", "node_no"], "left")
        .join(_read_feature_names(spark, model_path), "feature_no", "left")
        .select(
            "tree_no",
            "node_no",
            "parent_no",
            get(depths, "node_no").alias("node_depth"),
            "feature_name",
            "threshold",
            when(col("left") < 0, col("log_odds")).alias("leaf_value"),
        )
    )


def read_leaf_values(spark: SparkSession, model_path: str) -> list[list[float]]:
    """Return each leaf's log-odds contribution per saved tree, in `with_leaves` order."""
    leaves = read_saved_nodes(spark, model_path).filter("left < 0")
    sorted_leaves = sorted(leaves.select("tree_no", "node_no", "log_odds").collect())
    return [
        [leaf.log_odds for leaf in tree]
        for _, tree in groupby(sorted_leaves, itemgetter(0))
    ]


def smallest_gain(spark: SparkSession, model_path: str) -> float | None:
    """Return a saved model's minimum split gain, measured against each split's own tree loss."""
    return (
        read_saved_nodes(spark, model_path)
        .filter("left >= 0")
        .agg(F.min("tree_gain"))
        .first()[0]
    )


def compute_fold_importances(
    spark: SparkSession, model_paths: Mapping[int, str]
) -> DataFrame:
    """Compute the importance of each feature in each fold, including unused features.

    `importance` is the number of splits on the feature, and `gain_share` is their fraction of the
    fold's total training loss reduction.
    """
    nodes = union_with_tag(
        {n: read_saved_nodes(spark, path) for n, path in model_paths.items()}, FOLD_COL
    )
    features = union_with_tag(
        {n: _read_feature_names(spark, path) for n, path in model_paths.items()},
        FOLD_COL,
    )
    splits = (
        nodes.filter("left >= 0")
        .groupBy(FOLD_COL, "feature_no")
        .agg(count("*").alias("importance"), F.sum("gain").alias("gain"))
    )
    gain_share = try_divide("gain", F.sum("gain").over(Window.partitionBy(FOLD_COL)))
    return (
        features.join(
            splits.withColumn("gain_share", gain_share),
            [FOLD_COL, "feature_no"],
            "left",
        )
        .select("feature_name", FOLD_COL, "importance", "gain_share")
        .fillna(0)
    )


def compute_mean_importances(importances: DataFrame) -> DataFrame:
    """Average each feature's `importance` across folds."""
    return importances.groupBy("feature_name").agg(
        avg("importance").alias("importance")
    )


def rank_features(mean_importances: DataFrame) -> DataFrame:
    """Add a 1-based `rank_no` to mean importances, by descending importance and then name."""
    ranked = with_row_number(mean_importances, [desc("importance"), "feature_name"])
    return ranked.select(
        "feature_name", "importance", col("row_no").cast("int").alias("rank_no")
    )


def get_top_feature_importances(
    importances: DataFrame, top_n: int = NUM_TOP_FEATURES
) -> DataFrame:
    """Return the per-fold importances of the top features, with their mean and rank."""
    top_features = top_rows(
        compute_mean_importances(importances), "importance", "feature_name", top_n
    )
    ranked = rank_features(top_features).withColumnRenamed(
        "importance", "mean_importance"
    )
    return importances.select("feature_name", FOLD_COL, "importance").join(
        ranked, "feature_name"
    )


def write_ranking(mean_importances: DataFrame, path: str) -> DataFrame:
    """Write mean importances as CSV with the header `feature,importance`, in descending order."""
    output_df = mean_importances.select(
        col("feature_name").alias("feature"), "importance"
    )
    return write_csv(highest_first(output_df, "importance", "feature"), path)


def read_saved_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a saved model's nodes, scaling gains and predictions by the tree weight."""
    learning_rate = read_json(spark, f"{model_path}/inputs.json")["learning_rate"]
    weight_sql = f"IF(treeID = 0, 1, {learning_rate!r}D)"
    raw_nodes = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(
        f"{model_path}/trees/data"
    )
    return raw_nodes.select("treeID", "nodeData.*").selectExpr(
        "treeID + 1 AS tree_no",
        "id AS node_no",
        "leftChild AS left",
        "rightChild AS right",
        "split.featureIndex AS feature_no",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "rawCount AS row_count",
        "gain * impurityStats[0] AS tree_gain",
        f"{weight_sql} * gain * impurityStats[0] AS gain",
        f"2 * {weight_sql} * prediction AS log_odds",
    )


def _read_feature_names(spark: SparkSession, model_path: str) -> DataFrame:
    features = read_json(spark, f"{model_path}/inputs.json")["features"]
    return create_small_df(
        spark, enumerate(features), "feature_no int, feature_name string"
    )
