"""Test join correctness, skew handling and broadcast thresholds."""

import pytest
from pyspark.sql.functions import expr

from riskloom.functions.names import get_feature_names, build_feature_columns
from riskloom.operators.joins import (
    join_aggregates,
    broadcast_if_small,
    estimate_hot_key_salts,
    join_many_to_one,
)
from tests.helpers import (
    assert_same_rows,
    largest_partition_share,
    get_physical_plan,
    settings,
)

pytestmark = pytest.mark.usefixtures("at_scale")


def skewed_table(spark):
    """Build a DataFrame where half the rows have key 7 and some keys are null or unmatched."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 31 > 0 THEN id % 1200 END AS key"
    return spark.range(8000).selectExpr(key_expr, "id")


def lookup(spark):
    return spark.range(1000).selectExpr("CAST(id AS INT) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    expected = skewed_table(spark).join(lookup(spark), "key", how).collect()
    assert_same_rows(
        join_many_to_one(skewed_table(spark), lookup(spark), "key", how), expected
    )


def test_salting_reduces_partition_skew(spark):
    assert largest_partition_share(skewed_table(spark).join(lookup(spark), "key")) > 0.5
    assert (
        largest_partition_share(
            join_many_to_one(skewed_table(spark), lookup(spark), "key")
        )
        < 0.4
    )


def test_salting_distributes_duplicate_rows_from_many_partitions(spark):
    duplicates_df = spark.range(0, 8000, numPartitions=80).selectExpr(
        "id * 0 + 7 AS key"
    )
    assert (
        largest_partition_share(join_many_to_one(duplicates_df, lookup(spark), "key"))
        < 0.4
    )


def test_hot_key_threshold_depends_on_shuffle_partition_count(spark):
    key_expr = expr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 1000 = 1 THEN -2 ELSE id END"
    )
    df = spark.range(1_000_000)
    assert estimate_hot_key_salts(df, key_expr) == {}
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        assert estimate_hot_key_salts(df, key_expr) == pytest.approx(
            {-1: 160, -2: 32}, abs=1
        )


def test_uniform_keys_are_not_salted(spark):
    uniform_df = spark.range(8000).selectExpr("id % 1000 AS key")
    assert "_salt" not in get_physical_plan(
        join_many_to_one(uniform_df, lookup(spark), "key")
    )


def test_join_with_empty_input_returns_no_rows(spark):
    assert (
        join_many_to_one(skewed_table(spark).limit(0), lookup(spark), "key").count()
        == 0
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        join_many_to_one(skewed_table(spark), lookup(spark), "key", "full")


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(1000, True), (999, False)])
def test_lookup_is_broadcast_only_within_row_threshold(spark, max_rows, is_broadcast):
    joined_df = skewed_table(spark).join(
        broadcast_if_small(lookup(spark), max_rows), "key"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert_same_rows(
        joined_df, skewed_table(spark).join(lookup(spark), "key").collect()
    )


def test_join_aggregates_preserves_unmatched_rows_and_feature_names(spark):
    aggregates_df = spark.range(1).select(
        "id", *build_feature_columns([("c_A", "1"), ("c_a", "2")])
    )
    joined_df = join_aggregates(
        spark.range(2).selectExpr("id", "5 AS own"), [aggregates_df], "id"
    )
    assert list(get_feature_names(joined_df).values()) == ["id", "own", "c_A", "c_a"]
    assert_same_rows(joined_df, [(0, 5, 1, 2), (1, 5, None, None)])
