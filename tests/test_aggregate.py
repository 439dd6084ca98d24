"""Tests for single-pass and incremental declarative aggregations."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom.operators.aggregate import (
    AggregationBlock,
    join_child_aggregates,
    aggregate_by_key,
)
from riskloom.operators.encoding import one_hot_encode
from riskloom.operators.incremental import LAST_LOAD_COL, IncrementalAggregate
from riskloom.sources.keyed_table import KeyedTable
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, get_physical_plan

INF, NAN = math.inf, math.nan
ALL_STATISTICS = ("min", "max", "mean", "sum", "var", "std", "size", "nunique")
ALL_STATISTICS_BLOCK = AggregationBlock("p", {"x": ALL_STATISTICS}, count=True)


def history_table(spark, rows):
    return create_small_df(spark, rows, "key bigint, x double").repartition(3)


def random_rows(seed, edge_case_values=()):
    rng = random.Random(seed)
    keys = [None, *[1] * 30, *range(60)]
    return [
        (
            rng.choice(keys),
            rng.choice([None, NAN, 2.0, rng.uniform(-5, 5), *edge_case_values]),
        )
        for _ in range(300)
    ]


def test_statistics_match_pandas(spark):
    rows = random_rows(1)
    pdf = (
        pd.DataFrame(rows, columns=["key", "x"])
        .dropna(subset="key")
        .astype({"key": int})
    )
    expected = pdf.groupby("key")["x"].agg([*ALL_STATISTICS, len])
    assert_same_rows(
        aggregate_by_key(history_table(spark, rows), "key", ALL_STATISTICS_BLOCK),
        expected.astype(object).where(expected.notna(), None).itertuples(),
    )


def test_infinities_propagate_to_min_max_and_mean_but_variance_is_null(spark):
    rows = [(1, 0.5), (1, INF), (2, INF), (2, -INF), (3, INF), (3, INF)]
    block = AggregationBlock("", {"x": ("min", "max", "mean", "var")})
    agg_df = aggregate_by_key(history_table(spark, rows), "key", block)
    assert agg_df.columns == ["key", "x_min", "x_max", "x_mean", "x_var"]
    assert_same_rows(
        agg_df,
        [
            (1, 0.5, INF, INF, None),
            (2, -INF, INF, None, None),
            (3, INF, INF, INF, None),
        ],
    )


def test_constant_values_have_zero_variance_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr("1 AS key", "123456.7D AS x")
    assert (
        aggregate_by_key(df, "key", AggregationBlock("", {"x": ["var"]})).first().x_var
        == 0
    )


def test_distinguishes_missing_children_empty_segments_and_null_values(spark):
    parents = create_small_df(spark, [(1,), (2,), (3,)], "key bigint")
    children = [(1, "Closed", None), (1, "Sold", 50), (2, "Sold", 10), (2, None, 1)]
    children = create_small_df(spark, children, "key bigint, state string, debt double")
    closed_block = AggregationBlock(
        "closed", {"debt": ["sum"]}, where=col("state") == "Closed", count=True
    )
    agg_df = join_child_aggregates(
        parents,
        children,
        "key",
        AggregationBlock("all", {"debt": ["sum"]}),
        closed_block,
    )
    assert_same_rows(
        agg_df, [(1, 50.0, 0.0, 1), (2, 11.0, None, None), (3, None, None, None)]
    )


def test_segments_share_one_scan_and_one_shuffle(spark):
    df = spark.range(100).selectExpr("id % 7 AS key", "id AS x")
    blocks = [
        AggregationBlock(f"s{n}", {"x": ["mean"]}, where=col("x") > n) for n in range(3)
    ]
    plan = get_physical_plan(aggregate_by_key(df, "key", *blocks))
    assert (plan.count("Exchange"), plan.count("Range"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_category_shares_match_one_hot_means(spark):
    data = [(1, "a"), (1, "A"), (1, None), (1, "nan"), (2, "unseen")]
    data = create_small_df(spark, data, "key bigint, c string")
    vocabulary = {"c": ["A", "a", "nan"]}
    encoded_df, indicators = one_hot_encode(data, vocabulary)
    means_df = aggregate_by_key(
        encoded_df, "key", AggregationBlock("p", dict.fromkeys(indicators, ["mean"]))
    )
    shares_df = aggregate_by_key(data, "key", AggregationBlock("p", shares=vocabulary))
    assert shares_df.columns == means_df.columns
    assert_same_rows(shares_df, means_df.collect())
    assert_same_rows(shares_df, [(1, 0.25, 0.25, 0.5), (2, 0.0, 0.0, 0.0)])


def test_rejects_unknown_statistics_and_columns(spark):
    with pytest.raises(ValueError, match="Unknown statistic"):
        aggregate_by_key(
            history_table(spark, []), "key", AggregationBlock("", {"x": ["mode"]})
        )
    with pytest.raises(ValueError, match="No such columns"):
        aggregate_by_key(
            history_table(spark, []), "key", AggregationBlock("", {"y": ["min"]})
        )


def test_incremental_aggregate_matches_full_recompute(spark, tmp_path):
    loads = [
        random_rows(2),
        [],
        random_rows(3, [INF, -0.0, 0.0]),
        [(1, -INF), (99, 1e9 + 0.1)],
    ]
    aggregate = IncrementalAggregate(spark, str(tmp_path), "key", ALL_STATISTICS_BLOCK)
    for load_no, load in enumerate(loads, start=1):
        aggregate.apply(history_table(spark, load), load_no)
    aggregate.apply(history_table(spark, loads[0]), 1)

    assert aggregate.finished_loads() == [1, 2, 3, 4]
    expected_df = aggregate_by_key(
        history_table(spark, sum(loads, [])), "key", ALL_STATISTICS_BLOCK
    )
    assert aggregate.read().drop(LAST_LOAD_COL).columns == expected_df.columns
    assert_same_rows(aggregate.read().drop(LAST_LOAD_COL), expected_df.collect())
    assert_same_rows(
        aggregate.read().where(col(LAST_LOAD_COL) == 4).select("key"), [(1,), (99,)]
    )


def test_incremental_std_is_numerically_stable_for_large_values(spark, tmp_path):
    aggregate = IncrementalAggregate(
        spark, str(tmp_path), "key", AggregationBlock("", {"x": ["std"]})
    )
    aggregate.apply(history_table(spark, [(1, 1e9), (1, 1e9 + 1)]), 1)
    aggregate.apply(history_table(spark, [(1, 1e9 + 2)]), 2)
    assert aggregate.read().first().x_std == pytest.approx(1, abs=1e-9)


def test_retrying_interrupted_load_is_idempotent(spark, tmp_path, monkeypatch):
    first_df = history_table(spark, [(1, 1.0)])
    second_df = history_table(spark, [(1, 2.0), (2, 5.0)])
    aggregate = IncrementalAggregate(spark, str(tmp_path), "key", ALL_STATISTICS_BLOCK)
    aggregate.apply(first_df, 1)
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, changes, version):
        original_upsert(table, changes, version)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(KeyedTable, "upsert", upsert_then_fail)
        aggregate.apply(second_df, 2)

    resumed = IncrementalAggregate(spark, str(tmp_path), "key", ALL_STATISTICS_BLOCK)
    assert resumed.finished_loads() == [1]
    resumed.apply(second_df, 2)
    expected_df = aggregate_by_key(
        first_df.union(second_df), "key", ALL_STATISTICS_BLOCK
    )
    assert_same_rows(resumed.read().drop(LAST_LOAD_COL), expected_df.collect())
