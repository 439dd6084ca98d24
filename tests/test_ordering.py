"""Test row numbers, running totals, medians and folds with groups spanning several range buckets."""

import math
import random
import statistics
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from riskloom.operators.folds import build_imputed_splits, hash_fold, with_shuffled_fold
from riskloom.operators.ordering import (
    RANGE_BUCKET_COL,
    with_range_bucket,
    with_row_number,
    with_running_totals,
)
from riskloom.operators.quantiles import group_median, with_group_median
from riskloom.plans.evaluation import kfold_assign, stratified_kfold_assign
from riskloom.storage import create_small_df
from tests.helpers import LABELLED_SQL, assert_same_rows, query_duckdb_rows

pytestmark = pytest.mark.usefixtures("at_scale")


def skewed(spark):
    """Build 5,000 rows, most in a single group and some with a null group key."""
    group_expr = (
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN 'g' || id % 13 END AS g"
    )
    return spark.range(5000).selectExpr("id", group_expr, "pmod(hash(id), 3) AS x")


def sizes_differ_by_at_most_one(folds):
    sizes = [Counter(folds)[fold] for fold in range(1, 6)]
    return max(sizes) - min(sizes) <= 1


def test_skewed_group_is_split_into_balanced_range_buckets(spark):
    bucket_counts = (
        with_range_bucket(skewed(spark), ["g"], ["x", "id"])
        .groupBy(RANGE_BUCKET_COL)
        .count()
        .collect()
    )
    assert max(row["count"] for row in bucket_counts) < 5000 / 4


@pytest.mark.parametrize("by", [["g"], []])
def test_row_numbers_match_window_function(spark, by):
    order_cols = [desc("x"), col("id")]
    window = Window.partitionBy(*by)
    expected_df = skewed(spark).select(
        "*", row_number().over(window.orderBy(*order_cols)), count("*").over(window)
    )
    assert_same_rows(
        with_row_number(skewed(spark), order_cols, by), expected_df.collect()
    )


def test_running_totals_match_window_function(spark):
    window = Window.partitionBy("g")
    expected_df = skewed(spark).select(
        "*", F.sum("x").over(window.orderBy("id")) - col("x"), F.sum("x").over(window)
    )
    assert_same_rows(
        with_running_totals(skewed(spark), ["x"], ["id"], ["g"]), expected_df.collect()
    )


def test_group_medians_match_standard_library(spark):
    rng = random.Random(4)
    groups = {
        "even": [100.0, 200.0, None, math.nan],
        "tied": [1.0, 5.0, 5.0, 5.0],
        "none": [None],
        "huge": [1.5e308, 1.7e308, 1.7e308],
        "hot": [float(rng.randrange(900)) for _ in range(3000)],
        **{f"g{n}": [float(rng.randrange(5)) for _ in range(n)] for n in range(1, 30)},
    }
    expected = []
    for name, values in groups.items():
        valid_values = [
            value for value in values if value is not None and not math.isnan(value)
        ]
        median = statistics.median(valid_values) if valid_values else None
        num_below_median = sum(value < median for value in valid_values)
        expected.append(
            (name, len(values), len(valid_values), median, num_below_median)
        )
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        (None, 9.0)
    ]
    df = create_small_df(spark, rows, "g string, x double")
    assert_same_rows(group_median(df, "g", "x"), expected)


def test_group_median_is_added_to_each_row_and_is_null_for_null_keys(spark):
    df = create_small_df(
        spark, [("g", 100), ("g", 200), ("g", None), (None, 9)], "g string, x int"
    )
    medians_df = with_group_median(df, "g", "x", "m").select("m")
    assert_same_rows(medians_df, [(150.0,), (150.0,), (150.0,), (None,)])


def test_shuffled_folds_split_labelled_applicants_evenly(spark, data_dir):
    rows = kfold_assign(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], query_duckdb_rows(data_dir, LABELLED_SQL)
    )
    sizes = Counter(row.fold for row in rows)
    assert sizes == {
        fold: len(rows) // 5 + (fold <= len(rows) % 5) for fold in range(1, 6)
    }


def test_stratified_folds_preserve_class_distribution(spark, data_dir):
    rows = stratified_kfold_assign(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], query_duckdb_rows(data_dir, LABELLED_SQL)
    )
    for labels in ({0}, {1}, {0, 1}):
        assert sizes_differ_by_at_most_one(
            [row.fold for row in rows if row.target in labels]
        )


@pytest.mark.parametrize("job", [kfold_assign, stratified_kfold_assign])
def test_adjacent_ids_share_a_fold_at_chance_rate(spark, supplied, job):
    folds = [row.fold for row in sorted(job(spark, supplied).collect())]
    assert 0.15 <= statistics.mean(a == b for a, b in pairwise(folds)) <= 0.25


def test_folds_depend_on_seed_but_not_on_row_order_or_partitioning(spark):
    def collect_folds(df, seed):
        return sorted(with_shuffled_fold(df, "id", seed=seed).collect())

    df = spark.range(203)
    assert collect_folds(df, 1) == collect_folds(
        df.orderBy(desc("id")).repartition(5), 1
    )
    assert collect_folds(df, 1) != collect_folds(df, 2)


def test_stratification_allows_class_with_fewer_rows_than_folds(spark):
    df = spark.range(22).selectExpr("id", "int(id < 2) AS label")
    assignments = with_shuffled_fold(df, "id", stratify_by="label").collect()
    assert len({row.fold for row in assignments if row.label}) == 2


def test_hash_fold_rejects_single_fold(spark):
    with pytest.raises(ValueError, match="at least two folds"):
        hash_fold("id", folds=1)


def test_training_and_validation_splits_are_imputed_from_training_rows(spark):
    rows = [(1, 1, 2.0), (2, 1, None), (3, 2, 8.0), (4, 2, math.inf)]
    splits_df = build_imputed_splits(
        create_small_df(spark, rows, "id int, fold int, x double"), ["x"], folds=2
    )
    assert splits_df.count() == 8
    assert_same_rows(
        splits_df.filter("x_missing").select("fold", "role", "id", "x"),
        [
            (1, "validation", 2, 8.0),
            (1, "training", 4, 8.0),
            (2, "training", 2, 2.0),
            (2, "validation", 4, 2.0),
        ],
    )
