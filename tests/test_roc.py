"""Test exact and approximate ROC AUC against a pairwise reference implementation."""

import math
import random

import pytest

from riskloom.operators.roc import approx_roc_auc, auc_per_column, roc_auc
from riskloom.plans.evaluation import approx_auc, auc_pooled
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, pairwise_auc, get_physical_plan

pytestmark = pytest.mark.usefixtures("at_scale")

SCORE_GENERATORS = {
    "smooth": lambda rng, label: rng.gauss(label, 1),
    "tied": lambda rng, label: float(rng.random() < 0.2 + 0.3 * label),
    "narrow": lambda rng, label: 0.5 + 1e-12 * rng.gauss(label, 1),
    "skewed": lambda rng, label: -math.exp(40 * rng.gauss(-label, 1)),
    "constant": lambda rng, label: 3.0,
    "perfect": lambda rng, label: label + rng.random() / 2,
}


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(5)
    labels = [int(rng.random() < 0.05) for _ in range(30_000)]
    return {
        name: (labels, [generate_score(rng, label) for label in labels])
        for name, generate_score in SCORE_GENERATORS.items()
    }


def score_table(spark, samples):
    rows = [(name, *pair) for name, sample in samples.items() for pair in zip(*sample)]
    return create_small_df(
        spark, rows, "model string, label int, score double"
    ).repartition(5)


def test_auc_counts_ties_as_half_and_skips_missing_values(spark):
    rows = [(0, 0.1), (0, 0.4), (0, 0.8), (1, 0.4), (1, 0.8), (1, 0.9)]
    rows += [(1, None), (0, math.nan), (None, 0.5)]
    df = create_small_df(spark, rows, "label int, score double")
    assert_same_rows(roc_auc(df, "label", "score"), [(3, 3, 7 / 9)])


def test_exact_auc_matches_pairwise_auc(spark, samples):
    auc_df = roc_auc(score_table(spark, samples), "label", "score", ["model"])
    expected = [(name, pairwise_auc(*sample)) for name, sample in samples.items()]
    assert_same_rows(auc_df.select("model", "auc"), expected)


def test_exact_auc_reuses_exchange_and_avoids_range_partitioning(spark):
    df = spark.range(10_000).selectExpr(
        "id % 3 AS model", "id % 2 AS label", "sin(id) AS score"
    )
    auc_df = roc_auc(df, "label", "score", ["model"])
    auc_df.collect()
    plan = get_physical_plan(auc_df)
    assert "ReusedExchange" in plan and "rangepartitioning" not in plan


def test_approx_auc_bounds_contain_exact_auc(spark, samples):
    for row in approx_roc_auc(
        score_table(spark, samples), "label", "score", ["model"]
    ).collect():
        labels, scores = samples[row.model]
        assert (row.positives, row.negatives) == (sum(labels), labels.count(0))
        assert row.auc_low <= pairwise_auc(labels, scores) <= row.auc_high
        assert row.auc_low <= row.auc <= row.auc_high <= row.auc_low + 0.01


def test_approx_auc_job_matches_exact_job_within_tolerance(spark, data_dir):
    exact_rows = sorted(auc_pooled(spark, data_dir).collect())
    for approx_row, exact_row in zip(
        sorted(approx_auc(spark, data_dir).collect()), exact_rows, strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row.auc_low <= exact_row.pooled_auc <= approx_row.auc_high
        assert approx_row.auc == pytest.approx(exact_row.pooled_auc, abs=0.005)


def test_auc_is_null_for_single_class_or_empty_input(spark):
    df = create_small_df(
        spark, [(1, 0.2, None), (1, 0.3, None)], "label int, a double, b double"
    )
    assert_same_rows(approx_roc_auc(df, "label", "a"), [(2, 0, None, None, None)])
    expected = [("a", 2, 0, None), ("b", 0, 0, None)]
    assert_same_rows(auc_per_column(df, "label", ["a", "b"]), expected)
    assert_same_rows(auc_per_column(df.limit(0), "label", ["a"]), [("a", 0, 0, None)])
