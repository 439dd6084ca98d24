"""Tests for feature jobs' output tables, including columns they do not return, and query plans."""

import re

import pytest

from riskloom.features.matrix import build_matrix, fit_recipe
from riskloom.functions.names import get_feature_names
from riskloom.operators.columns import melt_features
from riskloom.operators.encoding import collect_vocabularies
from riskloom.plans import categories, features, profiles
from riskloom.plans.catalog import get_expected_sql
from riskloom.sources.tables import read_sources
from tests.helpers import (
    LABELLED_SQL,
    assert_same_rows,
    query_duckdb_rows,
    get_physical_plan,
)


@pytest.mark.parametrize(
    ("job", "table", "share_jobs"),
    [
        (
            features.bureau_features,
            "bureau_features",
            [categories.bureau_category_shares, categories.bureau_status_shares],
        ),
        (
            features.pos_cash_features,
            "pos_cash_balance_features",
            [categories.pos_status_shares],
        ),
    ],
)
def test_written_feature_table_includes_category_shares(
    spark, odd, tmp_path, job, table, share_jobs
):
    returned_columns = job(spark, odd, str(tmp_path)).columns
    shares_df = spark.read.parquet(str(tmp_path / table)).drop(*returned_columns[1:])
    expected = [
        row
        for share_job in share_jobs
        for row in query_duckdb_rows(odd, get_expected_sql(share_job))
    ]
    assert_same_rows(melt_features(shares_df, "sk_id_curr"), expected)


def test_written_matrix_non_null_counts_match_profile(spark, odd, tmp_path):
    features.feature_matrix(spark, odd, str(tmp_path))
    melted_df = melt_features(
        spark.read.parquet(str(tmp_path / "feature_matrix")), "sk_id_curr"
    )
    grouped_by_feature = melted_df.filter("feature_name != 'target'").groupBy(
        "feature_name"
    )
    profile = query_duckdb_rows(odd, get_expected_sql(profiles.feature_matrix_profile))
    expected = [(row[0], row[2] + row[3]) for row in profile]
    assert_same_rows(grouped_by_feature.agg({"feature_value": "count"}), expected)


def test_pruned_matrix_is_partitioned_into_training_and_scoring_splits(
    spark, odd, tmp_path
):
    report = features.prune_feature_matrix(spark, odd, str(tmp_path)).collect()
    retained_features = {
        row.feature_name for row in report if row.outcome in ("input", "reserved")
    }
    training_df, scoring_df = (
        spark.read.parquet(str(tmp_path / "pruned_matrix" / f"split={name}"))
        for name in ("training", "scoring")
    )
    assert (
        set(get_feature_names(training_df).values())
        == set(get_feature_names(scoring_df).values())
        == retained_features
    )
    assert_same_rows(
        training_df.select("sk_id_curr", "target"), query_duckdb_rows(odd, LABELLED_SQL)
    )
    assert scoring_df.select("target").distinct().collect() == [(None,)]


def test_strict_pruning_rejects_feature_name_with_wrong_case(spark, odd, tmp_path):
    with pytest.raises(ValueError, match="FLAG_EMAIL"):
        features.prune_feature_matrix(spark, odd, str(tmp_path), strict=True)
    assert not (tmp_path / "pruned_matrix").exists()


def test_stored_vocabulary_matches_refitted_vocabulary(spark, odd, tmp_path):
    categories.category_vocabulary(spark, odd, str(tmp_path))
    stored_vocabularies = collect_vocabularies(
        spark.read.parquet(str(tmp_path / "category_vocabulary"))
    )
    for source, vocabulary in fit_recipe(read_sources(spark, odd)).vocabularies.items():
        assert stored_vocabularies[source] == vocabulary


def test_matrix_scans_each_source_once_and_reuses_shuffles(spark, odd, at_scale):
    plan = get_physical_plan(build_matrix(read_sources(spark, odd)))
    assert plan.count("FileScan") == 8
    # One shuffle per stage, two to roll monthly balances up to credits, and one for the exact
    # distinct count.
    assert plan.count("Exchange") == 9


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd):
    plan = get_physical_plan(features.recent_payment_features(spark, odd))
    assert (
        "GreaterThanOrEqual(days_instalment,-730"
        in re.search("PushedFilters.*", plan).group()
    )
    assert "num_instalment_version" not in plan
