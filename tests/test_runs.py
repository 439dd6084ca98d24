"""Test pipeline runs and model jobs end to end, from source tables to written outputs."""

import json
import shutil
import statistics
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from riskloom.models.boosting import BoostingSettings
from riskloom.plans.catalog import get_expected_sql
from riskloom.plans.features import prune_feature_matrix
from riskloom.plans.steps import form_model
from tests.helpers import assert_same_rows, query_duckdb_rows, pairwise_auc

TINY_MODEL_SETTINGS = BoostingSettings(max_trees=2, min_leaf_rows=5)
SHORT_TRAINING_SETTINGS = BoostingSettings(max_trees=10)

UNLABELLED_APPLICANTS_SQL = """
    SELECT sk_id_curr, ext_source_2
    FROM (FROM application_train UNION ALL BY NAME FROM application_test)
    WHERE target IS NULL AND code_gender IS DISTINCT FROM 'XNA'"""


def model_inputs(data_dir):
    outcomes = query_duckdb_rows(data_dir, get_expected_sql(prune_feature_matrix))
    return sorted(name for name, _, outcome in outcomes if outcome == "input")


def assert_safer_ratings_get_lower_risk(data_dir, scores):
    ratings = query_duckdb_rows(
        data_dir, f"{UNLABELLED_APPLICANTS_SQL} AND NOT isnan(ext_source_2)"
    )
    pairs = [(rating, scores[key]) for key, rating in ratings if key in scores]
    assert statistics.correlation(*zip(*pairs)) < -0.2


def test_exported_trees_respect_size_limits_and_first_split_uses_external_rating(
    spark, supplied
):
    trees = sorted(
        form_model.form_model_trees(
            spark, supplied, settings=SHORT_TRAINING_SETTINGS
        ).collect()
    )
    assert [tree.tree_no for tree in trees] == list(range(1, len(trees) + 1))
    assert all(tree.leaves <= 34 and tree.depth <= 8 for tree in trees)
    assert trees[0].root_feature.startswith("ext_source")


def test_form_model_predicts_lower_risk_for_higher_ratings(spark, supplied):
    for job in (form_model.form_model_predictions, form_model.form_model_fold_average):
        assert_safer_ratings_get_lower_risk(
            supplied, dict(job(spark, supplied, SHORT_TRAINING_SETTINGS).collect())
        )


def test_form_model_best_iteration_auc_matches_out_of_fold_auc(spark, supplied):
    scores = form_model.form_model_out_of_fold(
        spark, supplied, SHORT_TRAINING_SETTINGS
    ).collect()
    for fold, _, auc in form_model.form_model_best_trees(
        spark, supplied, SHORT_TRAINING_SETTINGS
    ).collect():
        fold_predictions = [
            (row.target, row.probability) for row in scores if row.fold == fold
        ]
        assert auc == pytest.approx(pairwise_auc(*zip(*fold_predictions)))


def test_form_model_top_features_match_top_of_written_ranking(
    spark, supplied, settings=SHORT_TRAINING_SETTINGS
):
    ranking = form_model.form_model_written_ranking(
        spark, supplied, settings=SHORT_TRAINING_SETTINGS
    ).collect()
    top_features_df = form_model.form_model_top_features(
        spark, supplied, settings=SHORT_TRAINING_SETTINGS
    ).filter("fold = 1")
    expected = [(*row, rank_no) for rank_no, row in enumerate(ranking[:40], start=1)]
    assert_same_rows(
        top_features_df.select("feature_name", "mean_importance", "rank_no"), expected
    )
