"""Test gradient-boosted trees on a synthetic feature matrix with a known signal."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from threading import Event

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import expr

from riskloom.models import examples as layout
from riskloom.models import validation as validating
from riskloom.models.boosting import BoostingSettings, TreeModel, fit_trees
from riskloom.models.examples import FoldPlan, prepare_examples
from riskloom.models.importance import (
    compute_fold_importances,
    compute_mean_importances,
    rank_features,
    get_top_feature_importances,
    describe_tree_nodes,
    write_ranking,
)
from riskloom.models.validation import build_auc_report, cross_validate, find_early_stop
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, pairwise_auc, read_csv_parts

SMALL_MODEL_SETTINGS = BoostingSettings(
    max_trees=4, max_leaves=8, min_leaf_rows=20, learning_rate=0.3
)
FEATURES = ("signal", "gap", "noise", "constant", "empty")


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a matrix where risk rises with high `signal` (possibly infinite) or missing `gap`."""
    rng, rows = random.Random(7), []
    for applicant_id in range(1600):
        signal = rng.choice([math.inf, -math.inf, *(rng.gauss(0, 1) for _ in range(8))])
        gap = rng.choice(
            [None, math.nan, -math.inf, *(rng.gauss(0, 1) for _ in range(7))]
        )
        risk = 0.03 + 0.4 * (signal > 0.7) + 0.4 * (gap is None or math.isnan(gap))
        target = int(rng.random() < risk) if applicant_id < 1500 else None
        rows.append((applicant_id, target, signal, gap, rng.random(), 1.0, None))
    feature_schema = ", ".join(f"{feature} double" for feature in FEATURES)
    return create_small_df(
        spark, rows, f"sk_id_curr bigint, target int, {feature_schema}"
    )


@pytest.fixture(scope="module")
def examples(matrix):
    return prepare_examples(matrix, FoldPlan(folds=3))


@pytest.fixture(scope="module")
def model(examples):
    return fit_trees(examples, SMALL_MODEL_SETTINGS)


@pytest.fixture(scope="module")
def validation(examples):
    return cross_validate(examples, SMALL_MODEL_SETTINGS, track_training=True)


def probabilities(model, matrix):
    return dict(model.score(matrix).collect())


@pytest.mark.parametrize(
    ("curve", "expected"),
    [
        ([0.5, 0.6, 0.7], (3, None)),
        ([0.5, 0.7, 0.7, 0.6, 0.9], (2, 4)),
        ([0.7, 0.6, 0.8, 0.7], (3, None)),
        ([None, None, None, None], (1, 3)),
    ],
)
def test_early_stopping_selects_first_best_iteration_within_patience(curve, expected):
    assert find_early_stop(curve, patience=2) == expected


def test_tree_depth_respects_max_leaves():
    depths = [BoostingSettings(max_leaves=leaves).depth for leaves in (8, 31, 34, 1000)]
    assert depths == [3, 4, 5, 8]


def test_features_exclude_ids_and_labels(examples):
    assert examples.features == list(FEATURES)


def test_out_of_fold_predictions_have_high_auc_and_are_calibrated(validation):
    rows = validation.scores().filter("target IS NOT NULL").collect()
    assert (
        pairwise_auc([row.target for row in rows], [row.probability for row in rows])
        > 0.8
    )
    num_defaults = sum(row.target for row in rows)
    assert sum(row.probability for row in rows) == pytest.approx(num_defaults, rel=0.15)


def test_labelled_rows_use_out_of_fold_scores_and_unlabelled_rows_use_fold_mean(
    validation, matrix
):
    scores_by_fold = {
        fold: probabilities(fit.model, matrix) for fold, fit in validation.fits.items()
    }
    rows = validation.scores().collect()
    assert len(rows) == 1600
    for applicant_id, target, fold, probability in rows:
        assert (fold is None) == (target is None)
        applicant_scores = [
            scores_by_fold[n][applicant_id] for n in scores_by_fold if fold in (n, None)
        ]
        assert probability == pytest.approx(
            sum(applicant_scores) / len(applicant_scores)
        )
    per_model_df = validation.scores_per_model().select(
        "sk_id_curr", "fold", "probability"
    )
    expected = [
        (key, fold, scores_by_fold[fold][key])
        for key in range(1500, 1600)
        for fold in scores_by_fold
    ]
    assert_same_rows(per_model_df, expected)


def test_validation_labels_do_not_leak_into_fold_model(examples, matrix):
    flipped_df = examples.rows.withColumn(
        "target", expr("IF(fold = 1, 1 - target, target)")
    )
    single_tree_settings = replace(SMALL_MODEL_SETTINGS, max_trees=1)
    variants = (
        replace(examples, rows=df, folds=[1]) for df in (examples.rows, flipped_df)
    )
    fits = [
        cross_validate(variant, single_tree_settings).fits[1] for variant in variants
    ]
    original_scores, flipped_scores = (probabilities(fit.model, matrix) for fit in fits)
    assert original_scores == pytest.approx(flipped_scores)


def test_auc_report_matches_pairwise_auc(validation):
    rows = validation.scores().filter("target IS NOT NULL").collect()
    expected = []
    for fold in range(4):
        labels, scores = zip(
            *((r.target, r.probability) for r in rows if fold in (0, r.fold))
        )
        expected.append(
            (fold, sum(labels), labels.count(0), pairwise_auc(labels, scores))
        )
    assert_same_rows(build_auc_report(validation.scores()), expected)


def test_learning_curves_match_auc_of_truncated_models(validation, examples, matrix):
    rows = examples.rows.drop("features").collect()
    fit = validation.fits[2]
    assert fit.model.trees.getNumTrees == fit.kept_trees
    assert fit.valid_auc[fit.kept_trees - 1] == max(fit.valid_auc)
    for num_trees in range(1, fit.kept_trees + 1):
        scores = probabilities(fit.model.cut(num_trees), matrix)
        for curve, is_validation in ((fit.valid_auc, True), (fit.train_auc, False)):
            split_rows = [
                row for row in rows if row.fold and (row.fold == 2) == is_validation
            ]
            auc = pairwise_auc(
                [row.target for row in split_rows],
                [scores[row[0]] for row in split_rows],
            )
            assert curve[num_trees - 1] == pytest.approx(auc)


def test_early_stopping_ends_training_before_max_trees(examples):
    fits = cross_validate(
        examples, replace(SMALL_MODEL_SETTINGS, max_trees=10_000, patience=2)
    ).fits
    assert list(fits) == [1, 2, 3]
    assert all(len(fit.valid_auc) == fit.kept_trees + 2 for fit in fits.values())


def test_settings_reject_zero_patience():
    with pytest.raises(ValueError, match="patience"):
        BoostingSettings(patience=0)


def test_truncated_model_matches_model_trained_with_fewer_trees(
    model, examples, matrix
):
    two_tree_model = fit_trees(examples, replace(SMALL_MODEL_SETTINGS, max_trees=2))
    assert probabilities(model.cut(2), matrix) == pytest.approx(
        probabilities(two_tree_model, matrix)
    )


def test_truncated_model_scores_match_after_save_and_load(
    spark, model, matrix, tmp_path
):
    assert not TreeModel.is_saved(spark, str(tmp_path))
    model.cut(3).save(spark, str(tmp_path))
    reloaded_model = TreeModel.load(spark, str(tmp_path))
    reordered_df = matrix.select(*reversed(matrix.columns))
    assert probabilities(reloaded_model, reordered_df) == probabilities(
        model.cut(3), matrix
    )


def test_traversing_exported_trees_reproduces_model_probabilities(
    spark, model, matrix, tmp_path
):
    model.cut(3).save(spark, str(tmp_path))
    children = defaultdict(list)
    for node in sorted(describe_tree_nodes(spark, str(tmp_path)).collect()):
        children[node.tree_no, node.parent_no].append(node)

    def traverse_tree(node, row, depth=0):
        assert node.node_depth == depth
        if node.leaf_value is not None:
            assert node.threshold is None and node.feature_name is None
            return node.leaf_value
        value = row[node.feature_name]
        limit = model.fills.limit
        is_missing = value is None or math.isnan(value)
        value = model.fills.missing if is_missing else max(-limit, min(value, limit))
        left, right = children[node.tree_no, node.node_no]
        return traverse_tree(left if value <= node.threshold else right, row, depth + 1)

    scores = probabilities(model.cut(3), matrix)
    for row in matrix.collect():
        log_odds = model.prior_log_odds + sum(
            traverse_tree(children[n, None][0], row) for n in (1, 2, 3)
        )
        assert scores[row.sk_id_curr] == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_importances_match_split_counts_of_retained_trees(spark, validation, tmp_path):
    rows = compute_fold_importances(
        spark, validation.save_models(str(tmp_path))
    ).collect()
    for fold, fit in validation.fits.items():
        fold_importances = {row.feature_name: row for row in rows if row.fold == fold}
        debug_string = fit.model.trees.toDebugString
        split_counts = {
            name: debug_string.count(f"If (feature {n} ")
            for n, name in enumerate(FEATURES)
        }
        assert {
            name: row.importance for name, row in fold_importances.items()
        } == split_counts
        assert sum(
            row.gain_share for row in fold_importances.values()
        ) == pytest.approx(1)
        assert (
            fold_importances["signal"].gain_share + fold_importances["gap"].gain_share
            > 0.8
        )
        assert (
            fold_importances["constant"][2:] == fold_importances["empty"][2:] == (0, 0)
        )


def test_rankings_break_ties_by_name_and_preserve_special_characters_in_csv(
    spark, tmp_path
):
    split_counts = {
        "b": (4, 2),
        'a, "é" ': (3, 3),
        "B": (6, 0),
        "unused": (0, 0),
        "top": (9, 0),
    }
    rows = [
        (name, fold, n)
        for name, counts in split_counts.items()
        for fold, n in enumerate(counts, 1)
    ]
    importances_df = create_small_df(
        spark, rows, "feature_name string, fold int, importance bigint"
    )
    expected_ranking = [
        ("top", 4.5),
        ("B", 3.0),
        ('a, "é" ', 3.0),
        ("b", 3.0),
        ("unused", 0.0),
    ]

    means_df = compute_mean_importances(importances_df)
    assert_same_rows(
        rank_features(means_df),
        [(*pair, n) for n, pair in enumerate(expected_ranking, 1)],
    )
    assert_same_rows(
        get_top_feature_importances(importances_df, 2),
        [
            ("top", 1, 9, 4.5, 1),
            ("top", 2, 0, 4.5, 1),
            ("B", 1, 6, 3.0, 2),
            ("B", 2, 0, 3.0, 2),
        ],
    )
    write_ranking(means_df, str(tmp_path / "ranking"))
    expected = [[name, str(mean)] for name, mean in expected_ranking]
    assert read_csv_parts(tmp_path / "ranking") == (["feature", "importance"], expected)


def test_training_succeeds_on_three_rows_of_single_class(matrix):
    single_class_df = matrix.filter("target = 0").limit(3)
    validation = cross_validate(
        prepare_examples(single_class_df, FoldPlan(stratified=True)),
        SMALL_MODEL_SETTINGS,
    )
    assert [fit.kept_trees for fit in validation.fits.values()] == [1] * 5
    assert all(0 < row.probability < 0.5 for row in validation.scores().collect())


def test_training_requires_labelled_rows(matrix):
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_trees(
            prepare_examples(matrix.filter("target IS NULL")), SMALL_MODEL_SETTINGS
        )


def test_model_is_independent_of_parallelism_and_input_partitioning(
    matrix, monkeypatch
):
    monkeypatch.setattr(layout, "_MIN_CELLS_PER_TASK", 1500)
    scores = []
    for num_cores in (2, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        fitted_model = fit_trees(
            prepare_examples(matrix.repartition(num_cores)), SMALL_MODEL_SETTINGS
        )
        assert fitted_model.training_partitions == 5
        scores.append(probabilities(fitted_model, matrix))
    assert scores[0] == pytest.approx(scores[1])


def test_auc_is_computed_once_per_tree(examples, monkeypatch):
    evaluated_trees = []
    original_auc_fn = validating._auc_after_trees

    def spy_auc_after_trees(leaves_df, leaf_values, tree_indices):
        evaluated_trees.extend(tree_indices)
        return original_auc_fn(leaves_df, leaf_values, tree_indices)

    monkeypatch.setattr(validating, "_auc_after_trees", spy_auc_after_trees)
    for _ in range(2):
        cross_validate(
            replace(examples, folds=[1]),
            replace(SMALL_MODEL_SETTINGS, max_trees=50, patience=1),
        )
    assert len(evaluated_trees) > 1 and evaluated_trees == list(
        range(len(evaluated_trees))
    )


def test_wide_training_data_is_not_over_partitioned(spark, monkeypatch):
    monkeypatch.setattr(layout, "_MIN_CELLS_PER_TASK", 1000)
    feature_exprs = (f"id * {n} AS input_{n}" for n in range(300))
    wide_df = spark.range(200).selectExpr(
        "id AS sk_id_curr", "int(id % 2) AS target", *feature_exprs
    )
    assert prepare_examples(wide_df).rows.rdd.getNumPartitions() == 3


@pytest.mark.parametrize("rows", [10**6, 10**7, 10**9])
def test_rows_per_training_task_stay_bounded_as_data_grows(rows):
    assert 250_000 <= rows / layout._task_count(rows, 340) <= 350_000


def test_final_model_trains_concurrently_with_folds_and_uses_their_tree_count(
    matrix, monkeypatch
):
    fit_started = Event()

    def spy_fit_trees(examples, settings):
        fit_started.set()
        return fit_trees(examples, settings)

    def stub_cross_validate(examples, settings):
        assert fit_started.wait(30)
        return validating.CrossValidation(
            examples, {1: validating.FoldFit(None, 3, [], [])}
        )

    monkeypatch.setattr(validating, "fit_trees", spy_fit_trees)
    monkeypatch.setattr(validating, "cross_validate", stub_cross_validate)
    reference_model = fit_trees(
        prepare_examples(matrix), replace(SMALL_MODEL_SETTINGS, max_trees=3)
    )
    for patience in (200, 1):
        fitted_model = validating.fit_with_cross_validation(
            matrix, replace(SMALL_MODEL_SETTINGS, patience=patience)
        )
        assert fitted_model.trees.getNumTrees == 3
        assert probabilities(fitted_model, matrix) == pytest.approx(
            probabilities(reference_model, matrix)
        )
