"""Tests for model blending against brute-force NumPy reference implementations."""

import json
from itertools import product

import numpy as np
import pytest

from riskloom.operators.blending import align_scores, correlate_models
from riskloom.plans.blending import (
    MODELS,
    blend_normalized,
    blend_predictions,
    blend_weight_search,
    stacked_blend,
)
from riskloom.sources.schemas import get_schema_ddl
from riskloom.storage import create_small_df
from tests.helpers import (
    assert_same_rows,
    query_duckdb_rows,
    largest_partition_share,
    pairwise_auc,
    get_physical_plan,
    read_csv_parts,
)
from tests.odd_tables import write_table


def complete_scores(data_dir, table):
    """Return the maximum score per model for each applicant scored by every model."""
    columns = ", ".join(
        f"max(score) FILTER (model_name = '{model}')" for model in MODELS
    )
    sql = f"SELECT sk_id_curr, {columns} FROM {table} WHERE NOT isnan(score) GROUP BY 1"
    return {
        row[0]: row[1:] for row in query_duckdb_rows(data_dir, sql) if None not in row
    }


def validation_arrays(data_dir):
    labels = dict(
        query_duckdb_rows(data_dir, "SELECT sk_id_curr, target FROM application_train")
    )
    scores = complete_scores(data_dir, "holdout_scores")
    labelled_ids = [
        applicant for applicant in scores if labels.get(applicant) is not None
    ]
    return np.array([scores[key] for key in labelled_ids]), np.array(
        [labels[key] for key in labelled_ids]
    )


def test_skewed_id_is_spread_across_partitions_and_yields_exact_cross_product(
    spark, at_scale
):
    scores_by_model = {
        "a": [0.5, 0.5, None],
        "b": [n / 2 for n in range(15_000)] * 2,
        "c": [1.0],
    }
    rows = [
        (7, model, score)
        for model, scores in scores_by_model.items()
        for score in scores
    ]
    rows += [
        (8, "a", 0.1),
        (8, "b", 0.2),
        (8, "c", 0.3),
        (9, "a", 0.1),
        (None, "a", 0.1),
    ]
    aligned_df = align_scores(
        create_small_df(spark, rows, get_schema_ddl("model_scores")),
        "sk_id_curr",
        list(scores_by_model),
    )
    expected = [
        (7, *combination) for combination in product(*scores_by_model.values())
    ] + [(8, 0.1, 0.2, 0.3)]
    assert_same_rows(aligned_df, expected)
    assert largest_partition_share(aligned_df) < 0.5


def test_blend_overwrites_previous_output_and_reports_rejected_rows(
    spark, odd, tmp_path
):
    blend_predictions(spark, odd, str(tmp_path))
    rows = [
        {"sk_id_curr": key, "model_name": m, "score": 1.0}
        for m in MODELS
        for key in (1, None)
    ]
    write_table(tmp_path / "data", "model_scores", rows)
    blend_predictions(spark, str(tmp_path / "data"), str(tmp_path))

    header, ((applicant, target),) = read_csv_parts(tmp_path / "blend")
    assert header == ["SK_ID_CURR", "target"]
    assert (applicant, float(target)) == ("1", pytest.approx(1.17))
    assert (
        json.loads((tmp_path / "blend_report.json").read_text())["rejected_rows"] == 7
    )


def test_normalized_blend_csv_matches_returned_rows(spark, odd, tmp_path):
    blend_df = blend_normalized(spark, odd, str(tmp_path))
    header, records = read_csv_parts(tmp_path / "normalized_blend")
    assert header == ["SK_ID_CURR", "target"]
    assert_same_rows(
        blend_df.drop("model_count"), [(int(key), float(x)) for key, x in records]
    )


def test_weight_search_matches_brute_force(spark, data_dir):
    scores, labels = validation_arrays(data_dir)
    score_sum, selected, expected = np.zeros(len(labels)), [], []
    for step in range(1, 11):
        aucs = [pairwise_auc(labels, score_sum + column) for column in scores.T]
        selected.append(int(np.argmax(aucs)))
        score_sum = score_sum + scores[:, selected[-1]]
        expected.append(
            (step, MODELS[selected[-1]], max(aucs), selected.count(selected[-1]))
        )
    assert_same_rows(blend_weight_search(spark, data_dir), expected)


def test_stacker_matches_newtons_method_solution(spark, data_dir, tmp_path):
    scores, labels = validation_arrays(data_dir)
    design_matrix = np.column_stack([np.ones(len(labels)), scores])
    ridge, weights = np.diag([0] + [0.001] * 7), np.zeros(8)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (p - labels) / len(labels) + ridge @ weights
        hessian = design_matrix.T * (p * (1 - p)) @ design_matrix / len(labels) + ridge
        weights -= np.linalg.solve(hessian, gradient)

    expected = [
        (applicant, float(1 / (1 + np.exp(-weights @ [1, *row]))))
        for applicant, row in complete_scores(data_dir, "model_scores").items()
    ]
    assert_same_rows(stacked_blend(spark, data_dir, str(tmp_path)), expected)
    report = json.loads((tmp_path / "stacker.json").read_text())
    fitted_weights = [report["intercept"], *report["coefficients"].values()]
    assert fitted_weights == pytest.approx(weights, abs=1e-5)


@pytest.mark.parametrize("job", [blend_weight_search, stacked_blend])
def test_single_class_labels_produce_empty_result(spark, tmp_path, job):
    scores = [{"sk_id_curr": 1, "model_name": model, "score": 0.5} for model in MODELS]
    write_table(tmp_path, "application_train", [{"sk_id_curr": 1, "target": 0}])
    write_table(tmp_path, "holdout_scores", scores)
    write_table(tmp_path, "model_scores", scores)
    assert job(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "rows", [[], [(1, "m1", 0.5)], [(1, "m1", 0.5), (2, "m2", 0.5)]]
)
def test_correlation_skips_models_without_common_ids(spark, rows):
    scores_df = create_small_df(spark, rows, get_schema_ddl("model_scores"))
    assert correlate_models(scores_df, "sk_id_curr").count() == 0


def test_model_correlation_runs_without_python_workers(spark):
    rows = [(n, "m1", n / 4) for n in range(4)] + [
        (n, "m2", 1 - n / 4) for n in range(3)
    ]
    rows += [(0, "m3", 0.1), (1, "m3", 0.1), (1, "m3", 0.0), (2, "m3", None)]
    correlations_df = correlate_models(
        create_small_df(spark, rows, get_schema_ddl("model_scores")), "sk_id_curr"
    )
    constant_model_pairs = [("m1", "m3", 2, None, 0.125), ("m2", "m3", 2, None, 0.775)]
    assert_same_rows(
        correlations_df, [("m1", "m2", 3, -1.0, 0.5), *constant_model_pairs]
    )
    assert "Arrow" not in get_physical_plan(correlations_df)


def test_duplicate_scores_for_one_id_are_spread_across_partitions(spark, at_scale):
    scores_df = create_small_df(
        spark, [(7, model, 0.5) for model in MODELS] * 6, get_schema_ddl("model_scores")
    )
    aligned_df = align_scores(scores_df.coalesce(1), "sk_id_curr", MODELS)
    assert aligned_df.count() == 6**7
    assert largest_partition_share(aligned_df) <= 0.5


def test_non_skewed_ids_are_aligned_without_a_join(spark, supplied, at_scale):
    scores_df = spark.read.parquet(f"{supplied}/model_scores.parquet")
    plan = get_physical_plan(align_scores(scores_df, "sk_id_curr", MODELS))
    assert "Join" not in plan and plan.count("Scan") == 1
