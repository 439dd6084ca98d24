"""Test score calibration, feature drift and categorical encoding options."""

import math
import random
import shutil
from collections import defaultdict

import numpy as np
import pytest

from riskloom.models.boosting import BoostingSettings
from riskloom.operators.drift import stability_index
from riskloom.plans.blending import MODELS, score_calibration
from riskloom.plans.categories import stage_encoding_options
from riskloom.plans.loading import bureau_delivery_upsert
from riskloom.plans.profiles import feature_drift_report
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, query_duckdb_rows
from tests.odd_tables import write_table

TINY_MODEL_SETTINGS = BoostingSettings(max_trees=2, min_leaf_rows=5)


def test_isotonic_calibration_pools_decreasing_rates_and_interpolates(spark, tmp_path):
    def write_scores(table_name, scores):
        pairs = [(key, model) for key in range(len(scores)) for model in MODELS]
        rows = [
            {"sk_id_curr": k, "model_name": m, "score": scores[k]} for k, m in pairs
        ]
        write_table(tmp_path, table_name, rows)

    labels = [
        {"sk_id_curr": key, "target": target}
        for key, target in enumerate([0, 1, 0, 0, 1])
    ]
    write_table(tmp_path, "application_train", labels)
    write_scores("holdout_scores", [0.1, 0.2, 0.2, 0.4, 0.6])
    write_scores("model_scores", [0.0, 0.15, 0.3, 0.5, 0.9])
    calibrated_df = score_calibration(spark, str(tmp_path)).drop("blend")
    assert_same_rows(calibrated_df, enumerate([0.0, 1 / 6, 1 / 3, 2 / 3, 1.0]))


def test_population_stability_index_matches_reference_calculation(spark):
    rng = random.Random(1)
    rows = [
        (
            n < 97,
            rng.gauss(n / 99, 1),
            rng.choice([None, 1.0, 1.0, 2.0, math.inf]),
            None,
        )
        for n in range(150)
    ]
    expected = []
    for col_index, name in enumerate("abc", start=1):
        populations = [
            [row[col_index] for row in rows if row[0] == is_baseline]
            for is_baseline in (True, False)
        ]
        finite_values = sorted(
            x for x in populations[0] if x is not None and math.isfinite(x)
        )
        bin_edges = {
            finite_values[math.ceil(k * len(finite_values) / 10) - 1]
            for k in range(1, 10)
            if finite_values
        }
        num_bins = len(bin_edges) + 2
        bin_indices = [
            [0 if x is None else 1 + sum(x > e for e in bin_edges) for x in values]
            for values in populations
        ]
        p, q = (
            (np.bincount(b, minlength=num_bins) + 0.5) / (len(b) + num_bins / 2)
            for b in bin_indices
        )
        psi = float(((q - p) * np.log(q / p)).sum())
        expected.append((name, num_bins, *(b.count(0) for b in bin_indices), psi))
    df = create_small_df(spark, rows, "old boolean, a double, b double, c double")
    assert_same_rows(stability_index(df, ["a", "b", "c"], "old"), expected)


def test_drift_report_covers_every_feature(spark, odd):
    rows = feature_drift_report(spark, odd).collect()
    assert len({row.feature_name for row in rows}) == len(rows) > 268
    assert all(2 <= row.bin_count <= 11 and row.stability_index >= 0 for row in rows)


def test_encoding_options_control_one_hot_columns(spark, supplied):
    features_by_source = defaultdict(set)
    for row in stage_encoding_options(spark, supplied).collect():
        features_by_source[row.source_name].add(row.feature_name)
    sql = "SELECT DISTINCT status FROM bureau_balance WHERE status <> 'nan' ORDER BY 1 OFFSET 1"
    status_features = {
        f"buro_status_{status}_mean_mean"
        for (status,) in query_duckdb_rows(supplied, sql)
    }
    assert features_by_source["bureau_balance"] == status_features
    assert "name_contract_type_nan" in features_by_source["application"]
    assert features_by_source["bureau"] and not any(
        name.endswith("_nan_mean") for name in features_by_source["bureau"]
    )
