"""Tests for ordinal regression and the toxicity scoring built on it."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.jobs import score_document_toxicity, labels_to_severity_grades
from riskloom.llm.ordinal import fit_ordinal
from riskloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from riskloom.sources.tables import read_table
from riskloom.storage import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic toxic words, indexed by severity grade.
TOXIC_WORDS = ["", "grumph", "blargle", "zorkföul"]


def grade_table(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, grade int")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, f"{generate_text(n, 30, 300)} {TOXIC_WORDS[n % 4]}") for n in range(400)
    ] + [(400, None)]
    edge_case_labels = [(None, 3), (0, None), (3, 0), (3, 3), (400, 0), (999, 3)]
    labels_df = grade_table(spark, [(n, n % 4) for n in range(400)] + edge_case_labels)
    return fit_toxicity(documents(spark, docs, "grade", "id", "terms"), labels_df)


def test_ordinal_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    feature_matrix = rng.random((20_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=20_000)
    )
    features = np.nonzero(feature_matrix)[1]
    offsets = lengths_to_offsets(feature_matrix.sum(axis=1))
    fitted_model = fit_ordinal(features, offsets, grades, np.ones(20_000), 4, l1=0.3)
    assert fitted_model.weights == pytest.approx(weights, abs=0.1)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.1)
    assert fitted_model.probabilities(features, offsets).sum(axis=1) == pytest.approx(1)


def test_unseen_text_severity_matches_toxic_word_grade(spark, model):
    texts = [
        f"{generate_text(900 + n, 30, 300)} “{word.upper()}”!"
        for n, word in enumerate(TOXIC_WORDS)
    ]
    for row in score_toxicity(documents(spark, enumerate(texts)), model).collect():
        assert row.grade == row.doc_id
        assert row.severity == pytest.approx(row.doc_id, abs=0.2)


def test_classifies_held_out_documents(spark, supplied_large):
    docs_df = read_table(spark, supplied_large, "documents")
    grades_df = labels_to_severity_grades(read_table(spark, supplied_large, "labels"))
    fitted_model = fit_toxicity(docs_df, grades_df.filter("doc_id % 4 != 0"))
    assert drop_toxic(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), fitted_model
    ).count() == len(EDGE_CASE_TEXTS)
    scored_df = score_toxicity(docs_df, fitted_model)
    holdout_df = grades_df.filter("doc_id % 4 = 0").select(
        "doc_id", (col("grade") > 0).alias("toxic")
    )
    flagged_rate = avg((col("p_toxic") > 0.5).cast("int"))
    rates = dict(
        scored_df.join(holdout_df, "doc_id")
        .groupBy("toxic")
        .agg(flagged_rate)
        .collect()
    )
    assert rates[True] >= 0.85 and rates[False] <= 0.01
    assert (
        score_document_toxicity(spark, supplied_large).dropna().count()
        == docs_df.count()
    )


def test_filter_scans_full_text_and_keeps_non_toxic_edge_cases(spark, model):
    non_toxic_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (None, "fine")]
    docs_df = documents(
        spark,
        [*non_toxic_rows, (99, "so " * 400_000 + "blargle")],
        "p_toxic",
        "severity",
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(map(tuple, filtered_df.collect()), key=str) == sorted(
        ((*row, "extra", "extra") for row in non_toxic_rows), key=str
    )


def test_model_fitted_without_labels_scores_zero_severity(spark):
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS), "severity")
    empty_model = fit_toxicity(documents(spark, []), grade_table(spark, []))
    assert {row.severity for row in score_toxicity(docs_df, empty_model).collect()} == {
        0.0
    }
    assert score_toxicity(documents(spark, []), empty_model).collect() == []


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    loaded_model = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    docs_df = documents(spark, enumerate(TOXIC_WORDS)).orderBy("doc_id")
    assert (
        score_toxicity(docs_df, loaded_model).collect()
        == score_toxicity(docs_df, model).collect()
    )
