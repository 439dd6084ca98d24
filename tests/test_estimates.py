"""Tests that approximate jobs stay within their error bounds and correlations match pandas."""

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.correlation import correlate_columns
from riskloom.operators.sketches import (
    RANK_ERROR,
    approx_percentiles,
    estimate_distinct,
)
from riskloom.plans.profiles import (
    approx_distinct_counts,
    approx_income_median,
    approx_payment_quantiles,
)
from tests.helpers import assert_same_rows, query_duckdb_rows, settings

MEASURES = {
    "amt_instalment": "amt_instalment",
    "amt_payment": "amt_payment",
    "payment_diff": "amt_instalment - amt_payment",
    "days_late": "days_entry_payment - days_instalment",
}


def test_approximate_medians_are_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT organization_type, list(amt_income_total) FILTER (NOT isnan(amt_income_total))
        FROM (FROM application_train UNION ALL BY NAME FROM application_test)
        WHERE code_gender IS DISTINCT FROM 'XNA' AND organization_type IS NOT NULL GROUP BY 1"""
    incomes = {
        name: np.array(values or [])
        for name, values in query_duckdb_rows(data_dir, sql)
    }
    rows = approx_income_median(spark, data_dir).collect()
    assert {row[0]: row.incomes for row in rows} == {
        name: len(x) for name, x in incomes.items()
    }
    for name, count, median in rows:
        if count:
            assert (
                min(np.mean(incomes[name] <= median), np.mean(incomes[name] >= median))
                >= 0.495
            )
        else:
            assert median is None


def test_payment_percentile_rank_error_is_within_a_tenth_of_a_percent(spark, data_dir):
    rows = sorted(approx_payment_quantiles(spark, data_dir).collect())
    for name, expression in MEASURES.items():
        sql = f"SELECT {expression} AS x FROM installments_payments WHERE NOT isnan(x)"
        values = np.array(query_duckdb_rows(data_dir, sql))
        measure_rows = [row for row in rows if row.measure_name == name]
        assert [row.percentile_no for row in measure_rows] == list(range(1, 100))
        assert np.all(np.diff([row.quantile_value for row in measure_rows]) >= 0)
        for _, percentile, count, quantile in measure_rows:
            assert count == len(values)
            assert 100 * np.mean(values <= quantile) >= percentile - 0.1
            assert 100 * np.mean(values < quantile) <= percentile + 0.1


def test_percentiles_are_within_rank_error_across_disjoint_partitions(spark):
    df = spark.range(0, 1_000_000, numPartitions=150).where("id < 200000 OR id % 8 = 0")
    values = np.array([x for x in range(1_000_000) if x < 200_000 or x % 8 == 0])
    for _, percentile, count, quantile in approx_percentiles(df, ["id"]).collect():
        assert count == len(values)
        assert np.mean(values <= quantile) == pytest.approx(
            percentile / 100, abs=RANK_ERROR
        )


def test_all_nan_measure_returns_null_percentiles(spark):
    percentiles_df = approx_percentiles(
        spark.range(3).selectExpr("double('NaN') AS x"), ["x"]
    )
    assert_same_rows(
        percentiles_df, [("x", percentile, 0, None) for percentile in range(1, 100)]
    )


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    rows = approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 65
    for table, column, count, estimate in rows:
        sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        ((expected_count, expected_distinct),) = query_duckdb_rows(data_dir, sql)
        assert count == expected_count
        assert estimate == pytest.approx(expected_distinct, rel=0.05)


def test_distinct_estimates_handle_high_cardinality_empty_strings_and_nulls(spark):
    df = spark.range(2_000_000).selectExpr("id", "'' AS empty", "string(NULL) AS unset")
    estimates = {row[0]: row[2] for row in estimate_distinct(df, df.columns).collect()}
    assert estimates == {
        "id": pytest.approx(2_000_000, rel=0.02),
        "empty": 1,
        "unset": 0,
    }


def test_correlations_match_pandas_across_batches_and_partitions(spark):
    rng = np.random.default_rng(6)
    pdf = pd.DataFrame(rng.normal(size=(900, 4)), columns=list("abcd"))
    pdf["b"] = 1e6 + pdf["a"] + pdf["b"]
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf["e"] = np.where(pdf["a"].isna(), pdf["c"], 0.1)
    pdf["f"] = np.nan

    expected = []
    for left, right in [(x, y) for x in pdf for y in pdf if x < y]:
        pair_pdf = pdf[[left, right]].dropna()
        if len(pair_pdf):
            r = (
                float(pair_pdf[left].corr(pair_pdf[right]))
                if pair_pdf.nunique().min() > 1
                else None
            )
            mean_abs_diff = float((pair_pdf[left] - pair_pdf[right]).abs().mean())
            expected.append((left, right, len(pair_pdf), r, mean_abs_diff))
    assert ("a", "e", None) in [(row[0], row[1], row[3]) for row in expected]

    df = spark.createDataFrame(pdf).repartition(4)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        assert_same_rows(correlate_columns(df, list(pdf)), expected)
