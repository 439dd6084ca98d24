"""Test column expressions against hand-computed results and pandas."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql.functions import col, transform

from riskloom.functions.arithmetic import (
    difference,
    positive_part,
    ratio,
    smoothed_ratio,
    weighted_mean,
    weighted_sum,
)
from riskloom.functions.csv_fields import (
    has_field_types,
    is_number,
    split_fields,
    unless_null_spelling,
)
from riskloom.functions.lookups import value_at, index_of
from riskloom.functions.missing import finite_or_null, null_if_sentinel
from riskloom.functions.names import (
    resolve_feature_columns,
    get_feature_names,
    build_feature_columns,
)
from riskloom.functions.rowwise import (
    row_kurtosis,
    row_mean,
    row_product,
    row_std,
    row_sum,
)
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, get_physical_plan
from tests.odd_tables import EDGE_CASE_CATEGORIES

INF, NAN = math.inf, math.nan


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


def test_ratio_preserves_infinities_and_returns_null_when_undefined(spark):
    pairs = [(1, 4), (3, 0), (-3, 0), (0, 0), (None, 0), (NAN, 0), (1, NAN), (INF, INF)]
    results = evaluate(spark, "a double, b double", pairs, ratio("a", "b"))
    assert results == [0.25, INF, -INF, None, None, None, None, None]


def test_smoothed_ratio_handles_minus_one_denominator_and_avoids_overflow(spark):
    pairs = [(6, 2), (6, -1), (0, 2**63 - 1)]
    assert evaluate(spark, "a bigint, b bigint", pairs, smoothed_ratio("a", "b")) == [
        2,
        INF,
        0,
    ]


def test_missing_payment_day_counts_as_zero_days_late(spark):
    days = [(-25, -30), (-70, -60), (None, -90), (NAN, -90)]
    days_late = positive_part(difference("paid", "due"))
    assert evaluate(spark, "paid double, due double", days, days_late) == [5, 0, 0, 0]


def test_only_sentinel_and_non_finite_values_become_null(spark):
    values = [(-100,), (365243,), (INF,), (-INF,), (NAN,), (None,)]
    cleaned = finite_or_null(null_if_sentinel("x", 365243))
    assert evaluate(spark, "x double", values, cleaned) == [
        -100,
        None,
        None,
        None,
        None,
        None,
    ]


def test_weighted_sum_propagates_nulls_and_weighted_mean_skips_them(spark):
    weights = {"a": 0.5, "b": 1.5}
    rows = [(1, 1), (2, None), (NAN, None)]
    assert evaluate(spark, "a double, b double", rows, weighted_sum(weights)) == [
        2,
        None,
        None,
    ]
    assert evaluate(spark, "a double, b double", rows, weighted_mean(weights)) == [
        1,
        2,
        None,
    ]


def test_row_statistics_match_pandas(spark):
    rng, columns = random.Random(1), list("abcdef")
    rows = [
        [rng.choice([None, NAN, 1.0, rng.uniform(-9, 9)]) for _ in columns]
        for _ in range(300)
    ]
    rows += [[0.1] * 6, [None] * 6]
    pandas_df = pd.DataFrame(rows, dtype=float)
    expected = pd.concat(
        [pandas_df.prod(axis=1, skipna=False)]
        + [
            getattr(pandas_df, statistic)(axis=1)
            for statistic in ("sum", "mean", "std", "kurt")
        ],
        axis=1,
    )
    schema = ", ".join(["n bigint", *(f"{column} double" for column in columns)])
    df = create_small_df(spark, [(n, *row) for n, row in enumerate(rows)], schema)
    statistics = (row_product, row_sum, row_mean, row_std, row_kurtosis)
    assert_same_rows(
        df.select("n", *(statistic(columns) for statistic in statistics)),
        expected.astype(object).where(expected.notna(), None).itertuples(),
    )


def test_kurtosis_of_twenty_flags_peaks_when_one_flag_is_set(spark):
    flags = [f"f{n}" for n in range(20)]
    rows = [[1] * num_ones + [0] * (20 - num_ones) for num_ones in (0, 1, 2)]
    results = evaluate(
        spark, ", ".join(f"{flag} int" for flag in flags), rows, row_kurtosis(flags)
    )
    assert results == pytest.approx([0, 20, 7.037037])


def test_lookups_preserve_edge_case_strings_and_are_constant_folded(spark):
    categories = [category for category in EDGE_CASE_CATEGORIES if category is not None]
    df = create_small_df(
        spark, [(text,) for text in [*categories, "unseen", None]], "text string"
    )
    index = index_of(col("text"), categories)
    result_df = df.repartition(2).select(index, value_at(categories, index))
    assert_same_rows(result_df, [*enumerate(categories), (-1, None), (-1, None)])
    assert "from_json" not in get_physical_plan(result_df.toDF("place", "text"))


def test_case_sensitive_feature_names_round_trip_through_parquet(spark, tmp_path):
    names = [
        "x_Shop",
        "x_shop",
        "x_SHOP",
        "x_shop~2",
        "x_İ",
        "x_i",
        "a.`b`",
        "${spark.master}",
    ]
    spark.range(1).select(
        *build_feature_columns((name, str(n)) for n, name in enumerate(names))
    ).write.parquet(str(tmp_path / "wide"))
    loaded_df = spark.read.parquet(str(tmp_path / "wide"))
    assert list(get_feature_names(loaded_df).values()) == names
    assert loaded_df.first()[resolve_feature_columns(loaded_df, ["x_SHOP"])[0]] == 2


def test_rejects_duplicate_feature_names(spark):
    with pytest.raises(ValueError, match="Two features"):
        build_feature_columns([("a_b", "1")], beside=["a_b"])


# These CSV lines are synthetic, and most are intentionally malformed.
@pytest.mark.parametrize(
    ("line", "fields"),
    [
        ("a,, b ,NA,XNA", ["a", None, " b ", None, "XNA"]),
        ('"a,b","c""d","",","', ["a,b", 'c"d', None, ","]),
        ('"""","null",', ['"', None, None]),
        ('"open,1', None),
        ('a"b,1', None),
        ('"a" ,1', None),
        ('"a"\n', None),
    ],
)
def test_split_fields_requires_valid_quoting(spark, line, fields):
    parsed_fields = transform(split_fields(col("line")), unless_null_spelling)
    assert evaluate(spark, "line string", [(line,)], parsed_fields) == [fields]


def test_is_number_accepts_only_strict_numeric_literals(spark):
    rows = [
        (text,)
        for text in ["+7", "1.", ".5e1", "9" * 19, " 7", "1d", "1e999", "inf", "١"]
    ]
    bigint_results = evaluate(
        spark, "text string", rows, is_number(col("text"), "bigint")
    )
    double_results = evaluate(
        spark, "text string", rows, is_number(col("text"), "double")
    )
    assert bigint_results == [True] + [False] * 8
    assert double_results == [True] * 4 + [False] * 5


def test_field_type_validation_allows_quoted_or_missing_fields(spark):
    valid_lines = ["1,a,2.5", '"1","a,b","2e3"', "NA,,", '1,a,"N/A"', "1", "1,"]
    invalid_lines = ["1.5,a,2", "1,a,2,", "1,a, 2", '1,a,"2', "1,a,2\n", "9" * 19]
    is_valid = has_field_types(col("line"), ["bigint", "string", "double"])
    results = evaluate(
        spark,
        "line string",
        [(line,) for line in valid_lines + invalid_lines],
        is_valid,
    )
    assert results == [True] * len(valid_lines) + [False] * len(invalid_lines)
