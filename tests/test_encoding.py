"""Tests for vocabularies, one-hot encoding, label encoding and column selection."""

import pytest

from riskloom.functions.names import get_feature_names
from riskloom.operators.columns import (
    drop_columns,
    melt,
    filter_names_containing,
    rename_by_position,
)
from riskloom.operators.encoding import (
    MAX_LEVELS,
    EncodingOptions,
    apply_label_codes,
    build_code_table,
    collect_vocabularies,
    join_codes,
    fit_label_codes,
    learn_vocabulary,
    one_hot_encode,
    build_vocabulary_table,
)
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, get_physical_plan
from tests.odd_tables import EDGE_CASE_CATEGORIES


def category_table(spark, values):
    return create_small_df(spark, enumerate(values), "key bigint, c string")


@pytest.mark.parametrize(
    ("encoding", "names", "rows"),
    [
        (
            EncodingOptions(),
            ["c_a", "c_b", "c_nan"],
            [(0, 0, 1, 0), (1, 1, 0, 0), (2, 0, 0, 1)],
        ),
        (
            EncodingOptions(null_level=False),
            ["c_a", "c_b"],
            [(0, 0, 1), (1, 1, 0), (2, 0, 0)],
        ),
        (
            EncodingOptions(null_level=False, drop_first=True),
            ["c_b"],
            [(0, 1), (1, 0), (2, 0)],
        ),
    ],
)
def test_one_hot_respects_encoding_options(spark, encoding, names, rows):
    df = category_table(spark, ["b", "a", None])
    encoded_df, indicators = one_hot_encode(df, learn_vocabulary(df, encoding))
    assert indicators == names
    assert_same_rows(encoded_df, rows)


def test_null_level_is_always_appended_and_never_dropped(spark):
    options = EncodingOptions(drop_first=True)
    assert learn_vocabulary(category_table(spark, ["z", "a"]), options) == {
        "c": ["z", "nan"]
    }
    assert learn_vocabulary(category_table(spark, [None]), options) == {"c": ["nan"]}
    assert learn_vocabulary(category_table(spark, []), options) == {"c": ["nan"]}


def test_each_edge_case_level_gets_an_indicator_with_its_exact_name(spark):
    df = category_table(spark, EDGE_CASE_CATEGORIES)
    encoded_df, _ = one_hot_encode(df, learn_vocabulary(df))
    names = list(get_feature_names(encoded_df).values())[1:]
    for key, *indicators in encoded_df.collect():
        level = (
            "nan" if EDGE_CASE_CATEGORIES[key] is None else EDGE_CASE_CATEGORIES[key]
        )
        assert [name for name, is_set in zip(names, indicators) if is_set] == [
            f"c_{level}"
        ]


def test_one_hot_encodes_unseen_value_as_zeros_without_a_shuffle(spark):
    encoded_df, _ = one_hot_encode(
        spark.range(1).selectExpr("'new' || id AS c"), {"c": ["a", "nan"]}
    )
    assert_same_rows(encoded_df, [(0, 0)])
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_collect_vocabularies_rejects_too_many_levels(spark):
    names_df = spark.range(100).selectExpr("CAST(id AS STRING) AS name")
    with pytest.raises(ValueError, match="more than 50 category levels"):
        collect_vocabularies(
            build_vocabulary_table({"t": names_df}, {"t": EncodingOptions()}),
            max_levels=50,
        )


def test_one_hot_rejects_vocabulary_for_missing_column(spark):
    with pytest.raises(ValueError, match="No such text columns"):
        one_hot_encode(category_table(spark, ["a"]), {"other": ["a"]})


def test_label_codes_follow_first_occurrence_by_key_regardless_of_row_order(spark):
    df = category_table(spark, ["y", "x", None, "y"])
    codes = fit_label_codes(df.orderBy("c").repartition(3), ["c"], ["key"])
    assert_same_rows(apply_label_codes(df, codes), [(0, 0), (1, 1), (2, -1), (3, 0)])
    assert_same_rows(
        apply_label_codes(category_table(spark, ["new"]), codes), [(0, -1)]
    )


def test_label_encoding_uses_exact_matching_for_large_vocabularies(spark):
    values = [
        f"{prefix}{n}"
        for n in range(200, 0, -1)
        for prefix in ("a", "A", "é", "\uff5e", "😀")
    ]
    values += ["", 'say "no"']
    unseen = [None, " ", "a", "a1 ", "😀😀"]
    encoded_df = apply_label_codes(
        category_table(spark, values + unseen), {"c": values}
    )
    assert_same_rows(encoded_df, enumerate([*range(len(values)), *[-1] * len(unseen)]))


def test_code_table_supports_cardinality_above_collect_limit(spark, at_scale):
    cardinality = MAX_LEVELS + 10
    value_expr = f"CASE WHEN id < {cardinality} THEN string(-id) WHEN id % 2 = 0 THEN '-7' END AS c"
    df = spark.range(2 * cardinality).selectExpr("id AS code", value_expr)
    codes_df = build_code_table(df, ["c"], ["code"])
    encoded_df = join_codes(df, codes_df, ["c"])
    expected_expr = (
        f"CASE WHEN code < {cardinality} THEN code WHEN code % 2 = 0 THEN 7 ELSE -1 END"
    )
    assert encoded_df.columns == df.columns
    assert (
        encoded_df.count()
        == encoded_df.filter(f"c = {expected_expr}").count()
        == 2 * cardinality
    )
    assert_same_rows(
        join_codes(category_table(spark, ["new"]), codes_df, ["c"]), [(0, -1)]
    )


def test_drop_columns_is_case_sensitive_and_strict_by_default(spark):
    df = category_table(spark, ["a"])
    assert drop_columns(df, ["c", "c"]).columns == ["key"]
    assert drop_columns(df, ["C"], strict=False).columns == ["key", "c"]
    with pytest.raises(ValueError, match="No such columns"):
        drop_columns(df, ["C"])


def test_rename_by_position_requires_one_name_per_column(spark):
    with pytest.raises(ValueError, match="Expected 1 columns"):
        rename_by_position(category_table(spark, []), ["only"])


def test_melt_without_value_columns_returns_no_rows(spark):
    assert melt(category_table(spark, ["a"]), [], ["key"]).count() == 0


def test_filters_names_by_substring():
    names = ["flag_phone", "flag_document_2", "x_flag_y", "other"]
    assert filter_names_containing(names, "flag_", but_not=["flag_doc", "_flag_"]) == [
        "flag_phone"
    ]
