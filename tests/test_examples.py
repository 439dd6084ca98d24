"""Tests for the partitioning of training examples and its shuffle cost."""

import math
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from riskloom.models import examples as layout
from riskloom.models.examples import (
    FoldPlan,
    ImputationValues,
    build_feature_vector,
    prepare_examples,
)
from riskloom.storage import checkpointed, create_small_df
from tests.helpers import settings


@pytest.mark.parametrize("tasks", [3, 20])
def test_vectors_are_assigned_to_partitions_and_folds_in_one_shuffle(
    spark, at_scale, monkeypatch, capsys, tasks
):
    def explain_and_checkpoint(df):
        df.explain("formatted")
        return checkpointed(df)

    monkeypatch.setattr(layout, "checkpointed", explain_and_checkpoint)
    monkeypatch.setattr(layout, "_task_count", lambda rows, features: tasks)
    columns = (
        "id AS sk_id_curr",
        "IF(id < 250, int(id % 2), NULL) AS target",
        "id / 7 AS income",
    )
    matrix_df = spark.range(300).selectExpr(*columns)
    examples_df = prepare_examples(matrix_df, FoldPlan()).rows
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange" in node and "features#" in node for node in plan_nodes) == 1

    expected_df = matrix_df.repartition(tasks, "sk_id_curr").sortWithinPartitions(
        "sk_id_curr"
    )
    key_and_partition = "sk_id_curr", spark_partition_id()
    assert (
        examples_df.select(*key_and_partition).collect()
        == expected_df.select(*key_and_partition).collect()
    )
    assert dict(examples_df.groupBy("fold").count().collect()) == dict.fromkeys(
        [None, 1, 2, 3, 4, 5], 50
    )


def test_sparse_rows_stay_compact_during_shuffle(spark, monkeypatch):
    plans = []

    def checkpoint_and_capture_plan(df):
        checkpointed_df = checkpointed(df)
        plans.append(df._jdf.queryExecution().executedPlan().executedPlan().plan())
        return checkpointed_df

    monkeypatch.setattr(layout, "checkpointed", checkpoint_and_capture_plan)
    value_exprs = "double(NULL)", "double(NULL)", "0", "0", "id % 9", "id / 7"
    feature_exprs = (f"{value_exprs[n % 6]} AS input_{n}" for n in range(120))
    matrix_df = spark.range(500).selectExpr(
        "id AS sk_id_curr", "int(id % 2) AS target", *feature_exprs
    )
    prepare_examples(matrix_df)
    shuffle_bytes = (
        plans[0].collectLeaves().head().shuffle().metrics().apply("dataSize").value()
    )
    assert 0 < shuffle_bytes < 500 * 120 * 8 / 2


@pytest.mark.parametrize("width", [1, 4, 13])
def test_training_vectors_equal_scoring_vectors_bit_for_bit(spark, width):
    rng = random.Random(width)
    values = (
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1.0,
        0.1,
        2.0**24 + 1,
        5e-324,
        -1e31,
    )
    rows = [(n, n % 2, *rng.choices(values, k=width)) for n in range(200)]
    features = [f"input_{n}" for n in range(width)]
    features_ddl = ", ".join(f"{feature} double" for feature in features)
    matrix_df = create_small_df(
        spark, rows, f"sk_id_curr bigint, target int, {features_ddl}"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        training_rows = prepare_examples(matrix_df).rows.collect()
    scoring_rows = matrix_df.select(
        "sk_id_curr", build_feature_vector(matrix_df, features, ImputationValues())
    ).collect()
    actual, expected = (
        sorted((row.sk_id_curr, row.features.values.tobytes()) for row in vector_rows)
        for vector_rows in (training_rows, scoring_rows)
    )
    assert actual == expected
