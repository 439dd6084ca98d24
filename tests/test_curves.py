"""Tests for the AUC after each tree, using synthetic leaves with many tied margins."""

import random

import pyarrow as pa
import pytest

from riskloom.models import curves
from riskloom.models.curves import compute_auc_per_tree
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, pairwise_auc, settings

SCHEMA = "target int, held_out boolean, guide boolean, leaves array<int>"
LEAF_VALUES = [
    [-0.5, 0.0, 0.5],
    [0.25, -0.25, 0.0],
    [0.1, 0.2, -0.3],
    [0.0, 0.01, 0.5],
    [9, 8, 7],
]


@pytest.mark.parametrize("guides", [0, 40])
def test_auc_matches_pairwise_reference_regardless_of_bucket_boundaries(spark, guides):
    rng = random.Random(3)
    rows = [
        (rng.randrange(2), n % 3 == 0, n < guides, rng.choices(range(3), k=5))
        for n in range(400)
    ]
    expected = []
    for held_out in (True, False):
        labels, leaf_indices = zip(
            *((row[0], row[3]) for row in rows if row[1] == held_out)
        )
        for last_tree in range(1, 4):
            margins = [0.0] * len(leaf_indices)
            for tree in range(last_tree + 1):
                margins = [
                    margin + LEAF_VALUES[tree][leaves[tree]]
                    for margin, leaves in zip(margins, leaf_indices)
                ]
            expected.append((held_out, last_tree, pairwise_auc(labels, margins)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        auc_df = compute_auc_per_tree(
            create_small_df(spark, rows, SCHEMA).repartition(5),
            LEAF_VALUES,
            range(1, 4),
        )
        assert_same_rows(auc_df.select("held_out", "tree", "auc"), expected)


def test_rows_are_not_exploded_per_tree(spark, capsys):
    leaves_df = create_small_df(spark, [(1, True, True, [0] * 5)], SCHEMA)
    auc_df = compute_auc_per_tree(leaves_df, LEAF_VALUES, range(5))
    auc_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert [row.auc for row in auc_df.collect()] == [None] * 5


def test_tied_margins_are_preaggregated_across_batches_within_a_task(spark):
    rows = [(n % 2, True, False, [n % 3] * 5) for n in range(600)]
    margin_fn = curves._make_cumulative_margin_fn(LEAF_VALUES, range(5))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        leaves_df = create_small_df(spark, rows, SCHEMA).repartition(1)
        partial_counts = curves._count_per_margin(leaves_df, margin_fn, {}).collect()
    assert len(partial_counts) == 5 * 2


@pytest.mark.parametrize("gathered", [1, 400])
def test_auc_is_exact_when_margins_exceed_task_buffer(spark, monkeypatch, gathered):
    monkeypatch.setattr(curves, "_GATHERED_MARGINS", gathered)
    rng = random.Random(5)
    rows = [
        (rng.randrange(2), True, False, rng.choices(range(3), k=5)) for _ in range(500)
    ]
    margins = [LEAF_VALUES[0][row[3][0]] + LEAF_VALUES[1][row[3][1]] for row in rows]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        auc_df = compute_auc_per_tree(
            create_small_df(spark, rows, SCHEMA).repartition(1), LEAF_VALUES, range(2)
        )
        actual_auc = auc_df.filter("tree = 1").first().auc
    assert actual_auc == pytest.approx(pairwise_auc([row[0] for row in rows], margins))


def test_distinct_margins_compress_and_preserve_auc(spark):
    rng = random.Random(9)
    leaf_values = [[rng.gauss(0, 1) for _ in range(8000)]]
    rows = [(int(rng.random() < 0.1), True, False, [leaf]) for leaf in range(8000)]
    leaves_df = create_small_df(spark, rows, SCHEMA).repartition(1)
    partial_counts_df = curves._count_per_margin(
        leaves_df, curves._make_cumulative_margin_fn(leaf_values, range(1)), {}
    )
    payload = b"".join(row.margins + row.counts for row in partial_counts_df.collect())
    assert len(pa.compress(payload, "lz4")) < 7 * len(rows)
    auc = compute_auc_per_tree(leaves_df, leaf_values, range(1)).first().auc
    assert auc == pytest.approx(
        pairwise_auc([row[0] for row in rows], leaf_values[0]), rel=1e-12
    )
