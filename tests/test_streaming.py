"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

import shutil

import pyarrow.parquet as pq
import pytest

from riskloom.models.boosting import BoostingSettings, TreeModel
from riskloom.plans import streams
from riskloom.plans.blending import BLEND_WEIGHTS, MODELS
from riskloom.plans.catalog import get_expected_sql
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import read_table
from riskloom.streaming.feeds import STATE_STORE_SETTINGS, read_parquet_stream
from riskloom.streaming.scores import publish_blend, with_payment_summary
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    query_duckdb,
    query_duckdb_rows,
)
from tests.odd_tables import write_table


class IncrementalSource:
    """A copy of a data directory with one table written incrementally as three part files."""

    def __init__(self, data_dir, table, tmp_path):
        self.data_dir = str(tmp_path / "data")
        shutil.copytree(
            data_dir, self.data_dir, ignore=shutil.ignore_patterns(f"{table}.*")
        )
        self._folder = tmp_path / "data" / f"{table}.parquet"
        self._folder.mkdir()
        self._rows = pq.read_table(f"{data_dir}/{table}.parquet")

    def deliver(self, part_index):
        rows = self._rows.take(list(range(part_index, self._rows.num_rows, 3)))
        pq.write_table(rows, self._folder / f"part-{part_index}.parquet")


def test_blend_requires_all_models_and_uses_max_score_per_model(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "blend"), ["sk_id_curr"])
    original_conf = {key: spark.conf.get(key, None) for key in STATE_STORE_SETTINGS}

    def ingest_scores(file_name, scores):
        rows = [
            {"sk_id_curr": 1, "model_name": m, "score": score}
            for m, score in scores.items()
        ]
        write_table(tmp_path / "feed", "model_scores", rows, file_name)
        df = read_parquet_stream(
            spark, str(tmp_path / "feed"), "model_scores", files_per_batch=1
        )
        publish_blend(
            df, BLEND_WEIGHTS, table, str(tmp_path / "state")
        ).awaitTermination()
        return table.read()

    assert_same_rows(ingest_scores("a.parquet", dict.fromkeys(MODELS[1:], 0.0)), [])
    assert_same_rows(ingest_scores("b.parquet", {"m1": 1.0}), [(1, 0.1)])
    assert_same_rows(ingest_scores("c.parquet", {"m1": 0.5, "m7": 1.0}), [(1, 0.37)])
    assert {
        key: spark.conf.get(key, None) for key in STATE_STORE_SETTINGS
    } == original_conf


def test_payment_deduplication_normalizes_negative_zero_and_nan(spark, tmp_path):
    payment = {"sk_id_curr": 1, "sk_id_prev": 1, "days_loaded": 0}
    rows = [
        payment | {"amt_payment": 0.0, "amt_instalment": None},
        payment
        | {"amt_payment": -0.0, "amt_instalment": float("nan"), "days_loaded": -9},
    ]
    write_table(tmp_path, "installments_payments", rows)
    assert (
        streams.stream_installment_features(spark, str(tmp_path)).first().payments == 1
    )


def test_stream_scores_each_application_once_and_matches_batch(spark, odd, tmp_path):
    source = IncrementalSource(odd, "application_test", tmp_path)
    params = BoostingSettings(3, min_leaf_rows=5)
    for part_index in range(3):
        source.deliver(part_index)
        scored_df = streams.stream_score_applications(
            spark, source.data_dir, str(tmp_path), params
        )

    summary_df = KeyedTable(
        spark, f"{tmp_path}/live_scoring/payment_summary", ["sk_id_curr"]
    ).read()
    model = TreeModel.load(spark, str(tmp_path / "live_scoring" / "model"))
    batch_df = model.score(
        with_payment_summary(read_table(spark, odd, "application_test"), summary_df)
    )
    assert len(model.features) == 49 + 39
    assert_same_rows(scored_df.drop("has_payments"), batch_df.collect())
    sql = """
        SELECT sk_id_curr, EXISTS (FROM installments_payments WHERE sk_id_curr = a.sk_id_curr)
        FROM application_test a WHERE code_gender IS DISTINCT FROM 'XNA'"""
    assert_same_rows(scored_df.drop("target"), query_duckdb_rows(odd, sql))


def test_backlog_commits_one_version_per_micro_batch(spark, odd, tmp_path):
    source = IncrementalSource(odd, "bureau_balance", tmp_path)
    job = streams.stream_bureau_months
    for part_index in range(3):
        source.deliver(part_index)
    result_df = job(spark, source.data_dir, str(tmp_path), files_per_batch=1)
    assert_same_table(result_df, query_duckdb(odd, get_expected_sql(job)))
    sink_table = KeyedTable(spark, f"{tmp_path}/bureau_arrears/table", ["sk_id_curr"])
    assert sink_table.versions() == [0, 1, 2]
