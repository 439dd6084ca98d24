"""Streaming jobs for application scoring and score blending."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from riskloom.features.applications import clean_applications
from riskloom.functions.arithmetic import weighted_sum
from riskloom.models.boosting import PROBABILITY_COLUMN, TreeModel
from riskloom.operators.blending import pivot_complete_scores
from riskloom.operators.joins import join_aggregate
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.streaming.feeds import start_upsert_stream


def publish_blend(
    stream_df: DataFrame,
    weights: Mapping[str, float],
    table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a blended score into `table` for each applicant scored by every model.

    The state holds each applicant's highest score per model and never expires. A higher score
    that arrives later updates the published blend.
    """
    complete_scores_df = pivot_complete_scores(stream_df, APPLICANT_ID, list(weights))
    blend_df = complete_scores_df.select(
        APPLICANT_ID, weighted_sum(weights).alias(TARGET)
    )
    return start_upsert_stream(blend_df, table, checkpoint_dir, trigger_interval)


def with_payment_summary(
    applications_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Join cleaned applications to their payment summary, for both training and streaming."""
    joined_df = join_aggregate(
        clean_applications(applications_df), summary_df, APPLICANT_ID
    )
    return joined_df.withColumn("has_payments", col("instal_count").isNotNull())


def score_applications(
    stream_df: DataFrame,
    payment_summary: KeyedTable,
    model: TreeModel,
    table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each incoming application's probability of default into `table`, exactly once.

    Each micro-batch reads only the payment summary buckets that contain its applicants.
    """

    def score_batch(batch_df: DataFrame) -> DataFrame:
        features_df = with_payment_summary(batch_df, payment_summary.lookup(batch_df))
        scores_df = model.score(features_df, [APPLICANT_ID, "has_payments"])
        return scores_df.select(
            APPLICANT_ID, col(PROBABILITY_COLUMN).alias(TARGET), "has_payments"
        )

    return start_upsert_stream(
        stream_df, table, checkpoint_dir, trigger_interval, score_batch
    )
