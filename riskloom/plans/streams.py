"""Streaming jobs that process all available input for a table and return the sink's contents.

Rerunning a job with the same `output_dir` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.payments import summarize_payments
from riskloom.models.boosting import BoostingSettings, TreeModel
from riskloom.models.validation import fit_with_cross_validation
from riskloom.plans.blending import BLEND_WEIGHTS
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, SCHEMAS
from riskloom.sources.tables import read_table
from riskloom.storage import resolve_output_folder
from riskloom.streaming.feeds import read_parquet_stream
from riskloom.streaming.histories import track_arrears, track_payments
from riskloom.streaming.scores import (
    publish_blend,
    score_applications,
    with_payment_summary,
)

# Maximum files per micro-batch when processing a backlog. Each batch is committed separately.
FILES_PER_BATCH = 1000


def stream_installment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each applicant's payment summary, deduplicating redelivered rows."""
    sink, checkpoint_dir = _get_sink_and_checkpoint(
        spark, output_dir, "payment_summary"
    )
    stream_df = _read_table_stream(
        spark, data_dir, "installments_payments", files_per_batch
    )
    track_payments(stream_df, sink, checkpoint_dir).awaitTermination()
    return sink.read()


def stream_bureau_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each applicant's arrears at other lenders as monthly records arrive."""
    sink, checkpoint_dir = _get_sink_and_checkpoint(spark, output_dir, "bureau_arrears")
    credit_owners = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/credit_owners",
        [CREDIT_ID],
        1,
    )
    credits = read_table(spark, data_dir, "bureau").select(CREDIT_ID, APPLICANT_ID)
    credit_owners.upsert(credits, len(credit_owners.versions()))
    stream_df = _read_table_stream(spark, data_dir, "bureau_balance", files_per_batch)
    track_arrears(stream_df, credit_owners, sink, checkpoint_dir).awaitTermination()
    return sink.read()


def stream_blend_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish an applicant's blended score as soon as all seven model scores have arrived."""
    sink, checkpoint_dir = _get_sink_and_checkpoint(spark, output_dir, "live_blend")
    stream_df = _read_table_stream(spark, data_dir, "model_scores", files_per_batch)
    publish_blend(stream_df, BLEND_WEIGHTS, sink, checkpoint_dir).awaitTermination()
    return sink.read()


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score new applications as they arrive, using a saved model and the stored payment summary.

    The first run builds both. Later runs reuse them, so the same model scores all applicants.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    sink, checkpoint_dir = _get_sink_and_checkpoint(spark, output_dir, "live_scoring")
    summary_table = KeyedTable(
        spark, f"{output_dir}/live_scoring/payment_summary", [APPLICANT_ID]
    )
    model_path = f"{output_dir}/live_scoring/model"
    if not TreeModel.is_saved(spark, model_path):
        payments = read_table(spark, data_dir, "installments_payments")
        summary_table.upsert(summarize_payments(payments, {}), 0)
        # The stream contains only the declared schema's columns, so drop any others for training.
        applications = read_table(spark, data_dir, "application_train")
        train_df = with_payment_summary(
            applications.select(*SCHEMAS["application_train"]), summary_table.read()
        )
        fit_with_cross_validation(train_df, settings).save(spark, model_path)

    stream_df = _read_table_stream(spark, data_dir, "application_test", files_per_batch)
    model = TreeModel.load(spark, model_path)
    score_applications(
        stream_df, summary_table, model, sink, checkpoint_dir
    ).awaitTermination()
    return sink.read()


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    return read_parquet_stream(
        spark, f"{data_dir}/{table_name}.parquet", table_name, files_per_batch
    )


def _get_sink_and_checkpoint(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> tuple[KeyedTable, str]:
    job_dir = f"{resolve_output_folder(spark, output_dir)}/{job_name}"
    return (
        KeyedTable(spark, f"{job_dir}/table", [APPLICANT_ID]),
        f"{job_dir}/checkpoint",
    )
