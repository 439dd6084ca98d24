"""Jobs that audit, blend and validate the predictions of seven external models."""

import logging
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, avg, col, lit, size

from riskloom.functions.arithmetic import weighted_mean, weighted_sum
from riskloom.models.stacking import fit_stacker
from riskloom.operators.blending import (
    MODEL_COL,
    align_scores,
    audit_scores,
    blend_by_rank,
    pivot_complete_scores,
    correlate_models,
    greedy_ensemble_selection,
    leave_one_out_auc,
    pivot_scores,
)
from riskloom.plans.inputs import read_labels
from riskloom.sources.predictions import BLEND_HEADER, write_predictions
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.tables import read_table
from riskloom.storage import checkpointed, resolve_output_folder, write_json

log = logging.getLogger(__name__)

# Per-model weights of the fixed blend. They are not normalised and sum to 1.17.
BLEND_WEIGHTS = {
    "m1": 0.1,
    "m2": 0.1,
    "m3": 0.1,
    "m4": 0.1,
    "m5": 0.25,
    "m6": 0.25,
    "m7": 0.27,
}
MODELS = tuple(BLEND_WEIGHTS)


def write_blend(
    scores: DataFrame, weights: Mapping[str, float], output_dir: str
) -> DataFrame:
    """Write the weighted sum of long-format model scores to `blend/` and return it.

    Scores are not normalised or clipped. Rows with a null applicant id are rejected, and the
    rejected count is logged and written to `blend_report.json`.
    """
    rejected_count = scores.filter(
        col(MODEL_COL).isin(list(weights)) & col(APPLICANT_ID).isNull()
    ).count()
    log.info("Rejected %d prediction rows without an applicant id", rejected_count)
    aligned_df = align_scores(scores, APPLICANT_ID, list(weights))
    blend_df = aligned_df.select(APPLICANT_ID, weighted_sum(weights))
    output_df = write_predictions(blend_df, f"{output_dir}/blend", BLEND_HEADER)
    report = {"weights": dict(weights), "rejected_rows": rejected_count}
    write_json(scores.sparkSession, report, f"{output_dir}/blend_report.json")
    return output_df


def blend_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend the models' prediction files with the fixed weights and write the submission."""
    output_path = resolve_output_folder(spark, output_dir)
    return write_blend(_read_predictions(spark, data_dir), BLEND_WEIGHTS, output_path)


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the models' predictions on applicant id, with one column per model."""
    return align_scores(_read_predictions(spark, data_dir), APPLICANT_ID, MODELS)


def blend_normalized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one weighted mean prediction per applicant, handling missing and duplicate scores."""
    scores_df = pivot_scores(
        _read_predictions(spark, data_dir), APPLICANT_ID, MODELS, avg
    )
    blend_df = scores_df.select(
        APPLICANT_ID,
        weighted_mean(BLEND_WEIGHTS).alias(TARGET),
        size(array_compact(array(*MODELS))).alias("model_count"),
    )
    blend_df = checkpointed(blend_df)
    path = f"{resolve_output_folder(spark, output_dir)}/normalized_blend"
    write_predictions(blend_df.select(APPLICANT_ID, TARGET), path, BLEND_HEADER)
    return blend_df


def rank_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the models by rank so that calibration differences do not distort the weights."""
    scores_df = pivot_complete_scores(
        _read_predictions(spark, data_dir), APPLICANT_ID, MODELS
    )
    return blend_by_rank(scores_df, APPLICANT_ID, BLEND_WEIGHTS, TARGET)


def stacked_blend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a stacking model on the validation scores and apply it to the predictions."""
    scores_df = pivot_complete_scores(
        _read_predictions(spark, data_dir), APPLICANT_ID, MODELS
    )
    stacker = fit_stacker(_build_validation_table(spark, data_dir), TARGET, MODELS)
    if stacker is None:
        return scores_df.select(APPLICANT_ID, lit(0.0).alias(TARGET)).limit(0)
    log.info(
        "Stacker intercept %s, coefficients %s", stacker.intercept, stacker.coefficients
    )
    write_json(
        spark,
        asdict(stacker),
        f"{resolve_output_folder(spark, output_dir)}/stacker.json",
    )
    return scores_df.select(APPLICANT_ID, stacker.probability().alias(TARGET))


def score_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate the blend to a probability of default by isotonic regression and save the model."""
    blend_col = weighted_sum(BLEND_WEIGHTS).alias("blend")
    scores_df = pivot_complete_scores(
        _read_predictions(spark, data_dir), APPLICANT_ID, MODELS
    )
    train_df = checkpointed(
        _build_validation_table(spark, data_dir).select(blend_col, TARGET)
    )
    if train_df.isEmpty():
        return scores_df.select(
            APPLICANT_ID, blend_col, lit(0.0).alias("probability")
        ).limit(0)
    estimator = IsotonicRegression(
        featuresCol="blend", labelCol=TARGET, predictionCol="probability"
    )
    model = estimator.fit(train_df)
    model.write().overwrite().save(
        f"{resolve_output_folder(spark, output_dir)}/calibration"
    )
    return model.transform(scores_df.select(APPLICANT_ID, blend_col))


def blend_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each prediction file for issues that would drop, duplicate or null out applicants."""
    return audit_scores(_read_predictions(spark, data_dir), APPLICANT_ID)


def model_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise score correlations to help select diverse models for the blend."""
    return correlate_models(_read_predictions(spark, data_dir), APPLICANT_ID)


def blend_auc_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fixed blend's validation AUC and the effect of leaving out each model."""
    auc_df = leave_one_out_auc(
        _build_validation_table(spark, data_dir), TARGET, BLEND_WEIGHTS
    )
    return auc_df.withColumnRenamed("row_count", "applicants")


def blend_weight_search(
    spark: SparkSession, data_dir: str, picks: int = 10
) -> DataFrame:
    """Find blend weights by greedy ensemble selection on validation AUC."""
    return greedy_ensemble_selection(
        _build_validation_table(spark, data_dir), TARGET, MODELS, picks
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _build_validation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per labelled applicant with an out-of-fold score from every model."""
    scores_df = pivot_complete_scores(
        read_table(spark, data_dir, "holdout_scores"), APPLICANT_ID, MODELS
    )
    return scores_df.join(read_labels(spark, data_dir), APPLICANT_ID)
