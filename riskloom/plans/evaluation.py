"""Jobs that assign cross-validation folds and evaluate model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    explode,
    inline,
    lit,
    max_by,
    stddev_samp,
    struct,
    when,
)

from riskloom.features.applications import EXT_SOURCE_COLUMNS
from riskloom.features.pruning import get_model_features
from riskloom.functions.arithmetic import ratio
from riskloom.operators.blending import MODEL_COL, SCORE_COL, filter_valid_scores
from riskloom.operators.folds import (
    FOLD_COL,
    build_imputed_splits,
    hash_fold,
    with_shuffled_fold,
)
from riskloom.operators.roc import (
    approx_roc_auc,
    auc_per_column,
    roc_auc,
    roc_points,
    score_deciles,
)
from riskloom.plans.inputs import (
    read_labelled_applications,
    read_labelled_scores,
    read_labels,
)
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.tables import read_table
from riskloom.storage import resolve_output_folder, write_table

# Features whose missing values are imputed by `fold_split_with_fills`.
FEATURES_TO_IMPUTE = (*EXT_SOURCE_COLUMNS, "own_car_age", "new_credit_to_annuity_ratio")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the labelled applicants into five equally sized folds."""
    return with_shuffled_fold(
        read_labelled_applications(spark, data_dir).select(APPLICANT_ID, TARGET),
        APPLICANT_ID,
    )


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the labelled applicants into five folds, stratified by target."""
    labels_df = read_labelled_applications(spark, data_dir).select(APPLICANT_ID, TARGET)
    return with_shuffled_fold(labels_df, APPLICANT_ID, stratify_by=TARGET)


def stable_fold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled applicant a deterministic fold by hashing the applicant id."""
    labelled_df = read_labelled_applications(spark, data_dir)
    return labelled_df.select(
        APPLICANT_ID, TARGET, hash_fold(APPLICANT_ID).alias(FOLD_COL)
    )


def fold_split_with_fills(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write imputed train/validation splits per fold; return validation values in long format."""
    features_df = (
        read_labelled_applications(spark, data_dir)
        .withColumn("new_credit_to_annuity_ratio", ratio("amt_credit", "amt_annuity"))
        .select(
            APPLICANT_ID,
            TARGET,
            hash_fold(APPLICANT_ID).alias(FOLD_COL),
            *FEATURES_TO_IMPUTE,
        )
    )
    path = f"{resolve_output_folder(spark, output_dir)}/fold_splits"
    splits_df = write_table(
        build_imputed_splits(features_df, FEATURES_TO_IMPUTE), path, [FOLD_COL, "role"]
    )
    feature_structs = (
        struct(
            lit(name).alias("feature_name"),
            FOLD_COL,
            col(f"{name}_missing").alias("was_missing"),
            col(name).alias("feature_value"),
        )
        for name in FEATURES_TO_IMPUTE
    )
    return splits_df.filter("role = 'validation'").select(
        APPLICANT_ID, inline(array(*feature_structs))
    )


def auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per external model and validation fold."""
    scores_df = read_labelled_scores(spark, data_dir, MODEL_COL, FOLD_COL).filter(
        col(FOLD_COL).isNotNull()
    )
    return roc_auc(scores_df, TARGET, SCORE_COL, [MODEL_COL, FOLD_COL])


def auc_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact pooled AUC, plus the mean and standard deviation across folds."""
    # Each score counts in its own fold and in the pooled group, which is keyed by a null fold.
    fold_keys = array_distinct(array(FOLD_COL, lit(None)))
    scores_df = read_labelled_scores(spark, data_dir, MODEL_COL, FOLD_COL).withColumn(
        FOLD_COL, explode(fold_keys)
    )
    is_pooled = col(FOLD_COL).isNull()
    fold_auc = when(~is_pooled, col("auc"))
    return (
        roc_auc(scores_df, TARGET, SCORE_COL, [MODEL_COL, FOLD_COL])
        .groupBy(MODEL_COL)
        .agg(
            max_by("positives", is_pooled).alias("positives"),
            max_by("negatives", is_pooled).alias("negatives"),
            max_by("auc", is_pooled).alias("pooled_auc"),
            avg(fold_auc).alias("mean_fold_auc"),
            stddev_samp(fold_auc).alias("std_fold_auc"),
        )
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC with guaranteed bounds, for very large validation sets."""
    return approx_roc_auc(
        read_labelled_scores(spark, data_dir, MODEL_COL), TARGET, SCORE_COL, [MODEL_COL]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, for choosing a rejection threshold."""
    return roc_points(
        read_labelled_scores(spark, data_dir, MODEL_COL), TARGET, SCORE_COL, [MODEL_COL]
    )


def score_decile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report predicted and observed default rates per model and score decile."""
    max_scores_df = (
        filter_valid_scores(read_table(spark, data_dir, "holdout_scores"), APPLICANT_ID)
        .groupBy(APPLICANT_ID, MODEL_COL)
        .agg(F.max(SCORE_COL).alias(SCORE_COL))
        .join(read_labels(spark, data_dir), APPLICANT_ID)
    )
    return score_deciles(
        max_scores_df, TARGET, SCORE_COL, APPLICANT_ID, [MODEL_COL]
    ).withColumnsRenamed(
        {
            "row_count": "applicants",
            "positives": "defaults",
            "positive_rate": "default_rate",
        }
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric application column to guide feature pruning."""
    labelled_df = read_labelled_applications(spark, data_dir)
    return auc_per_column(labelled_df, TARGET, get_model_features(labelled_df))
