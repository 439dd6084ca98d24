"""Modelling steps for a quick baseline that uses only application data, with no history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from riskloom.features.applications import TABLE_INDEX_COLUMN, clean_applications
from riskloom.models.boosting import PROBABILITY_COLUMN, BoostingSettings
from riskloom.models.examples import FoldPlan, prepare_examples
from riskloom.models.importance import (
    compute_fold_importances,
    compute_mean_importances,
    get_top_feature_importances,
    write_ranking,
)
from riskloom.models.validation import (
    CrossValidation,
    cross_validate,
    fit_with_cross_validation,
)
from riskloom.operators.cleaning import split_by_label
from riskloom.operators.folds import FOLD_COL
from riskloom.plans.inputs import read_applications, read_labelled_applications
from riskloom.plans.training import boosted_tree_fit
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.sources.tables import read_table
from riskloom.storage import resolve_output_folder


def form_model_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit one model and return each tree's leaf count, depth and root split feature."""
    nodes = boosted_tree_fit(spark, data_dir, output_dir, settings)
    return nodes.groupBy("tree_no").agg(
        count("leaf_value").alias("leaves"),
        F.max("node_depth").alias("depth"),
        min_by("feature_name", "node_depth").alias("root_feature"),
    )


def form_model_predictions(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Fit one model on all labelled applications and predict test set default probabilities."""
    model = fit_with_cross_validation(
        read_labelled_applications(spark, data_dir), settings
    )
    return model.score(
        clean_applications(read_table(spark, data_dir, "application_test"))
    )


def form_model_best_trees(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the tree count and validation AUC at each fold's best boosting round."""
    best_rounds = (
        _run_cross_validation(spark, data_dir, settings).curves().filter("is_best")
    )
    return best_rounds.select(FOLD_COL, col("round_no").alias("trees"), "valid_auc")


def form_model_out_of_fold(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the out-of-fold probability for each labelled application."""
    labelled_df, _ = split_by_label(
        _run_cross_validation(spark, data_dir, settings).scores(), TARGET
    )
    return labelled_df


def form_model_fold_average(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return each unlabelled application's probability, averaged over the fold models."""
    _, unlabelled_df = split_by_label(
        _run_cross_validation(spark, data_dir, settings).scores(), TARGET
    )
    return unlabelled_df.select(APPLICANT_ID, PROBABILITY_COLUMN)


def form_model_mean_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compute each application feature's importance as its mean split count across folds."""
    return compute_mean_importances(
        _compute_fold_importances(spark, data_dir, output_dir, settings)
    )


def form_model_written_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Write the mean importances to CSV in descending order and read them back."""
    output_folder = resolve_output_folder(spark, output_dir)
    mean_importances = form_model_mean_importance(
        spark, data_dir, output_folder, settings
    )
    return write_ranking(mean_importances, f"{output_folder}/form_importance")


def form_model_top_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return the per-fold importances of the top-ranked application features."""
    return get_top_feature_importances(
        _compute_fold_importances(spark, data_dir, output_dir, settings)
    )


def _run_cross_validation(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> CrossValidation:
    applications = read_applications(spark, data_dir).drop(TABLE_INDEX_COLUMN)
    return cross_validate(prepare_examples(applications, FoldPlan()), settings)


def _compute_fold_importances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: BoostingSettings,
) -> DataFrame:
    models_dir = f"{resolve_output_folder(spark, output_dir)}/form_models"
    return compute_fold_importances(
        spark, _run_cross_validation(spark, data_dir, settings).save_models(models_dir)
    )
