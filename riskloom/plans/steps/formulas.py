"""Steps that compute row-level derived columns."""

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.features.applications import (
    INCOME_COLUMN,
    EXT_SOURCE_COLUMNS,
    get_contact_flags,
    get_document_flags,
)
from riskloom.features.payments import with_payment_features
from riskloom.functions.arithmetic import (
    difference,
    positive_part,
    ratio,
    smoothed_ratio,
    weighted_sum,
)
from riskloom.functions.rowwise import (
    row_kurtosis,
    row_mean,
    row_product,
    row_std,
    row_sum,
)
from riskloom.operators.blending import pivot_scores
from riskloom.plans.blending import BLEND_WEIGHTS, MODELS
from riskloom.plans.inputs import read_applications
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, LOAN_ID, TARGET
from riskloom.sources.tables import read_table


def payment_conduct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment ratio, shortfall and timeliness features for each instalment."""
    payments = with_payment_features(
        read_table(spark, data_dir, "installments_payments")
    )
    return payments.select(
        APPLICANT_ID, LOAN_ID, "payment_perc", "payment_diff", "dpd", "dbd", "late"
    )


def asked_to_granted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requested-to-granted ratio; infinite if a nonzero request was granted 0."""
    previous_applications = read_table(spark, data_dir, "previous_application")
    return previous_applications.select(
        LOAN_ID, ratio("amt_application", "amt_credit").alias("app_credit_perc")
    )


def amount_not_granted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requested amount minus the granted amount for each previous application."""
    previous_applications = read_table(spark, data_dir, "previous_application")
    return previous_applications.select(
        LOAN_ID, difference("amt_application", "amt_credit").alias("not_granted")
    )


def credit_days_to_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days until each bureau credit's scheduled end date; 0 if past or unknown."""
    credits = read_table(spark, data_dir, "bureau")
    return credits.select(
        CREDIT_ID, positive_part("days_credit_enddate").alias("days_to_run")
    )


def income_per_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income / (1 + number of children) for each applicant."""
    return _derive_application_columns(
        spark, data_dir, new_inc_per_chld=smoothed_ratio(INCOME_COLUMN, "cnt_children")
    )


def rating_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product of each applicant's three external scores."""
    return _derive_application_columns(
        spark, data_dir, new_ext_sources_prod=row_product(EXT_SOURCE_COLUMNS)
    )


def rating_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each applicant's non-null external scores."""
    return _derive_application_columns(
        spark, data_dir, new_ext_sources_mean=row_mean(EXT_SOURCE_COLUMNS)
    )


def rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of each applicant's non-null external scores."""
    return _derive_application_columns(
        spark, data_dir, spread=row_std(EXT_SOURCE_COLUMNS)
    )


def contact_flag_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each applicant's contact flags to count the available contact methods."""
    applications = read_applications(spark, data_dir)
    return applications.select(
        APPLICANT_ID, row_sum(get_contact_flags(applications)).alias("new_live_ind_sum")
    )


def document_flag_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kurtosis of each applicant's document flags, which peaks with one flag set."""
    applications = read_applications(spark, data_dir)
    return applications.select(
        APPLICANT_ID,
        row_kurtosis(get_document_flags(applications)).alias("new_doc_ind_kurt"),
    )


def weighted_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each model's highest score per applicant with fixed weights; null if any is missing."""
    pivoted_scores = pivot_scores(
        read_table(spark, data_dir, "model_scores"), APPLICANT_ID, MODELS
    )
    return pivoted_scores.select(
        APPLICANT_ID, weighted_sum(BLEND_WEIGHTS).alias(TARGET)
    )


def _derive_application_columns(
    spark: SparkSession, data_dir: str, **derived_columns: Column
) -> DataFrame:
    return (
        read_applications(spark, data_dir)
        .withColumns(derived_columns)
        .select(APPLICANT_ID, *derived_columns)
    )
