"""Steps that select, filter, clean, encode and sort data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from riskloom.features.applications import (
    LABEL_ENCODED_COLUMNS,
    EXT_SOURCE_COLUMNS,
    TABLE_INDEX_COLUMN,
    get_contact_flags,
    get_document_flags,
    get_document_flags_to_drop,
)
from riskloom.features.previous import SCHEDULE_DAY_COLUMNS
from riskloom.features.pruning import get_model_features
from riskloom.functions.rowwise import row_std
from riskloom.operators.blending import SCORE_COL, filter_valid_scores
from riskloom.operators.cleaning import (
    exclude_value,
    fill_with_mean,
    filter_by_value,
    nan_to_null,
    sentinel_to_null,
    split_by_label,
    union_tables,
    union_with_tag,
)
from riskloom.operators.columns import (
    melt_features,
    drop_columns,
    rename_by_position,
    select_columns,
    get_string_columns,
)
from riskloom.operators.encoding import (
    EncodingOptions,
    build_code_table,
    join_codes,
    learn_vocabulary,
    one_hot_encode,
)
from riskloom.operators.folds import FOLD_COL, NUM_FOLDS, split_fold
from riskloom.operators.sampling import highest_first, top_rows
from riskloom.plans.evaluation import stable_fold_assign
from riskloom.plans.inputs import read_applications, read_labelled_applications
from riskloom.sources.predictions import write_predictions
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    CREDIT_ID,
    LOAN_ID,
    MISSING_DAY_SENTINEL,
    TARGET,
)
from riskloom.sources.tables import limit_source_rows, read_sources, read_table
from riskloom.storage import resolve_output_folder


def first_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-limited subset of training applications used in a trial run."""
    return nan_to_null(
        limit_source_rows(read_table(spark, data_dir, "application_train"))
    )


def all_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both application tables by column name, filling missing labels with null."""
    return nan_to_null(
        union_tables(read_sources(spark, data_dir, APPLICATION_TABLES).values())
    )


def applicants_with_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out applicants with gender XNA. Rows with a null gender are kept."""
    genders = all_applications(spark, data_dir).select(APPLICANT_ID, "code_gender")
    return exclude_value(genders, "code_gender", "XNA")


def applicants_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each applicant with a `role`: training if labelled, otherwise scoring."""
    splits = split_by_label(
        read_applications(spark, data_dir).select(APPLICANT_ID, TARGET), TARGET
    )
    return union_with_tag(dict(zip(("training", "scoring"), splits)), "role")


def closed_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed bureau credits used to compute the `closed_` features."""
    return nan_to_null(
        filter_by_value(
            read_table(spark, data_dir, "bureau"), "credit_active", "Closed"
        )
    )


def application_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each applicant's document and contact flags by column name."""
    applications = all_applications(spark, data_dir)
    flag_columns = [*get_document_flags(applications), *get_contact_flags(applications)]
    return select_columns(applications, [APPLICANT_ID, *flag_columns])


def credit_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each bureau credit's categorical (string-typed) columns."""
    credits = read_table(spark, data_dir, "bureau")
    return select_columns(credits, [CREDIT_ID, *get_string_columns(credits)])


def applications_without_spent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the application document flags that are not used as features."""
    applications = all_applications(spark, data_dir)
    return drop_columns(applications, get_document_flags_to_drop(applications))


def application_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric features of the labelled applications, excluding the ID and label."""
    labelled_df = read_labelled_applications(spark, data_dir)
    return select_columns(labelled_df, get_model_features(labelled_df))


def renamed_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the prediction columns by position."""
    scores = nan_to_null(read_table(spark, data_dir, "model_scores"))
    return rename_by_position(scores, ["applicant", "model", "probability"])


def real_schedule_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous loan's schedule days, replacing the missing-day sentinel with null."""
    schedule_days = read_table(spark, data_dir, "previous_application").select(
        LOAN_ID, *SCHEDULE_DAY_COLUMNS
    )
    return sentinel_to_null(
        nan_to_null(schedule_days), SCHEDULE_DAY_COLUMNS, MISSING_DAY_SENTINEL
    )


def filled_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's external score standard deviation, imputing nulls with the mean."""
    stddev_df = read_applications(spark, data_dir).select(
        APPLICANT_ID, row_std(EXT_SOURCE_COLUMNS).alias("spread")
    )
    return fill_with_mean(stddev_df, "spread")


def first_appearance_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the binary categorical columns by first appearance, training rows first."""
    applications = read_applications(spark, data_dir)
    codes = build_code_table(
        applications, LABEL_ENCODED_COLUMNS, [TABLE_INDEX_COLUMN, APPLICANT_ID]
    )
    return join_codes(applications, codes, LABEL_ENCODED_COLUMNS).select(
        APPLICANT_ID, *LABEL_ENCODED_COLUMNS
    )


def credit_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each bureau credit's categorical columns."""
    return _encode_credit_indicators(spark, data_dir, EncodingOptions(null_level=False))


def credit_indicators_with_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `credit_indicators` with an extra null indicator for each categorical column."""
    return _encode_credit_indicators(spark, data_dir, EncodingOptions(null_level=True))


def credit_indicators_without_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `credit_indicators` with the first level of each categorical column dropped."""
    return _encode_credit_indicators(
        spark, data_dir, EncodingOptions(null_level=False, drop_first=True)
    )


def credits_by_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all bureau credits by debt in descending order."""
    return highest_first(_read_debts(spark, data_dir), "amt_credit_sum_debt", CREDIT_ID)


def largest_debts(spark: SparkSession, data_dir: str, top_n: int = 40) -> DataFrame:
    """Return the `top_n` bureau credits with the highest debt."""
    return top_rows(
        _read_debts(spark, data_dir), "amt_credit_sum_debt", CREDIT_ID, top_n
    )


def first_fold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each labelled applicant with a `role` for the first fold: training or validation."""
    splits = split_fold(stable_fold_assign(spark, data_dir), 1)
    return union_with_tag(dict(zip(("training", "validation"), splits)), "role")


def training_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and default rate of each fold's training set, tagged by fold."""
    folds_df = stable_fold_assign(spark, data_dir)
    agg_exprs = (count("*").alias("applicants"), avg(TARGET).alias("default_rate"))
    folds = range(1, NUM_FOLDS + 1)
    return union_with_tag(
        {fold: split_fold(folds_df, fold)[0].agg(*agg_exprs) for fold in folds},
        FOLD_COL,
    )


def written_mean_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each applicant's mean external model score as a submission file and read it back."""
    scores = filter_valid_scores(
        read_table(spark, data_dir, "model_scores"), APPLICANT_ID
    )
    mean_scores = scores.groupBy(APPLICANT_ID).agg(avg(SCORE_COL))
    return write_predictions(
        mean_scores, f"{resolve_output_folder(spark, output_dir)}/mean_predictions"
    )


def _encode_credit_indicators(
    spark: SparkSession, data_dir: str, options: EncodingOptions
) -> DataFrame:
    categories_df = credit_categories(spark, data_dir)
    encoded_df, _ = one_hot_encode(
        categories_df, learn_vocabulary(categories_df, options)
    )
    return melt_features(encoded_df, CREDIT_ID)


def _read_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    credits = read_table(spark, data_dir, "bureau")
    return nan_to_null(credits.select(CREDIT_ID, APPLICANT_ID, "amt_credit_sum_debt"))
