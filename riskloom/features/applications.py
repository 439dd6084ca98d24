"""Features derived from the loan application tables."""

from dataclasses import dataclass
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from riskloom.functions.arithmetic import ratio, smoothed_ratio
from riskloom.functions.lookups import value_at, index_of
from riskloom.functions.rowwise import (
    row_kurtosis,
    row_mean,
    row_product,
    row_std,
    row_sum,
)
from riskloom.operators.cleaning import (
    column_mean,
    exclude_value,
    nan_to_null,
    sentinel_to_null,
    split_by_label,
    union_with_tag,
)
from riskloom.operators.columns import (
    drop_columns,
    filter_names_containing,
    get_numeric_columns,
)
from riskloom.operators.encoding import (
    MAX_LEVELS,
    Vocabulary,
    apply_label_codes,
    build_code_table,
    join_codes,
    fit_label_codes,
    one_hot_encode,
)
from riskloom.operators.joins import join_many_to_one
from riskloom.operators.quantiles import group_median
from riskloom.session import run_concurrently
from riskloom.sources.schemas import APPLICANT_ID, MISSING_DAY_SENTINEL, TARGET
from riskloom.storage import collect_bounded, read_json, write_json, write_table
from riskloom.versions import new_version, require_latest_version

INCOME_COLUMN = "amt_income_total"
ORGANIZATION_COLUMN = "organization_type"
EXT_SOURCE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")

# Binary categorical columns, which are label encoded instead of one-hot encoded.
LABEL_ENCODED_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")

# The only document flag kept as a feature; the others are used only to compute the kurtosis.
KEPT_DOCUMENT_FLAG = "flag_document_3"

# Zero-based index of each row's source table, in the order passed to `union_applications`.
TABLE_INDEX_COLUMN = "table_no"


@dataclass(frozen=True)
class ApplicationStatistics:
    """Dataset-level statistics used to compute per-application features."""

    median_incomes: dict[str, float | None]
    mean_rating_spread: float | None
    codes: dict[str, list[str]]


def clean_applications(df: DataFrame) -> DataFrame:
    """Drop rows with gender XNA, and replace NaN and the `days_employed` sentinel with null."""
    filtered_df = exclude_value(df, "code_gender", "XNA")
    return sentinel_to_null(
        nan_to_null(filtered_df), ["days_employed"], MISSING_DAY_SENTINEL
    )


def get_labelled_applications(train_df: DataFrame) -> DataFrame:
    """Return the cleaned training applications that have a label."""
    labelled_df, _ = split_by_label(clean_applications(train_df), TARGET)
    return labelled_df


def union_applications(*tables: DataFrame) -> DataFrame:
    """Union and clean application tables, recording each row's source in `TABLE_INDEX_COLUMN`."""
    return clean_applications(
        union_with_tag(dict(enumerate(tables)), TABLE_INDEX_COLUMN)
    )


def fit_statistics(applications: DataFrame) -> ApplicationStatistics:
    """Fit the median incomes, imputation value and label codes on `union_applications` output."""

    def collect_median_incomes() -> dict[str, float | None]:
        medians_df = _compute_median_incomes(applications)
        return dict(sorted(collect_bounded(medians_df, MAX_LEVELS, "employer types")))

    def fit_codes() -> dict[str, list[str]]:
        return fit_label_codes(
            applications, LABEL_ENCODED_COLUMNS, [TABLE_INDEX_COLUMN, APPLICANT_ID]
        )

    tasks = (
        collect_median_incomes,
        lambda: _compute_mean_ext_source_std(applications),
        fit_codes,
    )
    return ApplicationStatistics(
        *run_concurrently(applications.sparkSession, call, tasks)
    )


def apply_statistics(
    applications: DataFrame, statistics: ApplicationStatistics
) -> DataFrame:
    """Add median income by organization type and the external score std, and apply label codes.

    `std_filled` flags applicants with fewer than two external scores, whose standard deviation
    is imputed with the mean.
    """
    medians = statistics.median_incomes
    organization_index = index_of(col(ORGANIZATION_COLUMN), list(medians))
    median = value_at(list(medians.values()), organization_index, "double")
    imputed_df = _with_ext_source_std(applications, statistics.mean_rating_spread)
    return apply_label_codes(imputed_df, statistics.codes).withColumn(
        "new_inc_by_org", median
    )


def write_statistics_tables(applications: DataFrame, statistics_dir: str) -> None:
    """Write the same statistics as `fit_statistics` to lookup tables, with no cardinality limit."""
    spark = applications.sparkSession
    order_by = [TABLE_INDEX_COLUMN, APPLICANT_ID]
    with new_version(spark, statistics_dir) as version_dir:
        tasks = (
            lambda: write_table(
                _compute_median_incomes(applications), f"{version_dir}/median_incomes"
            ),
            lambda: write_table(
                build_code_table(applications, LABEL_ENCODED_COLUMNS, order_by),
                f"{version_dir}/codes",
            ),
            lambda: write_json(
                spark,
                _compute_mean_ext_source_std(applications),
                f"{version_dir}/spread.json",
            ),
        )
        run_concurrently(spark, call, tasks)


def join_statistics(applications: DataFrame, statistics_dir: str) -> DataFrame:
    """Add the same features as `apply_statistics` by joining `write_statistics_tables` output."""
    spark = applications.sparkSession
    version_dir = require_latest_version(spark, statistics_dir)
    medians_df = spark.read.parquet(f"{version_dir}/median_incomes").toDF(
        ORGANIZATION_COLUMN, "new_inc_by_org"
    )
    encoded_df = join_codes(
        applications, spark.read.parquet(f"{version_dir}/codes"), LABEL_ENCODED_COLUMNS
    )
    joined_df = join_many_to_one(
        encoded_df, medians_df, ORGANIZATION_COLUMN, "left", key_source=applications
    )
    return _with_ext_source_std(
        joined_df, read_json(spark, f"{version_dir}/spread.json")
    )


def get_document_flags(applications: DataFrame) -> list[str]:
    """Return the flag columns that indicate which documents were submitted."""
    return filter_names_containing(get_numeric_columns(applications), "flag_doc")


def get_document_flags_to_drop(applications: DataFrame) -> list[str]:
    """Return the document flag columns to drop after computing their kurtosis."""
    return [
        flag for flag in get_document_flags(applications) if flag != KEPT_DOCUMENT_FLAG
    ]


def get_contact_flags(applications: DataFrame) -> list[str]:
    """Return the contact method flag columns. Must be called before `apply_statistics`."""
    return filter_names_containing(
        get_numeric_columns(applications), "flag_", but_not=["flag_doc", "_flag_"]
    )


def build_row_features(applications: DataFrame) -> dict[str, Column]:
    """Build expressions for the features that depend only on a single application row."""
    return {
        "new_credit_to_annuity_ratio": ratio("amt_credit", "amt_annuity"),
        "new_credit_to_goods_ratio": ratio("amt_credit", "amt_goods_price"),
        "new_doc_ind_kurt": row_kurtosis(get_document_flags(applications)),
        "new_live_ind_sum": row_sum(get_contact_flags(applications)).cast("bigint"),
        "new_inc_per_chld": smoothed_ratio(INCOME_COLUMN, "cnt_children"),
        "new_employ_to_birth_ratio": ratio("days_employed", "days_birth"),
        "new_annuity_to_income_ratio": smoothed_ratio("amt_annuity", INCOME_COLUMN),
        "new_ext_sources_prod": row_product(EXT_SOURCE_COLUMNS),
        "new_ext_sources_mean": row_mean(EXT_SOURCE_COLUMNS),
        "new_car_to_birth_ratio": ratio("own_car_age", "days_birth"),
        "new_car_to_employ_ratio": ratio("own_car_age", "days_employed"),
        "new_phone_to_birth_ratio": ratio("days_last_phone_change", "days_birth"),
        "new_phone_to_employed_ratio": ratio("days_last_phone_change", "days_employed"),
        "new_credit_to_income_ratio": ratio("amt_credit", INCOME_COLUMN),
    }


def build_application_features(
    applications: DataFrame, statistics: ApplicationStatistics, vocabulary: Vocabulary
) -> DataFrame:
    """Transform `union_applications` output into numeric features without a shuffle."""
    features_df = apply_statistics(
        applications.withColumns(build_row_features(applications)), statistics
    )
    columns_to_drop = [
        *get_document_flags_to_drop(applications),
        TABLE_INDEX_COLUMN,
        "std_filled",
    ]
    encoded_df, _ = one_hot_encode(
        drop_columns(features_df, columns_to_drop), vocabulary
    )
    return encoded_df


def _compute_median_incomes(applications: DataFrame) -> DataFrame:
    return group_median(applications, ORGANIZATION_COLUMN, INCOME_COLUMN).select(
        ORGANIZATION_COLUMN, "median"
    )


def _compute_mean_ext_source_std(applications: DataFrame) -> float | None:
    std_df = applications.select(row_std(EXT_SOURCE_COLUMNS).alias("spread"))
    return column_mean(std_df, "spread").first()["mean"]


def _with_ext_source_std(
    applications: DataFrame, fill_value: float | None
) -> DataFrame:
    return applications.withColumn(
        "new_scores_std", row_std(EXT_SOURCE_COLUMNS)
    ).withColumns(
        {
            "new_scores_std": coalesce(
                "new_scores_std", lit(fill_value).cast("double")
            ),
            "std_filled": col("new_scores_std").isNull(),
        }
    )
