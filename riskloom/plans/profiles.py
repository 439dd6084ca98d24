"""Profiling jobs for the source tables and features, run before model training."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.features.applications import (
    ORGANIZATION_COLUMN,
    INCOME_COLUMN,
    TABLE_INDEX_COLUMN,
)
from riskloom.features.balances import summarize_card_months
from riskloom.features.matrix import (
    get_applications,
    build_matrix,
    build_stages,
    fit_recipe,
)
from riskloom.features.pruning import get_model_features
from riskloom.functions.arithmetic import difference
from riskloom.operators.aggregate import count_rows_per_key
from riskloom.operators.cleaning import union_tables, union_with_tag
from riskloom.operators.columns import get_numeric_columns, get_string_columns
from riskloom.operators.correlation import correlate_columns
from riskloom.operators.drift import stability_index
from riskloom.operators.joins import join_aggregate
from riskloom.operators.profiling import audit_link, per_level, profile_numbers
from riskloom.operators.quantiles import group_median
from riskloom.operators.sketches import (
    approx_group_median,
    approx_percentiles,
    estimate_distinct,
)
from riskloom.plans.inputs import read_applications, read_labelled_applications
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    CREDIT_ID,
    HISTORY_TABLES,
    ID_COLUMNS,
    MISSING_DAY_SENTINEL,
    TARGET,
)
from riskloom.sources.tables import read_sources, read_table

# Feature pairs with an absolute correlation at or above this value are considered redundant.
REDUNDANT_CORRELATION_THRESHOLD = 0.95

_COVERAGE_FLAGS = {
    "has_bureau": "bureau",
    "has_previous": "previous_application",
    "has_pos": "pos_cash_balance",
    "has_installments": "installments_payments",
    "has_card": "credit_card_balance",
}


def source_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each history table's foreign key for nulls, orphans, duplicates and skew."""
    sources = read_sources(spark, data_dir)
    applicants = union_tables(
        sources[name].select(APPLICANT_ID) for name in APPLICATION_TABLES
    )

    def audit_table(name: str) -> DataFrame:
        if name == "bureau_balance":
            return audit_link(sources[name], sources["bureau"], CREDIT_ID)
        return audit_link(sources[name], applicants, APPLICANT_ID)

    return union_with_tag(
        {name: audit_table(name) for name in HISTORY_TABLES}, "table_name"
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric non-ID source column for nulls, missing-day sentinels and zeros."""

    def profile_table(df: DataFrame) -> DataFrame:
        columns = get_numeric_columns(df, excluding=ID_COLUMNS)
        sentinels = {
            column: MISSING_DAY_SENTINEL
            for column in columns
            if column.startswith("days_")
        }
        return profile_numbers(df, columns, sentinels).drop("infinite_count")

    sources = read_sources(spark, data_dir)
    return union_with_tag(
        {name: profile_table(df) for name, df in sources.items()}, "table_name"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ID and category cardinality per source, to predict row counts and encoded widths."""

    def estimate_cardinality(df: DataFrame) -> DataFrame:
        id_columns = [column for column in df.columns if column in ID_COLUMNS]
        return estimate_distinct(df, [*id_columns, *get_string_columns(df)])

    sources = read_sources(spark, data_dir)
    return union_with_tag(
        {name: estimate_cardinality(df) for name, df in sources.items()}, "table_name"
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and scoring applicants."""
    sources = read_sources(spark, data_dir)
    matrix = build_matrix(sources)
    train_flags = sources["application_train"].select(
        APPLICANT_ID, lit(True).alias("in_train")
    )
    flagged_df = join_aggregate(matrix, train_flags, APPLICANT_ID).withColumn(
        "in_train", isnotnull("in_train")
    )
    report = stability_index(flagged_df, get_model_features(matrix), "in_train")
    return report.toDF(
        "feature_name", "bin_count", "train_nulls", "test_nulls", "stability_index"
    )


def feature_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the full feature matrix to find all-null, constant and infinite-valued features.

    Each stage is profiled separately to avoid the wide join. Applicants missing from an aggregate
    would be null in the matrix, so the null count is the applicant count minus the finite and
    infinite counts.
    """
    sources = read_sources(spark, data_dir)
    applications, *aggregates = build_stages(sources, fit_recipe(sources)).values()
    applicants = get_applications(sources).select(APPLICANT_ID)
    stages = [applications, *(df.join(applicants, APPLICANT_ID) for df in aggregates)]
    null_count = applicants.count() - col("infinite_count") - col("value_count")
    return union_tables(
        profile_numbers(stage, get_model_features(stage)) for stage in stages
    ).select(
        col("column_name").alias("feature_name"),
        null_count.alias("null_count"),
        "infinite_count",
        col("value_count").alias("finite_count"),
        "min_value",
        "max_value",
        "mean_value",
    )


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicants and defaults, grouped by which history tables contain the applicant."""
    sources = read_sources(
        spark, data_dir, [*APPLICATION_TABLES, *_COVERAGE_FLAGS.values()]
    )
    histories = {flag: sources[name] for flag, name in _COVERAGE_FLAGS.items()}
    history_counts = count_rows_per_key(histories, APPLICANT_ID)
    applicants = join_aggregate(get_applications(sources), history_counts, APPLICANT_ID)
    return applicants.groupBy(
        *((zeroifnull(flag) > 0).alias(flag) for flag in histories)
    ).agg(
        count("*").alias("applicants"),
        count(TARGET).alias("labelled"),
        count_if(col(TARGET) == 1).alias("defaults"),
        avg(TARGET).alias("default_rate"),
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and lift for each level of every categorical application column."""
    level_stats = per_level(
        read_labelled_applications(spark, data_dir),
        [TARGET],
        count("*").alias("applicants"),
        F.sum(TARGET).alias("defaults"),
        avg(TARGET).alias("default_rate"),
    )
    overall_rate = _sum_over_levels("defaults") / _sum_over_levels("applicants")
    return level_stats.withColumn("lift", try_divide("default_rate", overall_rate))


def train_test_category_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions between the training and scoring applicants."""
    level_counts = per_level(
        read_applications(spark, data_dir),
        [TABLE_INDEX_COLUMN],
        count_if(col(TABLE_INDEX_COLUMN) == 0).alias("train_rows"),
        count_if(col(TABLE_INDEX_COLUMN) == 1).alias("test_rows"),
    )
    found_in = (
        when(col("test_rows") == 0, "train_only")
        .when(col("train_rows") == 0, "test_only")
        .otherwise("both")
    )
    return level_counts.withColumns(
        {
            "train_share": try_divide("train_rows", _sum_over_levels("train_rows")),
            "test_share": try_divide("test_rows", _sum_over_levels("test_rows")),
            "found_in": found_in,
        }
    )


def redundant_card_features(
    spark: SparkSession,
    data_dir: str,
    threshold: float = REDUNDANT_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Find highly correlated pairs of credit card features, as candidates for the drop list."""
    card_features = summarize_card_months(
        read_table(spark, data_dir, "credit_card_balance"), {}
    )
    pairs = correlate_columns(
        card_features,
        get_numeric_columns(card_features, excluding=[APPLICANT_ID, "cc_count"]),
    )
    return pairs.filter(F.abs("correlation") >= threshold).select(
        col("column_a").alias("feature_a"),
        col("column_b").alias("feature_b"),
        col("row_count").alias("applicants"),
        "correlation",
    )


def organization_income_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median income per organization type and count the applicants below it."""
    return group_median(
        read_applications(spark, data_dir), ORGANIZATION_COLUMN, INCOME_COLUMN
    ).withColumnsRenamed(
        {"row_count": "applicants", "value_count": "incomes", "median": "median_income"}
    )


def approx_income_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median income per organization type in a single pass, without sorting."""
    medians = approx_group_median(
        read_applications(spark, data_dir), ORGANIZATION_COLUMN, INCOME_COLUMN
    )
    return medians.withColumnsRenamed(
        {"value_count": "incomes", "median": "median_income"}
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of instalment amounts, shortfalls and delays."""
    payment_metrics = read_table(spark, data_dir, "installments_payments").select(
        "amt_instalment",
        "amt_payment",
        difference("amt_instalment", "amt_payment").alias("payment_diff"),
        difference("days_entry_payment", "days_instalment").alias("days_late"),
    )
    return approx_percentiles(payment_metrics, payment_metrics.columns)


def _sum_over_levels(count_column: str) -> Column:
    return F.sum(count_column).over(Window.partitionBy("column_name"))
