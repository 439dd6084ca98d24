"""Categorical encoding jobs. Results are in long format because the levels depend on the data."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from riskloom.features.applications import LABEL_ENCODED_COLUMNS
from riskloom.features.balances import summarize_card_months
from riskloom.features.bureau import (
    get_status_share_columns,
    summarize_credits,
    summarize_months,
)
from riskloom.features.matrix import (
    build_stages,
    get_vocabulary_sources,
    join_stages,
    fit_recipe,
)
from riskloom.features.pruning import get_model_features
from riskloom.features.vocabularies import ENCODINGS, fit_vocabulary
from riskloom.functions.names import (
    resolve_feature_columns,
    quoted,
    format_statistic_name,
)
from riskloom.operators.aggregate import AggregationBlock, aggregate_by_key
from riskloom.operators.columns import melt_features, melt, select_columns
from riskloom.operators.encoding import (
    EncodingOptions,
    collect_vocabularies,
    get_indicator_names,
    sparse_one_hot_encode,
    sparse_level_shares,
    build_vocabulary_table,
)
from riskloom.plans.inputs import read_applications
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    CREDIT_ID,
    SOURCE_SCHEMAS,
)
from riskloom.sources.tables import read_sources, read_table
from riskloom.storage import resolve_output_folder, create_small_df, write_table

# Non-default encoding options for every stage with categorical columns.
ALTERNATIVE_ENCODINGS = {
    "application": EncodingOptions(drop_first=True),
    "bureau": EncodingOptions(null_level=False, drop_first=True),
    "bureau_balance": EncodingOptions(null_level=False, drop_first=True),
    "previous_application": EncodingOptions(drop_first=True),
    "pos_cash_balance": EncodingOptions(),
    "credit_card_balance": EncodingOptions(),
}

_INDICATOR_STATISTICS = {
    "min": "int",
    "max": "int",
    "mean": "double",
    "sum": "bigint",
    "var": "double",
}


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the vocabulary that determines which indicator features exist."""
    categorical_tables = [
        name for name, schema in SOURCE_SCHEMAS.items() if "string" in schema.values()
    ]
    vocabulary_df = build_vocabulary_table(
        get_vocabulary_sources(read_sources(spark, data_dir, categorical_tables)),
        ENCODINGS,
    )
    return write_table(
        vocabulary_df, f"{resolve_output_folder(spark, output_dir)}/category_vocabulary"
    )


def stage_encoding_options(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encodings: Mapping[str, EncodingOptions] = ALTERNATIVE_ENCODINGS,
) -> DataFrame:
    """Write the feature matrix using `encodings`; return each encoded feature's count and sum."""
    sources = read_sources(spark, data_dir)
    recipe = fit_recipe(sources, encodings)
    stages = build_stages(sources, recipe)
    matrix_df = write_table(
        join_stages(stages),
        f"{resolve_output_folder(spark, output_dir)}/feature_matrix",
    )

    empty_vocabularies = {source: {} for source in recipe.vocabularies}
    numeric_stages = build_stages(
        sources, replace(recipe, vocabularies=empty_vocabularies)
    )
    per_credit_df = summarize_months(
        sources["bureau_balance"], recipe.vocabularies["bureau_balance"]
    )
    status_features = {
        format_statistic_name("buro", share, "mean")
        for share in get_status_share_columns(per_credit_df)
    }
    source_by_feature = {
        feature: "bureau_balance" if feature in status_features else stage
        for stage, df in stages.items()
        for feature in sorted(
            set(get_model_features(df)) - set(get_model_features(numeric_stages[stage]))
        )
    }
    lookup_rows = [
        (index, source_by_feature[feature], feature)
        for index, feature in enumerate(source_by_feature)
    ]
    lookup_df = create_small_df(
        spark, lookup_rows, "column_no int, source_name string, feature_name string"
    )
    agg_exprs = count("value").alias("value_count"), F.sum("value").alias("value_sum")
    totals_df = (
        melt(matrix_df, list(source_by_feature)).groupBy("column_no").agg(*agg_exprs)
    )
    return lookup_df.join(totals_df, "column_no", "left").drop("column_no").fillna(0)


def application_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's non-zero one-hot indicators, dropping each column's first level."""
    applications_df = read_applications(spark, data_dir).drop(*LABEL_ENCODED_COLUMNS)
    encoded_df = sparse_one_hot_encode(
        applications_df, APPLICANT_ID, fit_vocabulary("application", applications_df)
    )
    return encoded_df.filter(col("feature_no").isNotNull()).drop("level_no")


def encode_with_saved_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode test applications with the saved training vocabulary and flag unseen values."""
    train_df, test_df = read_sources(spark, data_dir, APPLICATION_TABLES).values()
    vocabulary_df = build_vocabulary_table(
        {"application": train_df}, {"application": EncodingOptions()}
    )
    saved_vocabulary_df = write_table(
        vocabulary_df, f"{resolve_output_folder(spark, output_dir)}/training_vocabulary"
    )
    encoded_df = sparse_one_hot_encode(
        test_df, APPLICANT_ID, collect_vocabularies(saved_vocabulary_df)["application"]
    )
    return encoded_df.withColumn("unseen", col("level_no").isNull()).drop("feature_no")


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's share of bureau credits by status, currency and credit type."""
    return _compute_category_shares(spark, data_dir, "bureau", "buro")


def previous_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's non-zero shares of previous applications by category level."""
    return sparse_level_shares(
        read_table(spark, data_dir, "previous_application"), APPLICANT_ID, "prev"
    )


def pos_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's share of loan months by contract status (first level dropped)."""
    return _compute_category_shares(spark, data_dir, "pos_cash_balance", "pos")


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month range, month count and non-zero status shares of each bureau credit."""
    balance_df = read_table(spark, data_dir, "bureau_balance")
    month_stats_df = melt_features(summarize_months(balance_df, {}), CREDIT_ID)
    return month_stats_df.union(sparse_level_shares(balance_df, CREDIT_ID))


def bureau_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-credit shares of each monthly bureau status by applicant."""
    bureau_df, balance_df = read_sources(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    per_credit_df = summarize_months(
        balance_df, fit_vocabulary("bureau_balance", balance_df)
    )
    feature_names = [
        format_statistic_name("buro", share, "mean")
        for share in get_status_share_columns(per_credit_df)
    ]
    per_applicant_df = select_columns(
        summarize_credits(bureau_df, per_credit_df, {}), [APPLICANT_ID, *feature_names]
    )
    return melt_features(per_applicant_df, APPLICANT_ID)


def credit_card_status_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five statistics per applicant and card status indicator (first level dropped)."""
    balance_df = read_table(spark, data_dir, "credit_card_balance")
    status_df = balance_df.select(APPLICANT_ID, "name_contract_status")
    vocabulary = fit_vocabulary("credit_card_balance", status_df)
    summary_df = summarize_card_months(status_df, vocabulary)

    indicator_structs = []
    for indicator in get_indicator_names(vocabulary):
        feature_names = [
            format_statistic_name("cc", indicator, statistic)
            for statistic in _INDICATOR_STATISTICS
        ]
        statistic_exprs = (
            expr(f"CAST({quoted(column)} AS {dtype}) AS indicator_{statistic}")
            for column, (statistic, dtype) in zip(
                resolve_feature_columns(summary_df, feature_names),
                _INDICATOR_STATISTICS.items(),
            )
        )
        indicator_structs.append(
            struct(lit(indicator).alias("indicator_name"), *statistic_exprs)
        )
    return summary_df.select(APPLICANT_ID, inline(array(*indicator_structs)))


def _compute_category_shares(
    spark: SparkSession, data_dir: str, source: str, prefix: str
) -> DataFrame:
    df = read_table(spark, data_dir, source)
    shares_df = aggregate_by_key(
        df, APPLICANT_ID, AggregationBlock(prefix, shares=fit_vocabulary(source, df))
    )
    return melt_features(shares_df, APPLICANT_ID)
