"""Aggregation and join steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.applications import ORGANIZATION_COLUMN, INCOME_COLUMN
from riskloom.features.balances import CARD_STATISTICS, POS_CASH_STATISTICS
from riskloom.features.bureau import MONTH_STATISTICS
from riskloom.operators.aggregate import (
    AggregationBlock,
    join_child_aggregates,
    build_spec,
    aggregate_by_key,
)
from riskloom.operators.cleaning import column_mean, filter_by_value
from riskloom.operators.columns import melt_features, get_numeric_columns
from riskloom.operators.encoding import learn_vocabulary
from riskloom.operators.joins import join_aggregates, join_many_to_one
from riskloom.operators.profiling import table_shapes
from riskloom.operators.quantiles import group_median, with_group_median
from riskloom.plans.inputs import read_applications, read_labelled_scores
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, ID_COLUMNS, TARGET
from riskloom.sources.tables import read_sources, read_table


def loan_month_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly POS/cash balances per applicant using each column's declared statistics."""
    return _aggregate_per_applicant(
        spark,
        data_dir,
        "pos_cash_balance",
        AggregationBlock("pos", POS_CASH_STATISTICS),
    )


def all_loan_month_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same five statistics per applicant for every numeric non-ID POS/cash column."""
    balances = read_table(spark, data_dir, "pos_cash_balance")
    spec = build_spec(
        get_numeric_columns(balances, excluding=ID_COLUMNS), *CARD_STATISTICS
    )
    return aggregate_by_key(balances, APPLICANT_ID, AggregationBlock("pos", spec))


def credit_month_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bureau balances per credit, with unprefixed intermediate column names."""
    balances = read_table(spark, data_dir, "bureau_balance")
    return aggregate_by_key(balances, CREDIT_ID, AggregationBlock("", MONTH_STATISTICS))


def payment_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's minimum and maximum payment."""
    return _aggregate_payments(spark, data_dir, "amt_payment", "min", "max")


def payment_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's mean payment."""
    return _aggregate_payments(spark, data_dir, "amt_payment", "mean")


def payment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each applicant's payments; 0 if every instalment was missed."""
    return _aggregate_payments(spark, data_dir, "amt_payment", "sum")


def payment_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample variance and standard deviation of each applicant's payments."""
    return _aggregate_payments(spark, data_dir, "amt_payment", "var", "std")


def payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's payment rows, including missed instalments."""
    return _aggregate_payments(spark, data_dir, "amt_payment", "size")


def payment_plan_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of payment plan versions per applicant."""
    return _aggregate_payments(spark, data_dir, "num_instalment_version", "nunique")


def median_credit_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median credit amount per bureau credit type."""
    medians = group_median(
        read_table(spark, data_dir, "bureau"), "credit_type", "amt_credit_sum"
    )
    return medians.select("credit_type", "median")


def mean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean income across all applicants."""
    return column_mean(read_applications(spark, data_dir), INCOME_COLUMN)


def card_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's share of monthly card records by contract status, including null."""
    balances = read_table(spark, data_dir, "credit_card_balance")
    shares = aggregate_by_key(
        balances,
        APPLICANT_ID,
        AggregationBlock("cc", shares=learn_vocabulary(balances)),
    )
    return melt_features(shares, APPLICANT_ID)


def amounts_by_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's approved and refused application amounts in a single group-by."""
    spec = {"amt_application": ("mean", "sum")}
    status = col("name_contract_status")
    approved_block = AggregationBlock("approved", spec, where=status == "Approved")
    refused_block = AggregationBlock("refused", spec, where=status == "Refused")
    return _aggregate_per_applicant(
        spark, data_dir, "previous_application", approved_block, refused_block
    )


def months_per_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly records per bureau credit, then aggregate the counts per applicant."""
    credits, balances = read_sources(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    joined_df = join_child_aggregates(
        credits, balances, CREDIT_ID, AggregationBlock("", MONTH_STATISTICS)
    )
    return aggregate_by_key(
        joined_df,
        APPLICANT_ID,
        AggregationBlock("buro", {"months_balance_size": ("mean", "sum")}),
    )


def source_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the eight source tables."""
    return table_shapes(read_sources(spark, data_dir))


def applicants_with_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly POS/cash and card record counts to each applicant; null without a history."""
    counts = [
        _aggregate_per_applicant(
            spark, data_dir, "pos_cash_balance", AggregationBlock("pos", count=True)
        ),
        _aggregate_per_applicant(
            spark, data_dir, "credit_card_balance", AggregationBlock("cc", count=True)
        ),
    ]
    applicants = read_applications(spark, data_dir).select(APPLICANT_ID, TARGET)
    return join_aggregates(applicants, counts, APPLICANT_ID)


def applicants_with_employer_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant with the median income for their organization type."""
    incomes = read_applications(spark, data_dir).select(
        APPLICANT_ID, ORGANIZATION_COLUMN, INCOME_COLUMN
    )
    incomes_with_median = with_group_median(
        incomes, ORGANIZATION_COLUMN, INCOME_COLUMN, "new_inc_by_org"
    )
    return incomes_with_median.select(
        APPLICANT_ID, ORGANIZATION_COLUMN, "new_inc_by_org"
    )


def scores_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each usable validation score to its label by key, never by row position."""
    return read_labelled_scores(spark, data_dir, "model_name", "fold")


def months_of_active_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the monthly bureau records to active credits with a semi join."""
    credits, balances = read_sources(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    active_credit_ids = filter_by_value(credits, "credit_active", "Active").select(
        CREDIT_ID
    )
    return join_many_to_one(balances, active_credit_ids, CREDIT_ID, "left_semi")


def _aggregate_per_applicant(
    spark: SparkSession, data_dir: str, table_name: str, *blocks: AggregationBlock
) -> DataFrame:
    return aggregate_by_key(
        read_table(spark, data_dir, table_name), APPLICANT_ID, *blocks
    )


def _aggregate_payments(
    spark: SparkSession, data_dir: str, column: str, *statistics: str
) -> DataFrame:
    block = AggregationBlock("instal", {column: statistics})
    return _aggregate_per_applicant(spark, data_dir, "installments_payments", block)
