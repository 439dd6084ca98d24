"""Features derived from an applicant's instalment payments on previous loans."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, when, zeroifnull

from riskloom.functions.arithmetic import difference, positive_part, ratio
from riskloom.functions.missing import number
from riskloom.operators.aggregate import (
    AggregationBlock,
    join_child_aggregates,
    aggregate_by_key,
)
from riskloom.operators.encoding import Vocabulary
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID

# Per-applicant aggregations of instalment payments.
PAYMENT_STATISTICS = {
    "num_instalment_version": ("nunique",),
    "num_instalment_number": ("min", "max", "mean"),
    "dpd": ("max", "mean", "sum", "min", "std"),
    "dbd": ("max", "mean", "sum", "min", "std"),
    "payment_perc": ("max", "mean", "var", "min", "std"),
    "payment_diff": ("max", "mean", "var", "min", "std"),
    "amt_instalment": ("max", "mean", "sum", "min", "std"),
    "amt_payment": ("min", "max", "mean", "sum", "std"),
    "days_entry_payment": ("max", "mean", "sum", "std"),
}
PAYMENT_BLOCK = AggregationBlock("instal", PAYMENT_STATISTICS, count=True)

RECENT_WINDOW_DAYS = (90, 365, 730)


def with_payment_features(payments: DataFrame) -> DataFrame:
    """Add payment amount and timeliness features to each instalment.

    `payment_perc` is the fraction paid and `payment_diff` is the shortfall. `dpd` and `dbd` are
    days past due and days before due; a missed instalment has no payment date and gets 0 for both.
    """
    delay = difference("days_entry_payment", "days_instalment")
    return payments.withColumns(
        {
            "payment_perc": ratio("amt_payment", "amt_instalment"),
            "payment_diff": difference("amt_instalment", "amt_payment"),
            "dpd": positive_part(delay),
            "dbd": positive_part(difference("days_instalment", "days_entry_payment")),
            "late": (positive_part(delay) > 0).cast("int"),
        }
    )


def summarize_payments(payments: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate late, early and partial payment features per applicant (`instal_`)."""
    block = replace(PAYMENT_BLOCK, shares=vocabulary)
    return aggregate_by_key(with_payment_features(payments), APPLICANT_ID, block)


def summarize_recent_payments(
    payments: DataFrame, window_days: Sequence[int] = RECENT_WINDOW_DAYS
) -> DataFrame:
    """Aggregate payments per applicant and lookback window, omitting windows with nothing due."""
    due_day = col("days_instalment")
    return (
        with_payment_features(payments)
        .filter(col(APPLICANT_ID).isNotNull() & due_day.between(-max(window_days), 0))
        .withColumn("span_days", explode(lit(list(window_days))))
        .filter(due_day >= -col("span_days"))
        .groupBy(APPLICANT_ID, "span_days")
        .agg(
            count("*").alias("payment_rows"),
            avg("dpd").alias("dpd_mean"),
            F.max("dpd").alias("dpd_max"),
            avg("late").alias("late_share"),
            F.sum(zeroifnull(number("amt_payment"))).alias("amt_payment_sum"),
            avg("payment_diff").alias("payment_diff_mean"),
        )
    )


def summarize_payments_by_loan(previous: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments per loan, then per applicant, weighting loans with payments equally."""
    loan_block = AggregationBlock(
        "loan", {"dpd": ("mean",), "late": ("mean",), "amt_payment": ("sum",)}
    )
    loans_df = join_child_aggregates(
        previous, with_payment_features(payments), LOAN_ID, loan_block
    )
    credit_amount = number("amt_credit")
    repaid_ratio = when(credit_amount > 0, col("loan_amt_payment_sum") / credit_amount)
    return (
        loans_df.filter(col(APPLICANT_ID).isNotNull())
        .groupBy(APPLICANT_ID)
        .agg(
            count("loan_dpd_mean").alias("loans_with_payments"),
            avg("loan_dpd_mean").alias("dpd_mean_mean"),
            F.max("loan_dpd_mean").alias("dpd_mean_max"),
            avg("loan_late_mean").alias("late_share_mean"),
            avg(repaid_ratio).alias("repaid_ratio_mean"),
        )
    )
