"""Credit bureau features: an applicant's credits at other lenders and their monthly balances."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.operators.aggregate import AggregationBlock, build_spec, aggregate_by_key
from riskloom.operators.columns import get_numeric_columns
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.joins import join_aggregate
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID

# Per-credit aggregations of monthly balances.
MONTH_STATISTICS = {"months_balance": ("min", "max", "size")}

# Per-applicant aggregations of bureau credits.
CREDIT_STATISTICS = {
    "days_credit": ("mean", "var"),
    "days_credit_enddate": ("mean",),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("mean", "max"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("mean", "sum"),
    "amt_credit_sum_debt": ("mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}


def summarize_months(balances: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate monthly balances per credit: first and last month, row count and status shares."""
    return aggregate_by_key(
        balances, CREDIT_ID, AggregationBlock("", MONTH_STATISTICS, shares=vocabulary)
    )


def summarize_credits(
    credits: DataFrame, month_summary: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Aggregate all credits (`buro_`) and closed credits (`closed_`) per applicant.

    `month_summary` is the output of `summarize_months`. Its status shares are averaged over
    credits rather than pooled, so each credit has equal weight regardless of its duration.
    """
    status_share_spec = build_spec(get_status_share_columns(month_summary), "mean")
    return aggregate_by_key(
        join_aggregate(credits, month_summary, CREDIT_ID),
        APPLICANT_ID,
        AggregationBlock(
            "buro", {**CREDIT_STATISTICS, **status_share_spec}, shares=vocabulary
        ),
        AggregationBlock(
            "closed", CREDIT_STATISTICS, where=col("credit_active") == "Closed"
        ),
    )


def summarize_credit_states(credits: DataFrame, month_summary: DataFrame) -> DataFrame:
    """Compute `credit_count` and the numeric aggregates per applicant and credit status."""
    keys = [APPLICANT_ID, "credit_active"]
    joined_df = join_aggregate(credits, month_summary, CREDIT_ID)
    return aggregate_by_key(
        joined_df,
        keys,
        AggregationBlock("credit", count=True),
        AggregationBlock("", CREDIT_STATISTICS),
    )


def get_status_share_columns(month_summary: DataFrame) -> list[str]:
    """Return the names of the status share columns in `summarize_months` output."""
    return get_numeric_columns(month_summary, excluding=[CREDIT_ID, *CREDIT_STATISTICS])
