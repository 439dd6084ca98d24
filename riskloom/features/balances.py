"""Features derived from the monthly balances of an applicant's loans and cards at this lender."""

from pyspark.sql import DataFrame

from riskloom.operators.aggregate import AggregationBlock, build_spec, aggregate_by_key
from riskloom.operators.columns import get_numeric_columns
from riskloom.operators.encoding import Vocabulary, one_hot_encode
from riskloom.sources.schemas import APPLICANT_ID, ID_COLUMNS

# Per-applicant aggregations of monthly point-of-sale and cash loan balances.
POS_CASH_STATISTICS = {
    "months_balance": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}

# Aggregations applied to every numeric credit card column except IDs.
CARD_STATISTICS = ("min", "max", "mean", "sum", "var")


def summarize_loan_months(months: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate loan balances per applicant (`pos_`): recency, days past due and status shares."""
    block = AggregationBlock("pos", POS_CASH_STATISTICS, count=True, shares=vocabulary)
    return aggregate_by_key(months, APPLICANT_ID, block)


def summarize_card_months(months: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate every credit card measure and one-hot status column per applicant (`cc_`)."""
    encoded_df, _ = one_hot_encode(months, vocabulary)
    spec = build_spec(
        get_numeric_columns(encoded_df, excluding=ID_COLUMNS), *CARD_STATISTICS
    )
    return aggregate_by_key(
        encoded_df, APPLICANT_ID, AggregationBlock("cc", spec, count=True)
    )
