"""Features derived from an applicant's previous applications at this lender."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.arithmetic import ratio
from riskloom.operators.aggregate import AggregationBlock, build_spec, aggregate_by_key
from riskloom.operators.cleaning import sentinel_to_null
from riskloom.operators.encoding import Vocabulary
from riskloom.sources.schemas import APPLICANT_ID, MISSING_DAY_SENTINEL

SCHEDULE_DAY_COLUMNS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Per-applicant aggregations of previous applications.
APPLICATION_STATISTICS = {
    "amt_annuity": ("max", "mean"),
    "amt_application": ("max", "mean"),
    "amt_credit": ("max", "mean"),
    "app_credit_perc": ("max", "mean"),
    "amt_down_payment": ("max", "mean"),
    "amt_goods_price": ("max", "mean"),
    "hour_appr_process_start": ("max", "mean"),
    "rate_down_payment": ("max", "mean"),
    "days_decision": ("max", "mean"),
    "cnt_payment": ("mean", "sum"),
}


def summarize_previous(previous: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Aggregate all (`prev_`), `approved_` and `refused_` previous applications per applicant.

    `app_credit_perc` is the ratio of the requested amount to the granted amount.
    """
    status = col("name_contract_status")
    return aggregate_by_key(
        previous.withColumn("app_credit_perc", ratio("amt_application", "amt_credit")),
        APPLICANT_ID,
        AggregationBlock("prev", APPLICATION_STATISTICS, shares=vocabulary),
        AggregationBlock(
            "approved", APPLICATION_STATISTICS, where=status == "Approved"
        ),
        AggregationBlock("refused", APPLICATION_STATISTICS, where=status == "Refused"),
    )


def summarize_schedules(previous: DataFrame) -> DataFrame:
    """Compute the min, max and mean of each schedule day column per applicant.

    Sentinel values are excluded from the aggregates and counted in `sentinel_count`.
    """
    sentinel_flags = (
        col(column).eqNullSafe(MISSING_DAY_SENTINEL).cast("int")
        for column in SCHEDULE_DAY_COLUMNS
    )
    counted_df = previous.withColumn("sentinel", reduce(add, sentinel_flags))
    cleaned_df = sentinel_to_null(
        counted_df, SCHEDULE_DAY_COLUMNS, MISSING_DAY_SENTINEL
    )
    spec = {
        **build_spec(SCHEDULE_DAY_COLUMNS, "min", "max", "mean"),
        "sentinel": ("sum",),
    }
    return (
        aggregate_by_key(cleaned_df, APPLICANT_ID, AggregationBlock("", spec))
        .withColumn("sentinel_count", col("sentinel_sum").cast("bigint"))
        .drop("sentinel_sum")
    )
