"""Per-applicant aggregates of the payment and monthly bureau balance streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from riskloom.features.payments import with_payment_features
from riskloom.functions.missing import number
from riskloom.operators.cleaning import union_tables
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import APPLICANT_ID, CREDIT_ID, LOAD_DAY_COL
from riskloom.storage import checkpointed
from riskloom.streaming.feeds import start_upsert_stream

# The monthly statuses of an overdue credit, from least to most severe.
OVERDUE_STATUSES = ("1", "2", "3", "4", "5")


def track_payments(
    stream_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each applicant's payment summary into `table`, deduplicating redelivered rows.

    Duplicates can arrive arbitrarily late, so there is no watermark and every distinct payment
    stays in the state store. That state is partitioned by the whole row, not by applicant.
    """
    # The state store compares keys bytewise; adding zero normalizes -0.0 to 0.0.
    normalized_cols = {
        name: number(name) + 0.0
        for name, dtype in stream_df.dtypes
        if dtype == "double"
    }
    payments_df = (
        stream_df.filter(col(APPLICANT_ID).isNotNull())
        .drop(LOAD_DAY_COL)
        .withColumns(normalized_cols)
    )
    summary_df = (
        with_payment_features(payments_df.dropDuplicates())
        .groupBy(APPLICANT_ID)
        .agg(
            count("*").alias("payments"),
            F.sum("late").alias("late_payments"),
            F.max("dpd").alias("dpd_max"),
            avg("dpd").alias("dpd_mean"),
            avg("dbd").alias("dbd_mean"),
            F.sum(zeroifnull("amt_payment")).alias("amt_payment_sum"),
            F.max("days_entry_payment").alias("last_payment_day"),
        )
    )
    return start_upsert_stream(summary_df, table, checkpoint_dir, trigger_interval)


def track_arrears(
    stream_df: DataFrame,
    applicant_lookup: KeyedTable,
    table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each applicant's arrears at other lenders into `table` as monthly records arrive.

    Each micro-batch is aggregated by credit, mapped to applicants by looking up only those credits
    in `applicant_lookup`, and merged with the stored aggregates. The table is the only state.
    """
    is_overdue = col("status").isin(*OVERDUE_STATUSES)
    monthly_df = stream_df.select(
        CREDIT_ID,
        lit(1).alias("month_rows"),
        when(is_overdue, 1).otherwise(0).alias("overdue_rows"),
        when(is_overdue, col("status").try_cast("int"))
        .otherwise(0)
        .alias("worst_status"),
        when(is_overdue, col("months_balance")).alias("last_overdue_month"),
    )

    def compute_applicant_updates(batch_df: DataFrame) -> DataFrame:
        credits_df = checkpointed(_merge_arrears(batch_df, CREDIT_ID))
        mapping_df = applicant_lookup.lookup(credits_df).filter(
            col(APPLICANT_ID).isNotNull()
        )
        delta_df = _merge_arrears(credits_df.join(mapping_df, CREDIT_ID), APPLICANT_ID)
        if not table.versions():
            return delta_df
        delta_df = checkpointed(delta_df)
        return _merge_arrears(
            union_tables([delta_df, table.lookup(delta_df)]), APPLICANT_ID
        )

    return start_upsert_stream(
        monthly_df, table, checkpoint_dir, trigger_interval, compute_applicant_updates
    )


def _merge_arrears(partial_aggs_df: DataFrame, group_key: str) -> DataFrame:
    return partial_aggs_df.groupBy(group_key).agg(
        F.sum("month_rows").alias("month_rows"),
        F.sum("overdue_rows").alias("overdue_rows"),
        (F.sum("overdue_rows") / F.sum("month_rows")).alias("overdue_share"),
        F.max("worst_status").alias("worst_status"),
        F.max("last_overdue_month").alias("last_overdue_month"),
    )
