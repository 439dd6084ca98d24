"""Row numbers and running totals over groups of any size.

A window partitioned by group sorts each whole group in one task. This module instead
range-partitions the rows into buckets of roughly equal size, processes each bucket independently,
and offsets it by the totals of the preceding buckets. Only those totals, one row per bucket, are
combined in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from riskloom.functions.missing import ColumnOrName
from riskloom.functions.names import quoted
from riskloom.operators.joins import broadcast_if_small
from riskloom.session import get_shuffle_partitions
from riskloom.storage import checkpointed

RANGE_BUCKET_COL = "_slice"

# The grouping columns packed into one struct, which serves as a null-safe join key.
_GROUP_COL = "_group"


def with_range_bucket(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `RANGE_BUCKET_COL`, a bucket ID that is non-decreasing in sort order within a group.

    The range boundaries are sampled and differ between evaluations, so checkpoint the result before
    reading it twice.
    """
    return df.repartitionByRange(*by, *order_by).withColumn(
        RANGE_BUCKET_COL, spark_partition_id()
    )


def repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition by bucket ID for per-bucket windows. Hashing would put several in one task."""
    return df.repartitionById(
        get_shuffle_partitions(df.sparkSession), col(RANGE_BUCKET_COL)
    )


def exclusive_running_sum(
    value: ColumnOrName, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    """Sum a value over the preceding rows of a window, returning 0 for the first row."""
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add `row_no`, the one-based row number within each group, and the group size `group_rows`."""
    sorted_df = with_range_bucket(df, by, order_by).sortWithinPartitions(*by, *order_by)
    bucketed = checkpointed(
        sorted_df.withColumns(
            {_GROUP_COL: struct(*by), "_place": monotonically_increasing_id()}
        )
    )
    bucket_stats = bucketed.groupBy(_GROUP_COL, RANGE_BUCKET_COL).agg(
        count("*").alias("rows"), F.min("_place").alias("first_place")
    )
    offsets = bucket_stats.select(
        _GROUP_COL,
        RANGE_BUCKET_COL,
        (
            exclusive_running_sum("rows", [_GROUP_COL], [RANGE_BUCKET_COL])
            - col("first_place")
            + 1
        ).alias("_shift"),
        _group_total("rows").alias("group_rows"),
    )
    return bucketed.join(
        broadcast_if_small(offsets), [_GROUP_COL, RANGE_BUCKET_COL]
    ).selectExpr(*map(quoted, df.columns), "_place + _shift AS row_no", "group_rows")


def with_running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each column's exclusive running sum `COLUMN_before` and total `COLUMN_total` per group.

    Rows with equal sort keys share a bucket, so pre-aggregate ties.
    """
    bucketed = checkpointed(
        with_range_bucket(df, by, order_by).withColumn(_GROUP_COL, struct(*by))
    )
    bucket_totals = bucketed.groupBy(_GROUP_COL, RANGE_BUCKET_COL).agg(
        *(F.sum(column).alias(column) for column in columns)
    )
    offsets = bucket_totals.select(
        _GROUP_COL,
        RANGE_BUCKET_COL,
        *(
            exclusive_running_sum(column, [_GROUP_COL], [RANGE_BUCKET_COL]).alias(
                f"{column}_before"
            )
            for column in columns
        ),
        *(_group_total(column).alias(f"{column}_total") for column in columns),
    )
    running_sums = {
        f"{column}_before": col(f"{column}_before")
        + exclusive_running_sum(column, [_GROUP_COL, RANGE_BUCKET_COL], order_by)
        for column in columns
    }
    joined = repartition_by_bucket(bucketed).join(
        broadcast_if_small(offsets), [_GROUP_COL, RANGE_BUCKET_COL]
    )
    return joined.withColumns(running_sums).drop(_GROUP_COL, RANGE_BUCKET_COL)


def _group_total(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy(_GROUP_COL))
