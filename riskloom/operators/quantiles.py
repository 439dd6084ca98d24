"""Exact medians and ranks within groups of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from riskloom.functions.missing import number
from riskloom.operators.joins import join_many_to_one
from riskloom.operators.ordering import with_running_totals


def group_median(df: DataFrame, by: str, column: str) -> DataFrame:
    """Compute the exact `median` per non-null group, averaging the middle pair for even counts.

    Also returns `row_count`, `value_count` and `below_median`. Spark's built-in `median` buffers
    all of a group's distinct values in one task; this keeps them distributed across the cluster.
    """
    counts = (
        df.filter(col(by).isNotNull())
        .groupBy(by, number(column).alias("value"))
        .agg(count("*").alias("row_count"), count(number(column)).alias("n"))
    )
    ranked = with_running_totals(counts, ["n"], ["value"], [by])
    n_before = col("n_before")
    midpoint = col("n_total") / 2
    middle_value = when(
        (n_before <= midpoint) & (n_before + col("n") >= midpoint), col("value")
    )
    return ranked.groupBy(by).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("n").alias("value_count"),
        (F.min(middle_value) / 2 + F.max(middle_value) / 2).alias("median"),
        F.sum(when(n_before + col("n") <= midpoint, col("n")).otherwise(0)).alias(
            "below_median"
        ),
    )


def with_group_median(
    df: DataFrame, by: str, column: str, output_col: str
) -> DataFrame:
    """Add the exact group median to every row, or null if its group key is null."""
    medians = group_median(df, by, column).select(by, col("median").alias(output_col))
    return join_many_to_one(df, medians, by, "left")


def with_relative_rank(
    df: DataFrame, by: str, column: str, output_col: str
) -> DataFrame:
    """Add a non-null column's rank in its group, divided by group size. Ties get the mean rank."""
    counts = df.groupBy(by, column).agg(count("*").alias("n"))
    mean_rank = col("n_before") + (col("n") + 1) / 2
    ranks = with_running_totals(counts, ["n"], [column], [by]).select(
        by, column, (mean_rank / col("n_total")).alias(output_col)
    )
    return join_many_to_one(df, ranks, [by, column])
