"""Distribution drift metrics between two sets of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, log, when

from riskloom.functions.missing import finite_or_null, number
from riskloom.operators.columns import melt, with_column_names
from riskloom.operators.ordering import with_running_totals

NUM_BINS = 10
EPSILON = 1e-6


def stability_index(
    df: DataFrame, columns: Sequence[str], is_base_col: str
) -> DataFrame:
    """Compute each column's population stability index (PSI) between baseline and other rows.

    `is_base_col` flags the baseline rows. Bin edges are the exact deciles of the baseline's finite
    values, compared in single precision, and nulls get a separate bin. Every bin count is smoothed
    by adding 0.5. The result also includes `bin_count`, `base_nulls` and `other_nulls`.
    """
    value = (
        when(F.abs("value") <= EPSILON, 0.0).otherwise(number("value")).cast("float")
    )
    counts = (
        melt(df, columns, [is_base_col])
        .groupBy("column_no", value.cast("double").alias("value"))
        .agg(
            count_if(is_base_col).alias("base"),
            count_if(~col(is_base_col)).alias("other"),
        )
        .withColumn(
            "n",
            when(finite_or_null(col("value")).isNotNull(), col("base")).otherwise(0),
        )
    )

    def decile_index(rank_sql: str) -> Column:
        return expr(
            f"least({NUM_BINS} * ({rank_sql}) DIV greatest(n_total, 1), {NUM_BINS - 1})"
        )

    bin_index = decile_index("n_before")
    bins = (
        with_running_totals(counts, ["n"], ["value"], ["column_no"])
        .groupBy("column_no", when(col("value").isNotNull(), bin_index).alias("bin"))
        .agg(
            F.sum("base").alias("base"),
            F.sum("other").alias("other"),
            count_if(decile_index("n_before + n") > bin_index).alias("edges"),
        )
    )
    column_window = Window.partitionBy("column_no")
    bin_count = F.sum("edges").over(column_window) + 2
    sizes = {
        f"{s}_size": F.sum(s).over(column_window) + bin_count / 2
        for s in ("base", "other")
    }

    def psi_term(base: Column | int, other: Column | int) -> Column:
        p = (base + 0.5) / col("base_size")
        q = (other + 0.5) / col("other_size")
        return (q - p) * log(q / p)

    def count_nulls(side: str) -> Column:
        return F.sum(when(col("bin").isNull(), col(side)).otherwise(0)).alias(
            f"{side}_nulls"
        )

    empty_bins = col("bin_count") - count("*")
    psi = F.sum(psi_term(col("base"), col("other"))) + empty_bins * psi_term(0, 0)
    per_column = (
        bins.withColumns({"bin_count": bin_count.cast("int"), **sizes})
        .groupBy("column_no", "bin_count", *sizes)
        .agg(count_nulls("base"), count_nulls("other"), psi.alias("stability_index"))
    )
    return with_column_names(per_column.drop(*sizes), columns)
