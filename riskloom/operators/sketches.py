"""Single-pass approximate quantiles and distinct counts, without sorting the rows.

A large table has so many partitions that merging all their sketches would overload a single task.
Sketches are therefore merged in two stages: into a fixed number of shards, then across shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    pmod,
    posexplode_outer,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.lookups import constant_array
from riskloom.functions.missing import number
from riskloom.functions.names import quoted
from riskloom.operators.columns import with_column_names
from riskloom.operators.ordering import exclusive_running_sum

_NUM_SKETCH_SHARDS = 64
_DISTINCT_SKETCH_BITS = 15
_QUANTILE_ACCURACY = 5_000

# The number of evenly spaced quantiles used to approximate a shard's distribution.
NUM_QUANTILE_POINTS = 1_000

# Maximum rank error of the quantile points, as a fraction of all values: half a step, plus twice
# the documented error of Spark's quantile sketch as a safety margin.
RANK_ERROR = 0.5 / NUM_QUANTILE_POINTS + 2 / _QUANTILE_ACCURACY


def weighted_quantile_points(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Approximate the distribution per group and `column_no` with a bounded set of `value` rows.

    Their `weight` sums to `NUM_QUANTILE_POINTS` times the exact value count. A column with no
    values gets a null with weight 0.
    """
    probabilities = constant_array(
        [(step + 0.5) / NUM_QUANTILE_POINTS for step in range(NUM_QUANTILE_POINTS)],
        "double",
    )
    sketches = [
        struct(
            count(value).alias("weight"),
            percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias("values"),
        )
        for value in (number(quoted(column)) for column in columns)
    ]
    return (
        _aggregate_per_shard(df, by, sketches)
        .withColumn("value", explode_outer("values"))
        .groupBy(*by, "column_no", "value")
        .agg(F.sum("weight").alias("weight"))
    )


def approx_group_median(df: DataFrame, by: str, column: str) -> DataFrame:
    """Compute the exact `value_count` and an approximate `median` per non-null group."""
    medians = _compute_percentiles(df.filter(col(by).isNotNull()), [column], [by], [50])
    return medians.select(by, "value_count", get("quantiles", 0).alias("median"))


def approx_percentiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's percentiles 1 to 99 within `RANK_ERROR`; null if it has no values."""
    percentiles = range(1, 100)
    per_column = with_column_names(
        _compute_percentiles(df, columns, [], percentiles), columns
    )
    return per_column.withColumn(
        "percentile_no", explode(constant_array(percentiles, "int"))
    ).select(
        col("column_name").alias("measure_name"),
        "percentile_no",
        zeroifnull("value_count").alias("value_count"),
        get("quantiles", col("percentile_no") - 1).alias("quantile_value"),
    )


def estimate_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact `value_count` and a `distinct_estimate`, typically within 1%."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first, because the HLL sketch ignores empty strings.
        hash_sql = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        sketch_sql = f"hll_sketch_agg({hash_sql}, {_DISTINCT_SKETCH_BITS})"
        return expr(f"struct(count({column}) AS value_count, {sketch_sql} AS seen)")

    estimates = (
        _aggregate_per_shard(
            df, [], [build_hll_sketch(quoted(column)) for column in columns]
        )
        .groupBy("column_no")
        .agg(
            F.sum("value_count").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("distinct_estimate"),
        )
    )
    return with_column_names(estimates, columns).fillna(0)


def _compute_percentiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute `value_count` and `quantiles` (one per percentile) for each group and `column_no`."""
    group_cols = [*by, "column_no"]
    quantile_points = weighted_quantile_points(df, columns, by).withColumns(
        {
            "before": exclusive_running_sum("weight", group_cols, ["value"]),
            "total": F.sum("weight").over(Window.partitionBy(*group_cols)),
        }
    )

    def is_in_rank_range(percentile: Column) -> Column:
        rank_offset = percentile * col("total") - 100 * col("before")
        return rank_offset.between(1, 100 * col("weight"))

    # Each percentile matches exactly one quantile point, so the list has one value per percentile.
    matched_percentile = explode_outer(
        F.filter(constant_array(percentiles, "int"), is_in_rank_range)
    )
    quantile = when(col("percent").isNotNull(), col("value"))
    return (
        quantile_points.withColumn("percent", matched_percentile)
        .groupBy(*group_cols)
        .agg(
            expr(f"max(total) DIV {NUM_QUANTILE_POINTS} AS value_count"),
            sort_array(collect_list(quantile)).alias("quantiles"),
        )
    )


def _aggregate_per_shard(
    df: DataFrame, by: Sequence[str], sketches: Sequence[Column]
) -> DataFrame:
    """Aggregate one struct per column and flatten it to one row per group, shard and column."""
    shards = df.groupBy(
        *by, pmod(spark_partition_id(), _NUM_SKETCH_SHARDS).alias("_lane")
    )
    return (
        shards.agg(array(*sketches).alias("sketches"))
        .select(*by, posexplode_outer("sketches").alias("column_no", "sketch"))
        .select(*by, "column_no", "sketch.*")
    )
