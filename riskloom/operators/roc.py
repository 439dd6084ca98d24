"""Binary classification metrics: AUC, ROC curve and score deciles.

Rows with a missing score or label are ignored. Tied scores are aggregated before sorting, and the
sort is distributed over range buckets, so neither large groups nor heavy ties cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    percentile_approx,
    try_divide,
    when,
)

from riskloom.functions.lookups import constant_array, bisect_left
from riskloom.functions.missing import number
from riskloom.operators.columns import melt, with_column_names
from riskloom.operators.ordering import (
    RANGE_BUCKET_COL,
    repartition_by_bucket,
    exclusive_running_sum,
    with_row_number,
    with_running_totals,
)
from riskloom.operators.sketches import (
    RANK_ERROR,
    NUM_QUANTILE_POINTS,
    weighted_quantile_points,
)
from riskloom.session import get_shuffle_partitions

_CLASS_COUNT_COLUMNS = ("positives", "negatives")

# A bucket boundary is off by at most 1 / _BOUNDARY_PRECISION of a bucket.
_BOUNDARY_PRECISION = 20

# Both classes are approximated by quantile points, and each shifts the AUC by at most RANK_ERROR.
APPROX_AUC_ERROR = 2 * RANK_ERROR


def roc_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `positives`, `negatives` and the exact `auc` per group (null if either count is 0).

    AUC is the fraction of concordant positive-negative pairs, with ties counting half. Pairs are
    counted from running totals, first within and then across buckets, and are never materialized.
    """
    counts = _with_score_bucket(_count_per_score(df, label_col, score_col, by))
    return auc_from_buckets(
        _count_concordant_pairs(repartition_by_bucket(counts), [*by, RANGE_BUCKET_COL]),
        by,
    )


def auc_from_buckets(bucket_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `roc_auc` from the `positives`, `negatives` and `wins` of ascending score buckets."""
    cross_bucket_pairs = col("positives").cast("double") * exclusive_running_sum(
        "negatives", by, [RANGE_BUCKET_COL]
    )
    totals = _sum_counts(
        bucket_counts.withColumn("wins", col("wins") + cross_bucket_pairs), by
    )
    return totals.select(*by, *_CLASS_COUNT_COLUMNS, _auc_expr().alias("auc"))


def auc_per_column(df: DataFrame, label_col: str, columns: Sequence[str]) -> DataFrame:
    """Compute `roc_auc` with each column as the score, returning one row per `column_name`."""
    aucs = roc_auc(melt(df, columns, [label_col]), label_col, "value", ["column_no"])
    return with_column_names(aucs, columns).fillna(0, list(_CLASS_COUNT_COLUMNS))


def approx_roc_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate `auc` in one pass with no full sort; `auc_low` and `auc_high` bound the exact AUC."""
    quantile_points = weighted_quantile_points(df, [score_col], [*by, label_col])
    totals = _count_concordant_pairs(
        _count_per_score(quantile_points, label_col, "value", by, col("weight")), by
    )
    auc = _auc_expr()
    return totals.select(
        *by,
        *(
            expr(f"{name} DIV {NUM_QUANTILE_POINTS} AS {name}")
            for name in _CLASS_COUNT_COLUMNS
        ),
        _clip_to_unit_interval(auc).alias("auc"),
        _clip_to_unit_interval(auc - APPROX_AUC_ERROR).alias("auc_low"),
        _clip_to_unit_interval(auc + APPROX_AUC_ERROR).alias("auc_high"),
    )


def roc_points(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC curve per group, using each distinct score as an inclusive threshold."""
    counts = _count_per_score(df, label_col, score_col, by).filter(
        "positives + negatives > 0"
    )
    running_totals = with_running_totals(
        counts, _CLASS_COUNT_COLUMNS, [desc("score")], by
    )
    true_positives = col("positives_before") + col("positives")
    false_positives = col("negatives_before") + col("negatives")
    return running_totals.select(
        *by,
        col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "positives_total").alias("true_positive_rate"),
        try_divide(false_positives, "negatives_total").alias("false_positive_rate"),
    )


def score_deciles(
    df: DataFrame, label_col: str, score_col: str, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute predicted and observed rates per decile, by descending score then ascending key.

    `captured_share` is the cumulative share of all positives up to and including the decile.
    """
    valid_df = df.filter(col(label_col).isNotNull() & number(score_col).isNotNull())
    ranked = with_row_number(
        valid_df.select(*by, key, label_col, score_col), [desc(score_col), key], by
    )
    decile = expr("CAST(1 + 10 * (row_no - 1) DIV group_rows AS INT)")
    decile_stats = ranked.groupBy(*by, decile.alias("decile")).agg(
        count("*").alias("row_count"),
        F.sum(label_col).alias("positives"),
        avg(score_col).alias("mean_score"),
        avg(label_col).alias("positive_rate"),
    )
    cumulative_positives = exclusive_running_sum("positives", by, ["decile"]) + col(
        "positives"
    )
    total_positives = F.sum("positives").over(Window.partitionBy(*by))
    return decile_stats.withColumn(
        "captured_share", try_divide(cumulative_positives, total_positives)
    )


def _count_per_score(
    df: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str],
    weight: Column | int = 1,
) -> DataFrame:
    def count_class(label: int) -> Column:
        in_class = col("score").isNotNull() & (col(label_col) == label)
        return F.sum(when(in_class, weight).otherwise(0))

    per_score = df.withColumn("score", number(score_col)).groupBy(*by, "score")
    return per_score.agg(
        count_class(1).alias("positives"), count_class(0).alias("negatives")
    )


def _with_score_bucket(counts: DataFrame) -> DataFrame:
    """Add `RANGE_BUCKET_COL` from approximate score quantiles, without shuffling the rows.

    The boundaries are computed once per query, so they are stable across task retries. They only
    balance the load and do not affect the result.
    """
    num_buckets = get_shuffle_partitions(counts.sparkSession)
    probabilities = constant_array(
        [i / num_buckets for i in range(1, num_buckets + 1)], "double"
    )
    # Referencing both class counts lets Spark reuse their shuffle to compute the boundaries.
    valid_score = when(col("positives") + col("negatives") > 0, col("score"))
    boundaries = counts.agg(
        percentile_approx(valid_score, probabilities, _BOUNDARY_PRECISION * num_buckets)
    ).scalar()
    bucket_id = bisect_left(col("score"), col("cuts"), num_buckets)
    return (
        counts.withColumn("cuts", boundaries)
        .withColumn(RANGE_BUCKET_COL, bucket_id)
        .drop("cuts")
    )


def _count_concordant_pairs(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    negatives_below = (
        exclusive_running_sum("negatives", by, ["score"]) + col("negatives") / 2
    )
    return _sum_counts(
        counts.withColumn("wins", col("positives") * negatives_below), by
    )


def _sum_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in (*_CLASS_COUNT_COLUMNS, "wins"))
    )


def _auc_expr() -> Column:
    return try_divide("wins", col("positives").cast("double") * col("negatives"))


def _clip_to_unit_interval(value: Column) -> Column:
    return when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)
