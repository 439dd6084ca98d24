"""Align and blend scores from multiple models.

Input scores are in long format: key, `model_name` and `score`. A score table is in wide format,
with one row per key and one column per model.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    isnan,
    least,
    lit,
    max_by,
    pmod,
    posexplode_outer,
    product,
    sequence,
    when,
)

from riskloom.functions.arithmetic import weighted_mean, weighted_sum
from riskloom.functions.lookups import value_at
from riskloom.functions.missing import number
from riskloom.functions.names import quoted
from riskloom.operators.columns import melt
from riskloom.operators.correlation import pearson_correlation
from riskloom.operators.quantiles import with_relative_rank
from riskloom.operators.roc import auc_per_column, roc_auc
from riskloom.session import get_shuffle_partitions
from riskloom.storage import checkpointed, collect_bounded, create_small_df

MODEL_COL = "model_name"
SCORE_COL = "score"
MAX_MODELS = 1_000

# `align_scores` splits a skewed key into salt buckets of about this many output rows.
ROWS_PER_SALT_BUCKET = 10_000
_MAX_SKEWED_KEYS = 10_000


def filter_valid_scores(scores: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key or a null or NaN score."""
    return scores.filter(
        col(key).isNotNull() & col(SCORE_COL).isNotNull() & ~isnan(SCORE_COL)
    )


def pivot_scores(
    scores: DataFrame,
    key: str,
    models: Sequence[str],
    agg_func: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Pivot to one row per key scored by any of the models, resolving duplicates with `agg_func`."""
    valid_scores = filter_valid_scores(scores, key).filter(
        col(MODEL_COL).isin(list(models))
    )
    return valid_scores.groupBy(key).agg(
        *(agg_func(_model_score(model)).alias(model) for model in models)
    )


def pivot_complete_scores(
    scores: DataFrame, key: str, models: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key scored by all of the models, keeping each model's highest score."""
    return pivot_scores(scores, key, models).dropna(
        subset=[quoted(model) for model in models]
    )


def align_scores(scores: DataFrame, key: str, models: Sequence[str]) -> DataFrame:
    """Inner-join the models' scores on `key`. Unmatched keys are dropped and duplicates fan out.

    The input is read once and identical rows are collapsed into counts. For non-skewed keys, the
    scores are then collected into arrays and exploded. Keys with a large fan-out use a salted
    join instead.
    """
    filtered = scores.filter(col(key).isNotNull() & col(MODEL_COL).isin(list(models)))
    score_counts = checkpointed(
        filtered.groupBy(key, MODEL_COL, number(SCORE_COL).alias(SCORE_COL)).count()
    )
    skewed_keys = broadcast(_find_skewed_keys(score_counts, key))

    repeated = array_repeat(SCORE_COL, col("count").cast("int"))
    score_arrays = (
        flatten(collect_list(when(col(MODEL_COL) == m, repeated))).alias(m)
        for m in models
    )
    aligned = (
        score_counts.join(skewed_keys, key, "left_anti").groupBy(key).agg(*score_arrays)
    )
    for model in models:
        aligned = aligned.withColumn(model, explode(quoted(model)))
    if skewed_keys.isEmpty():
        return aligned
    return aligned.union(_salted_join(score_counts.join(skewed_keys, key), key, models))


def blend_by_rank(
    score_table: DataFrame, key: str, weights: Mapping[str, float], output_col: str
) -> DataFrame:
    """Compute the weighted mean of each key's relative ranks in a complete score table."""
    models = list(weights)
    scores = melt(checkpointed(score_table), models, [key])
    ranks = with_relative_rank(scores, "column_no", "value", SCORE_COL)
    rank_table = pivot_scores(
        ranks.withColumn(MODEL_COL, value_at(models, "column_no")), key, models
    )
    return rank_table.select(key, weighted_mean(weights).alias(output_col))


def leave_one_out_auc(
    score_table: DataFrame, label_col: str, weights: Mapping[str, float]
) -> DataFrame:
    """Compute the AUC of the full blend (`left_out` is `none`) and with each model excluded."""
    blends = {
        left_out: weighted_sum(
            {m: weight for m, weight in weights.items() if m != left_out}
        )
        for left_out in ["none", *weights]
    }
    return auc_per_column(
        score_table.withColumns(blends), label_col, list(blends)
    ).select(
        col("column_name").alias("left_out"),
        (col("positives") + col("negatives")).alias("row_count"),
        "auc",
    )


def greedy_ensemble_selection(
    score_table: DataFrame, label_col: str, models: Sequence[str], num_rounds: int
) -> DataFrame:
    """Build a blend by repeatedly adding the model that gives the highest AUC.

    Models are selected with replacement and ties go to the one listed first. A model's weight is
    its selection frequency. The result is empty unless both classes are present.
    """
    labelled = checkpointed(score_table.select(label_col, *map(quoted, models)))
    selected, report = [], []
    for round_no in range(1, num_rounds + 1):
        total = reduce(add, (col(quoted(model)) for model in selected), lit(0.0))
        candidates = melt(
            labelled.withColumn("_total", total), models, [label_col, "_total"]
        )
        candidate_blends = candidates.withColumn(
            SCORE_COL, col("_total") + col("value")
        )
        aucs = roc_auc(candidate_blends, label_col, SCORE_COL, ["column_no"]).dropna(
            subset="auc"
        )
        best = aucs.orderBy(desc("auc"), "column_no").first()
        if best is None:
            break
        selected.append(models[best.column_no])
        report.append((round_no, selected[-1], best.auc, selected.count(selected[-1])))
    schema = f"round_no int, {MODEL_COL} string, auc double, times_picked int"
    return create_small_df(score_table.sparkSession, report, schema)


def correlate_models(scores: DataFrame, key: str) -> DataFrame:
    """Correlate each pair of models over their shared keys, using the highest score per key.

    Pairs are aggregated map-side, so each task shuffles only one row per model pair.
    """
    valid_scores = filter_valid_scores(scores, key)
    model_rows = collect_bounded(
        valid_scores.select(MODEL_COL).distinct(), MAX_MODELS, "models"
    )
    models = sorted(row[MODEL_COL] for row in model_rows)
    max_scores = array(*(F.max(_model_score(model)) for model in models)).cast(
        "array<double>"
    )
    scores_by_key = valid_scores.groupBy(key).agg(max_scores.alias("scores"))
    pairs = (
        scores_by_key.select("scores", posexplode_outer("scores").alias("a", "score_a"))
        .select("a", "score_a", posexplode_outer("scores").alias("b", "score_b"))
        .filter("a < b AND score_a IS NOT NULL AND score_b IS NOT NULL")
    )
    pair_stats = pairs.groupBy("a", "b").agg(
        count("*").alias("shared_ids"),
        pearson_correlation("score_a", "score_b").alias("correlation"),
        avg(F.abs(col("score_a") - col("score_b"))).alias("mean_abs_difference"),
    )
    name_cols = value_at(models, "a").alias("model_a"), value_at(models, "b").alias(
        "model_b"
    )
    return pair_stats.select(
        *name_cols, "shared_ids", "correlation", "mean_abs_difference"
    )


def audit_scores(scores: DataFrame, key: str) -> DataFrame:
    """Count each model's data quality issues that would drop, duplicate or null out blended rows."""
    score = number(SCORE_COL)
    row_count = col("rows")
    has_key = col(key).isNotNull()
    per_key = scores.groupBy(MODEL_COL, key).agg(
        count("*").alias("rows"),
        count_if(score.isNull()).alias("missing"),
        count_if(~score.between(0, 1)).alias("out_of_range"),
        (F.min(score) < F.max(score)).alias("conflicts"),
    )
    total_keys = scores.agg(count_distinct(key)).scalar()
    per_model = per_key.groupBy(MODEL_COL).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(has_key, 0).otherwise(row_count)).alias("null_id_rows"),
        F.sum("missing").alias("missing_score_rows"),
        F.sum("out_of_range").alias("out_of_range_rows"),
        count_if(has_key & (row_count > 1)).alias("repeated_ids"),
        count_if(has_key & col("conflicts")).alias("conflicting_ids"),
        count(key).alias("own_keys"),
    )
    return per_model.withColumn("missing_ids", total_keys - col("own_keys")).drop(
        "own_keys"
    )


def _model_score(model: str) -> Column:
    return when(col(MODEL_COL) == model, col(SCORE_COL))


def _salted_join(score_counts: DataFrame, key: str, models: Sequence[str]) -> DataFrame:
    """Join by salting the `lead` model's rows, even duplicates, and replicating the rest per bucket."""

    def salt_scores(model: str) -> DataFrame:
        is_lead = col("lead") == model
        num_buckets = col("cells")
        buckets_used = when(is_lead, least(num_buckets, "count")).otherwise(num_buckets)
        model_counts = score_counts.filter(col(MODEL_COL) == model)
        exploded = model_counts.withColumn(
            "nth", explode(sequence(lit(0), buckets_used - 1))
        )
        num_copies = when(is_lead, expr("(count - nth - 1) DIV cells + 1")).otherwise(
            col("count")
        )
        salt = pmod(F.hash(SCORE_COL) + col("nth"), num_buckets).alias("_cell")
        repeated = explode(array_repeat(SCORE_COL, num_copies.cast("int")))
        return exploded.select(key, salt, repeated.alias(model))

    joined = reduce(
        lambda left, right: left.join(right, [key, "_cell"]), map(salt_scores, models)
    )
    return joined.drop("_cell")


def _find_skewed_keys(score_counts: DataFrame, key: str) -> DataFrame:
    """Return skewed keys, with the model that has the most rows (`lead`) and bucket count (`cells`).

    The result is capped so that it can be broadcast. A key beyond the cap accounts for less than
    1 / `_MAX_SKEWED_KEYS` of the work and is expanded without salting, like a non-skewed key.
    """
    spark = score_counts.sparkSession
    key_sizes = (
        score_counts.groupBy(key, MODEL_COL)
        .agg(F.sum("count").alias("count"))
        .groupBy(key)
        .agg(
            product("count").alias("result_rows"),
            max_by(MODEL_COL, "count").alias("lead"),
        )
    )
    num_buckets = least(
        ceil(col("result_rows") / ROWS_PER_SALT_BUCKET),
        lit(get_shuffle_partitions(spark)),
    )
    skewed_keys = (
        key_sizes.filter(col("result_rows") > ROWS_PER_SALT_BUCKET)
        .orderBy(desc("result_rows"))
        .limit(_MAX_SKEWED_KEYS)
        .select(key, "lead", num_buckets.cast("int").alias("cells"))
    )
    return create_small_df(spark, skewed_keys.collect(), skewed_keys.schema.toDDL())
