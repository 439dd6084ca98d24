"""Conversion of feature rows into the finite-valued vectors that MLlib tree models require."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from threading import Semaphore

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnan,
    least,
    lit,
    transform,
    when,
)

from riskloom.features.pruning import get_model_features
from riskloom.functions.names import resolve_feature_columns, quoted
from riskloom.models.compact import compress_values, decompress_values
from riskloom.operators.cleaning import split_by_label
from riskloom.operators.folds import FOLD_COL, NUM_FOLDS, SEED, with_shuffled_fold
from riskloom.operators.joins import join_aggregate
from riskloom.session import get_cache_capacity
from riskloom.sources.schemas import APPLICANT_ID, TARGET
from riskloom.storage import checkpointed

FEATURES_COLUMN = "features"

# For each tree node, a training task shuffles one histogram per feature regardless of row count.
# Small tasks are therefore used only up to a fixed number of histograms. Beyond that, tasks grow
# until their cached rows would cause executor memory pressure.
_MIN_CELLS_PER_TASK = 4_000_000
_MAX_CACHED_BYTES_PER_TASK = 512 * 2**20
_MAX_SMALL_TASK_HISTOGRAMS = 1024
_MAX_SMALL_TASKS = 64

# Training caches a bin index per feature value, and each row's label, weight and latest predictions.
_CACHED_BYTES_PER_CELL = 4
_CACHED_BYTES_PER_ROW = 200
# Leave cache headroom because partitions are not distributed evenly across executors.
_USABLE_CACHE_FRACTION = 0.7


@dataclass(frozen=True)
class ImputationValues:
    """Sentinels that replace the missing and infinite values MLlib rejects.

    Infinities are clipped to [-limit, limit], and missing values are imputed with `missing`, which
    is below that range, so a single split can isolate them. The sentinels are not learned from
    the data, so they cannot cause leakage between folds.
    """

    missing: float = -1e31
    limit: float = 1e30


@dataclass(frozen=True)
class FoldPlan:
    """Configuration for splitting labelled rows into cross-validation folds."""

    folds: int = NUM_FOLDS
    stratified: bool = False
    seed: int = SEED


@dataclass(frozen=True)
class Examples:
    """Checkpointed rows with id, label and `FEATURES_COLUMN`, plus `fold` if `folds` is non-empty.

    Each fit acquires `turn` while it runs, which limits the number of concurrent fits.
    """

    rows: DataFrame
    features: Sequence[str]
    folds: Sequence[int] = ()
    fills: ImputationValues = ImputationValues()
    labelled_rows: int = 0
    turn: AbstractContextManager = nullcontext()

    def with_features(self, features: Sequence[str]) -> "Examples":
        """Return the same rows and folds restricted to the given features."""
        feature_indices = {
            feature: index for index, feature in enumerate(self.features)
        }
        slicer = VectorSlicer(
            inputCol="_all",
            outputCol=FEATURES_COLUMN,
            indices=[feature_indices[feature] for feature in features],
        )
        sliced_df = slicer.transform(
            self.rows.withColumnRenamed(FEATURES_COLUMN, "_all")
        ).drop("_all")
        return _limit_concurrent_fits(
            replace(self, rows=checkpointed(sliced_df), features=features)
        )


def build_feature_vector(
    rows: DataFrame, features: Sequence[str], fills: ImputationValues
) -> Column:
    """Assemble `features` into a vector, imputing missing values and clipping infinities."""

    def clip_and_impute(value: Column) -> Column:
        clipped = greatest(lit(-fills.limit), least(value, lit(fills.limit)))
        return when(value.isNull() | isnan(value), fills.missing).otherwise(clipped)

    return array_to_vector(transform(_values(rows, features), clip_and_impute)).alias(
        FEATURES_COLUMN
    )


def prepare_examples(features_df: DataFrame, plan: FoldPlan | None = None) -> Examples:
    """Materialize a feature matrix once for reuse across all training and scoring passes.

    MLlib samples rows per partition. To make the model reproducible across clusters, rows are
    partitioned and sorted by id, with a partition count that depends only on the data. Rows stay
    compressed until after the sort, because full vectors would make large tasks spill to disk.
    """
    features = get_model_features(features_df)
    labelled_df, _ = split_by_label(features_df.select(APPLICANT_ID, TARGET), TARGET)
    if plan:
        stratify_by = TARGET if plan.stratified else None
        labelled_df = with_shuffled_fold(
            labelled_df, APPLICANT_ID, plan.folds, plan.seed, stratify_by
        )
    num_labelled = labelled_df.count()
    num_partitions = _task_count(num_labelled, len(features))

    fills = ImputationValues()
    compressed = compress_values(
        _values(features_df, features), len(features), fills.limit
    )
    compressed_df = features_df.select(
        APPLICANT_ID, TARGET, compressed.alias(FEATURES_COLUMN)
    )
    if plan:
        compressed_df = _join_folds(compressed_df, labelled_df, num_partitions)
    sorted_df = compressed_df.repartition(
        num_partitions, APPLICANT_ID
    ).sortWithinPartitions(APPLICANT_ID)
    vector = array_to_vector(
        decompress_values(col(FEATURES_COLUMN), len(features), fills.missing)
    )
    examples_df = checkpointed(sorted_df.withColumn(FEATURES_COLUMN, vector))
    folds = range(1, plan.folds + 1) if plan else ()
    return _limit_concurrent_fits(
        Examples(examples_df, features, folds, fills, num_labelled)
    )


def _values(rows: DataFrame, features: Sequence[str]) -> Column:
    cast_exprs = ", ".join(
        f"CAST({quoted(c)} AS DOUBLE)" for c in resolve_feature_columns(rows, features)
    )
    return expr(f"array({cast_exprs})")


def _join_folds(
    vectors: DataFrame, labelled_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Join fold assignments using the final partitioning, so the vectors are shuffled only once.

    Spark falls back to its default partition count when both sides of a join end in a shuffle.
    The fold side ends in a column rename to prevent this.
    """
    folds_df = labelled_df.repartition(num_partitions, APPLICANT_ID).select(
        APPLICANT_ID, col(FOLD_COL).alias("_dealt")
    )
    joined_df = join_aggregate(
        vectors.repartition(num_partitions, APPLICANT_ID), folds_df, APPLICANT_ID
    )
    return joined_df.withColumnRenamed("_dealt", FOLD_COL)


def _limit_concurrent_fits(examples: Examples) -> Examples:
    """Limit concurrent fits to the number that the cluster can cache.

    Each fit caches its own binned copy of the rows. If the copies exceed memory, they evict each
    other to disk and are read back at every level of every tree.
    """
    available_bytes = _USABLE_CACHE_FRACTION * get_cache_capacity(
        examples.rows.sparkSession
    )
    bytes_per_fit = _estimate_cached_bytes(
        max(examples.labelled_rows, 1), len(examples.features)
    )
    return replace(
        examples, turn=Semaphore(max(1, int(available_bytes / bytes_per_fit)))
    )


def _estimate_cached_bytes(rows: int, features: int) -> int:
    return rows * (features * _CACHED_BYTES_PER_CELL + _CACHED_BYTES_PER_ROW)


def _task_count(rows: int, features: int) -> int:
    max_small_tasks = min(
        _MAX_SMALL_TASKS, _MAX_SMALL_TASK_HISTOGRAMS // max(features, 1)
    )
    tasks_for_parallelism = min(
        max_small_tasks, math.ceil(rows * features / _MIN_CELLS_PER_TASK)
    )
    tasks_for_memory = math.ceil(
        _estimate_cached_bytes(rows, features) / _MAX_CACHED_BYTES_PER_TASK
    )
    return max(2, tasks_for_parallelism, tasks_for_memory)
