"""Pairwise column correlations, using the rows where both values are present."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from riskloom.functions.lookups import value_at
from riskloom.functions.names import resolve_feature_columns, quoted

_MOMENTS_SCHEMA = (
    "a bigint, b bigint, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double, distance double"
)


def pearson_correlation(a: str, b: str) -> Column:
    """Return the correlation of two non-null columns over a group, or null if either is constant."""
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return when(both_vary, _clip_correlation(correlation))


def correlate_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Correlate each pair of columns that has at least one complete observation.

    Returns `column_a` and `column_b` (in code-point order), `row_count`, Pearson's `correlation`
    (null if either column is constant) and `mean_abs_difference`. Rows are never exploded per
    column pair: each task reduces its partition to one set of centred moments, and only those
    are shuffled and merged.
    """
    names = sorted(names)
    columns = resolve_feature_columns(df, names)
    numeric_df = df.selectExpr(
        *(f"CAST({quoted(c)} AS DOUBLE) c{n}" for n, c in enumerate(columns))
    )
    partial_moments = numeric_df.mapInArrow(
        _make_partition_moments_fn(len(names)), _MOMENTS_SCHEMA
    )

    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    mean_shifts = {
        f"shift_{side}": col(f"mean_{side}")
        - F.sum(n * col(f"mean_{side}")).over(pair_window) / F.sum(n).over(pair_window)
        for side in "ab"
    }

    def centred_norm(side: str) -> Column:
        has_variance = (F.max(f"squares_{side}") > 0) | (
            F.min(f"mean_{side}") < F.max(f"mean_{side}")
        )
        sum_squares = F.sum(col(f"squares_{side}") + n * F.pow(f"shift_{side}", 2))
        return when(has_variance, sqrt(sum_squares))

    sum_products = F.sum(col("products") + n * col("shift_a") * col("shift_b"))
    merged = (
        partial_moments.withColumns(mean_shifts)
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("row_count"),
            try_divide(sum_products, centred_norm("a") * centred_norm("b")).alias("r"),
            (F.sum("distance") / F.sum(n)).alias("mean_abs_difference"),
        )
    )
    return merged.select(
        value_at(names, col("a").cast("int")).alias("column_a"),
        value_at(names, col("b").cast("int")).alias("column_b"),
        "row_count",
        _clip_correlation(col("r")).alias("correlation"),
        "mean_abs_difference",
    )


def _clip_correlation(value: Column) -> Column:
    return when(F.abs(value) > 1, signum(value)).otherwise(value)


def _make_partition_moments_fn(
    num_cols: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function. The closure is pickled by value, so workers need only numpy."""

    def compute_pair_moments(matrix: np.ndarray, col_index: int) -> np.ndarray:
        values = matrix[col_index:, np.isfinite(matrix[col_index])]
        if values.size == 0:
            return np.zeros((7, num_cols - col_index - 1))
        valid_mask = np.isfinite(values[1:])
        n = valid_mask.sum(axis=1)
        first_valid_index = valid_mask.argmax(axis=1)[:, None]
        sides = [np.where(valid_mask, side, 0.0) for side in (values[0], values[1:])]
        sum_abs_diff = np.abs(sides[0] - sides[1]).sum(axis=1)
        means = []
        for side in sides:
            # Shift by one of the column's own values so that a constant column is exactly zero.
            shift = np.take_along_axis(side, first_valid_index, axis=1)
            side -= shift * valid_mask
            shifted_mean = side.sum(axis=1) / np.maximum(n, 1)
            side -= shifted_mean[:, None] * valid_mask
            means.append(shift[:, 0] + shifted_mean)
        a, b = sides
        sums = [np.einsum("ij,ij->i", *factors) for factors in ((a, a), (b, b), (a, b))]
        return np.array([n, *means, *sums, sum_abs_diff])

    def merge_moments(acc: np.ndarray, batch_moments: np.ndarray) -> np.ndarray:
        batch_weight = batch_moments[0] / np.maximum(acc[0] + batch_moments[0], 1)
        delta = batch_moments[1:3] - acc[1:3]
        merged = acc + batch_moments
        merged[1:3] = acc[1:3] + delta * batch_weight
        merged[3:6] += acc[0] * batch_weight * delta[[0, 1, 0]] * delta[[0, 1, 1]]
        return merged

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if num_cols < 2:
            return
        a, b = np.triu_indices(num_cols, 1)
        acc = np.zeros((7, len(a)))
        for batch in batches:
            matrix = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            batch_moments = [
                compute_pair_moments(matrix, col_index)
                for col_index in range(num_cols - 1)
            ]
            acc = merge_moments(acc, np.concatenate(batch_moments, axis=1))
        fields = [a, b, acc[0].astype(np.int64), *acc[1:]]
        field_names = [field.split()[0] for field in _MOMENTS_SCHEMA.split(", ")]
        yield pa.record_batch(
            [field[acc[0] > 0] for field in fields], names=field_names
        )

    return reduce_batches
