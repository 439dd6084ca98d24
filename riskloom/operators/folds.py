"""Splitting labelled rows into cross-validation folds, numbered from 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    conv,
    explode,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

from riskloom.functions.lookups import value_at
from riskloom.functions.missing import finite_or_null
from riskloom.operators.ordering import with_row_number

FOLD_COL = "fold"
NUM_FOLDS = 5
SEED = 1001


def with_shuffled_fold(
    rows: DataFrame,
    key: str,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
    stratify_by: str | None = None,
) -> DataFrame:
    """Shuffle the rows by a hash of seed and key, and deal them out to the folds in turn.

    Fold sizes differ by at most one. With `stratify_by`, its values are dealt one after the
    other, so their counts differ by at most one as well. Row order and partitioning play no part.
    """
    _validate_fold_count(folds)
    strata = [stratify_by] if stratify_by else []
    shuffled = rows.withColumn("_draw", xxhash64(lit(seed), key))
    return (
        with_row_number(shuffled, [*strata, "_draw", key])
        .withColumn(FOLD_COL, (pmod(col("row_no") - 1, folds) + 1).cast("int"))
        .select(*rows.columns, FOLD_COL)
    )


def hash_fold(key: str, folds: int = NUM_FOLDS, seed: int = SEED) -> Column:
    """A fold that any system can recompute: the first 32 bits of the MD5 of `SEED:KEY` decide.

    It needs no shuffle and never changes as rows come and go, but sizes are only roughly equal.
    """
    _validate_fold_count(folds)
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    draw = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
    return (pmod(draw, folds) + 1).cast("int")


def split_fold(rows: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """One fold's training rows and its held-out rows. A row without a fold is in neither."""
    return rows.filter(col(FOLD_COL) != fold), rows.filter(col(FOLD_COL) == fold)


def build_imputed_splits(
    rows: DataFrame, columns: Sequence[str], folds: int = NUM_FOLDS
) -> DataFrame:
    """Every fold's `training` and `validation` set, told apart by `fold` and `role`.

    In both sets of a fold, null, NaN and infinite values are replaced by the mean of that fold's
    training rows, so nothing held out leaks into them. `COLUMN_missing` marks the filled values.
    """
    values = {column: finite_or_null(column) for column in columns}
    fold_numbers = list(range(1, folds + 1))
    training_means = rows.agg(
        *(
            array(*(avg(when(col(FOLD_COL) != fold, value)) for fold in fold_numbers))
            for value in values.values()
        )
    ).first()

    changes = {}
    for (column, value), means in zip(values.items(), training_means):
        changes[column] = coalesce(value, value_at(means, col("_set") - 1, "double"))
        changes[f"{column}_missing"] = value.isNull()
    changes["role"] = when(col("_set") == col(FOLD_COL), "validation").otherwise(
        "training"
    )
    changes[FOLD_COL] = col("_set")
    return (
        rows.withColumn("_set", explode(lit(fold_numbers)))
        .withColumns(changes)
        .drop("_set")
    )


def _validate_fold_count(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}")
