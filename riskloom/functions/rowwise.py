"""Row-wise statistics across columns. All functions except the product skip missing values."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.missing import ColumnOrName, number


def row_product(columns: Sequence[ColumnOrName]) -> Column:
    """Return the product of the values, or null if any is missing."""
    return number(reduce(mul, map(number, columns)))


def row_sum(columns: Sequence[ColumnOrName]) -> Column:
    """Return the sum of the non-missing values, or 0 if there are none."""
    return number(
        reduce(add, (zeroifnull(number(column)) for column in columns), lit(0.0))
    )


def row_mean(columns: Sequence[ColumnOrName]) -> Column:
    """Return the mean of the non-missing values, or null if there are none."""
    non_null_count = reduce(
        add, (number(column).isNotNull().cast("int") for column in columns)
    )
    return try_divide(row_sum(columns), non_null_count)


def row_std(columns: Sequence[ColumnOrName]) -> Column:
    """Return the sample standard deviation of the non-missing values, or null if fewer than two."""

    def compute_std(squared_devs: Column) -> Column:
        n = size(squared_devs)
        return when(n > 1, sqrt(_total(squared_devs) / (n - 1)))

    return number(_evaluate_once(_sum_squared_deviations(columns), compute_std))


def row_kurtosis(columns: Sequence[ColumnOrName]) -> Column:
    """Return the bias-corrected excess kurtosis of the non-missing values.

    The result is null for fewer than four values, and otherwise 0 if they are all equal.
    """

    def compute_kurtosis(squared_devs: Column) -> Column:
        n = size(squared_devs).cast("double")
        fourth_power_sum = aggregate(squared_devs, lit(0.0), lambda acc, x: acc + x * x)
        excess = try_divide(n * fourth_power_sum, F.pow(_total(squared_devs), 2)) - 3
        corrected = ((n + 1) * excess + 6) * (n - 1) / ((n - 2) * (n - 3))
        return (
            when(n < 4, None)
            .when(array_max(squared_devs) == 0, 0.0)
            .otherwise(corrected)
        )

    return number(_evaluate_once(_sum_squared_deviations(columns), compute_kurtosis))


def _sum_squared_deviations(columns: Sequence[ColumnOrName]) -> Column:
    """Return an array of the non-missing values' squared deviations from their mean.

    The deviations are exactly 0 if all values are equal.
    """

    def square_deviations(values: Column) -> Column:
        min_value = array_min(values)
        raw_mean = try_divide(_total(values), size(values))
        mean = when(min_value == array_max(values), min_value).otherwise(raw_mean)
        return _evaluate_once(
            mean, lambda mu: transform(values, lambda x: (x - mu) * (x - mu))
        )

    valid_values = F.filter(
        array(*columns).cast("array<double>"), lambda x: number(x).isNotNull()
    )
    return _evaluate_once(valid_values, square_deviations)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]
