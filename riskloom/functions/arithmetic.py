"""Safe column arithmetic that never fails a job or returns NaN."""

import math
from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, nvl2, try_divide, when

from riskloom.functions.missing import ColumnOrName, number
from riskloom.functions.names import quoted


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns. Nonzero / 0 is infinity with the numerator's sign; 0 / 0 is null.

    Infinity is kept because it is more informative than null, e.g. for a payment made when
    nothing was owed. Wrap the result in `finite_or_null` to get null instead.
    """
    dividend = number(numerator)
    divisor = number(denominator)
    return number(
        when(divisor == 0, dividend * math.inf).otherwise(try_divide(dividend, divisor))
    )


def smoothed_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide by `denominator + 1`, for counts and amounts that are often zero."""
    return ratio(numerator, number(denominator) + 1)


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return `left - right`, or null if either operand is missing."""
    return number(number(left) - number(right))


def positive_part(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise zero. Missing values also become zero."""
    return greatest(number(value), lit(0.0))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the columns, added in order, or null if any value is missing."""
    return reduce(
        add, (number(quoted(column)) * weight for column, weight in weights.items())
    )


def weighted_mean(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the non-missing values, or null if all are missing."""
    terms, non_null_weights = [], []
    for column, weight in weights.items():
        value = number(quoted(column))
        terms.append(coalesce(value * weight, lit(0.0)))
        non_null_weights.append(nvl2(value, lit(weight), lit(0.0)))
    return try_divide(reduce(add, terms), reduce(add, non_null_weights))
