"""Missing value handling. The library always uses null, since Spark treats NaN as a value."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nanvl, nullif, when

ColumnOrName = Column | str


def number(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN with null."""
    return nanvl(value, expr("CAST(NULL AS DOUBLE)"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast the value to double, replacing NaN and positive or negative infinity with null."""
    numeric_value = number(value)
    return when(F.abs(numeric_value) < math.inf, numeric_value)


def null_if_sentinel(value: ColumnOrName, sentinel: float) -> Column:
    """Return the value, or null if it equals the source's sentinel for missing data."""
    return nullif(value, lit(sentinel))
