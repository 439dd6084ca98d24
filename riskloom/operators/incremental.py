"""A persisted aggregate that is updated incrementally, without rescanning earlier loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from riskloom.functions.missing import number
from riskloom.functions.names import (
    build_feature_columns,
    quoted,
    format_statistic_name,
)
from riskloom.operators.aggregate import AggregationBlock
from riskloom.operators.joins import join_aggregate
from riskloom.sources.keyed_table import KeyedTable
from riskloom.storage import checkpointed

LAST_LOAD_COL = "last_load"

# Aggregation state per column. `squares` is the sum of squared deviations from the mean, which
# merges without the catastrophic cancellation of raw sums of squares. An infinite value makes it
# NaN permanently.
_MOMENTS_SQL = """named_struct(
    'n', count({x}),
    'total', coalesce(sum({x}), 0),
    'squares', coalesce(var_pop({x}) * count({x}), 0),
    'low', min({x}),
    'high', max({x}))"""

_MERGE_MOMENTS_SQL = """CASE
    WHEN {a} IS NULL OR {a}.n = 0 THEN {b}
    WHEN {b}.n = 0 THEN {a}
    ELSE named_struct(
        'n', {a}.n + {b}.n,
        'total', {a}.total + {b}.total,
        'squares', {a}.squares + {b}.squares
            + pow({a}.total / {a}.n - {b}.total / {b}.n, 2) * {a}.n * {b}.n / ({a}.n + {b}.n),
        'low', least({a}.low, {b}.low),
        'high', greatest({a}.high, {b}.high))
    END"""

_VARIANCE_SQL = "nanvl(IF({m}.n > 1, {m}.squares / ({m}.n - 1), NULL) * int({m}.low < {m}.high), NULL)"

_STATISTICS_SQL = {
    "min": "{m}.low",
    "max": "{m}.high",
    "mean": "nanvl(try_divide({m}.total, {m}.n), NULL)",
    "sum": "nanvl({m}.total, NULL)",
    "var": _VARIANCE_SQL,
    "std": f"sqrt({_VARIANCE_SQL})",
    "size": "_rows",
    "nunique": "coalesce({distinct}, 0)",
}


class IncrementalAggregate:
    """Incrementally maintains the result of `aggregate_by_key` for one block of numeric columns.

    Each key's row stores mergeable moments, and a load upserts only the keys it contains. Exact
    distinct counts come from a second table with one row per key and value, so row size does not
    grow with a key's history.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, block: AggregationBlock
    ):
        if block.where is not None:
            raise ValueError("A stored summary covers whole loads; filter them instead")
        self._key = key
        self._block = block
        self._measures = [
            column
            for column, stats in block.spec.items()
            if set(stats) - {"nunique", "size"}
        ]
        self._moments = KeyedTable(spark, f"{path}/moments", [key])
        self._values = {
            column: KeyedTable(spark, f"{path}/values/{column}", [key, "value"])
            for column, stats in block.spec.items()
            if "nunique" in stats
        }

    def finished_loads(self) -> list[int]:
        """Return the committed load numbers, oldest first."""
        return self._moments.versions()

    def apply(self, df: DataFrame, load_no: int) -> None:
        """Merge a load's rows, skipping it if already committed. Load numbers must increase."""
        committed_loads = self.finished_loads()
        if load_no in committed_loads:
            return
        valid_df = df.filter(col(self._key).isNotNull())
        new_moments = checkpointed(self._moments_of(valid_df))
        updates = (
            self._merge_with_stored(new_moments) if committed_loads else new_moments
        )
        for column, value_table in self._values.items():
            values = valid_df.select(self._key, number(quoted(column)).alias("value"))
            value_table.upsert(values.dropna().distinct(), load_no)
            distinct_count = count("*").alias(f"{column}_distinct")
            updates = join_aggregate(
                updates,
                value_table.lookup(new_moments).groupBy(self._key).agg(distinct_count),
                self._key,
            )
        self._moments.upsert(updates.withColumn(LAST_LOAD_COL, lit(load_no)), load_no)

    def read(self) -> DataFrame:
        """Return one row per key with the block's statistics and the key's `last_load`."""
        prefix = self._block.prefix
        expressions = []
        for column, stats in self._block.spec.items():
            state_cols = {"m": quoted(column), "distinct": quoted(f"{column}_distinct")}
            expressions += [
                (
                    format_statistic_name(prefix, column, statistic),
                    _STATISTICS_SQL[statistic].format(**state_cols),
                )
                for statistic in stats
            ]
        if self._block.count:
            expressions.append((format_statistic_name(prefix, "", "count"), "_rows"))
        return self._moments.read().select(
            self._key, *build_feature_columns(expressions), LAST_LOAD_COL
        )

    def _moments_of(self, df: DataFrame) -> DataFrame:
        moments = [
            (
                column,
                _MOMENTS_SQL.format(x=f"nanvl(CAST({quoted(column)} AS DOUBLE), NULL)"),
            )
            for column in self._measures
        ]
        return df.groupBy(self._key).agg(
            count("*").alias("_rows"), *build_feature_columns(moments)
        )

    def _merge_with_stored(self, new_moments: DataFrame) -> DataFrame:
        joined = join_aggregate(
            new_moments.alias("new"),
            self._moments.lookup(new_moments).alias("old"),
            self._key,
        )
        merged = [
            (
                column,
                _MERGE_MOMENTS_SQL.format(
                    a=f"old.{quoted(column)}", b=f"new.{quoted(column)}"
                ),
            )
            for column in self._measures
        ]
        row_count = expr("new._rows + coalesce(old._rows, 0) AS _rows")
        return joined.select(self._key, row_count, *build_feature_columns(merged))
