"""Joins against aggregates and lookup tables that have one row per key.

A side is broadcast only after Spark or this module has measured it to be small. Joins that are not
broadcast are protected against data skew.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from riskloom.functions.lookups import constant_array, bisect_left, value_at
from riskloom.functions.names import quoted, make_unique_column_name
from riskloom.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_KEYS = 4_000_000

# Hot keys are split into salt buckets, sized so that this many fill an average task.
SALT_BUCKETS_PER_TASK = 4
_MIN_SALT_BUCKET_ROWS = 16
_SAMPLED_ROWS_PER_SALT_BUCKET = 64


def join_aggregate(rows: DataFrame, aggregate: DataFrame, key: str) -> DataFrame:
    """Left-join an aggregate onto a table, where both have one row per key.

    The aggregate is already partitioned by the key after its `groupBy`, so it is not reshuffled.
    """
    return rows.join(aggregate, key, "left")


def join_aggregates(
    rows: DataFrame, aggregates: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join several wide aggregates, returning the key followed by every table's columns.

    Each table is packed into one struct for the joins, which Spark copies as a block of bytes
    instead of column by column. With hundreds of columns this halves the run time.
    """
    tables = {f"_table_{n}": table for n, table in enumerate([rows, *aggregates])}
    packed = [
        table.selectExpr(key, f"struct(* EXCEPT ({key})) AS {name}")
        for name, table in tables.items()
    ]
    joined = reduce(lambda left, right: join_aggregate(left, right, key), packed)
    return joined.select(key, *(f"{name}.*" for name in tables))


def join_many_to_one(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup with one row per key, salting hot keys to handle skew.

    A first pass over the join key finds the keys that would skew a task, for any number of tasks.
    Each is split into salt buckets in proportion to its row count, and its lookup row is replicated
    once per bucket. Without hot keys this is a plain join. Pass `key_source` to run the first pass
    on a table that has the same keys as `rows` but is cheaper to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated lookup rows")
    keys = [on] if isinstance(on, str) else list(on)
    aligned = lookup.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    key_hash = xxhash64(*keys)
    salt_counts = estimate_hot_key_salts(
        rows if key_source is None else key_source, key_hash
    )
    if not salt_counts:
        return rows.join(aligned, keys, how)

    hot_hashes = sorted(salt_counts)
    hash_index = bisect_left(
        key_hash, constant_array(hot_hashes, "bigint"), len(hot_hashes)
    )
    num_salts = value_at([salt_counts[key] for key in hot_hashes], hash_index, "int")
    is_hot = key_hash.isin(hot_hashes)
    salt_col = make_unique_column_name("_salt", rows, lookup)
    salted = rows.withColumn(
        salt_col, when(is_hot, row_salt(rows, num_salts)).otherwise(0)
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated = aligned.withColumn(salt_col, explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def estimate_hot_key_salts(rows: DataFrame, key: Column) -> dict[int, int]:
    """Estimate the number of salt buckets for each integer key that needs more than one.

    The sample size scales with the task count rather than the row count, so at most about
    `SALT_BUCKETS_PER_TASK` keys per task are collected. Estimation error never affects join results.
    """
    row_count = rows.count()
    num_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    rows_per_bucket = max(row_count / num_buckets, _MIN_SALT_BUCKET_ROWS)
    if row_count <= rows_per_bucket:
        return {}
    samples_per_bucket = min(rows_per_bucket, _SAMPLED_ROWS_PER_SALT_BUCKET)
    sample = rows.select(key.alias("key")).sample(
        samples_per_bucket / rows_per_bucket, seed=0
    )
    hot_keys = sample.groupBy("key").count().filter(col("count") > samples_per_bucket)
    return {
        value: math.ceil(count / samples_per_bucket)
        for value, count in hot_keys.collect()
    }


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a narrow lookup if it has at most `max_rows` rows; otherwise return it unchanged.

    Spark estimates an aggregate of a large table to be large, and would start shuffling the other
    side of the join before runtime statistics corrected the estimate.
    """
    arrow_table = lookup.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return lookup
    return broadcast(lookup.sparkSession.createDataFrame(arrow_table, lookup.schema))


def broadcast_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Broadcast an integer key column for shuffle-free semi-joins, or return None if too large."""
    keys = rows.select(key)
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else None


def row_salt(rows: DataFrame, num_salts: Column) -> Column:
    """Return a salt in `[0, num_salts)` for every row.

    The salt hashes the row's content and partition ID, so it is deterministic across task retries,
    while duplicate rows in different partitions are still spread across buckets.
    """
    hashable_cols = [
        quoted(column) for column, dtype in rows.dtypes if "map<" not in dtype
    ]
    return pmod(F.hash(spark_partition_id(), *hashable_cols), num_salts)
