"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches or groups."""

import ctypes
import io
import math
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrays import ragged_to_list, mix64
from riskloom.session import get_shuffle_partitions
from riskloom.storage import resolve_output_folder, write_bytes

Columns = Mapping[str, Any]

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Smaller inputs free too little memory to justify the cost of releasing it.
_RELEASE_THRESHOLD_BYTES = 1 << 18


def configure_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and limit Arrow batches to `BATCH_BYTES`.

    Array operations use tens of bytes of memory per byte of text, so Spark's default 64 MB batches
    are too large. A batch size already set on the session is preserved.
    """
    _ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def release_freed_memory() -> None:
    """Release unused memory held by Arrow and the C allocator to the operating system.

    Python workers are reused across tasks. Each would otherwise retain its peak memory usage,
    which counts against the executor's memory limit in all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch, emitting one batch per yielded column mapping."""
    configure_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch) if batch.num_rows else ():
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        release_freed_memory()

    return df.mapInArrow(_copy_function_name(func, process_batches), schema)


def with_computed_columns(
    df: DataFrame, source: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that `func` computes from `source`, replacing any with the same name."""
    configure_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute_columns(values: pa.Array) -> pa.Array:
        columns = _apply_and_release(func, values)
        return pa.RecordBatch.from_pydict(columns, arrow_schema).to_struct_array()

    result = arrow_udf(
        _copy_function_name(func, compute_columns), StructType.fromDDL(schema)
    )(source)
    return df.withColumns({name: result[name] for name in arrow_schema.names})


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must keep the groups small."""
    configure_workers(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(_apply_and_release(func, group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(
        _copy_function_name(func, process_group), schema
    )


def shard_count(spark: SparkSession, total_size: int | None, shard_size: int) -> int:
    """Return the number of shards needed to meet `shard_size`, with at least one per core."""
    return max(
        math.ceil((total_size or 0) / shard_size), spark.sparkContext.defaultParallelism
    )


def pack_by_shard(keys: np.ndarray, num_shards: int, records: Columns) -> Columns:
    """Hash-partition small records by their 64-bit keys and pack them into one row per shard.

    Shuffling packed rows is much cheaper than shuffling one row per record.
    """
    shard_ids = (mix64(keys.view(np.uint64)) % num_shards).astype(np.int32)
    order = np.argsort(shard_ids, kind="stable")
    unique_shards, shard_starts = np.unique(shard_ids[order], return_index=True)
    offsets = np.append(shard_starts, len(order))
    batch = pa.RecordBatch.from_pydict(records).take(order)
    return {
        "shard": unique_shards,
        **{name: ragged_to_list(batch[name], offsets) for name in records},
    }


def packed_shard_schema(record_schema: str) -> str:
    """Return the DDL schema of the `pack_by_shard` output for the given record schema."""
    fields = StructType.fromDDL(record_schema)
    array_fields = (
        f"{field.name} array<{field.dataType.simpleString()}>" for field in fields
    )
    return ", ".join(["shard int", *array_fields])


def map_shards(
    df: DataFrame,
    num_shards: int,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Group `pack_by_shard` rows by shard and apply `func` to each shard's unpacked records."""

    def process_shard(group: pa.Table) -> Columns:
        packed = group.drop_columns("shard")
        arrays = [column.combine_chunks().flatten() for column in packed.columns]
        return func(pa.record_batch(arrays, packed.column_names))

    num_partitions = min(num_shards, get_shuffle_partitions(df.sparkSession))
    partitioned_df = df.repartitionById(num_partitions, col("shard"))
    return map_groups(
        partitioned_df, ["shard"], _copy_function_name(func, process_shard), schema
    )


def _apply_and_release(
    func: Callable[..., Columns], data: pa.Array | pa.Table
) -> Columns:
    columns = func(data)
    if data.get_total_buffer_size() >= _RELEASE_THRESHOLD_BYTES:
        release_freed_memory()
    return columns


def _copy_function_name(func: Callable, wrapper: Callable) -> Callable:
    """Copy the name of `func` to `wrapper` so that query plans show the wrapped function."""
    wrapper.__name__ = getattr(func, "func", func).__name__
    return wrapper


@cache
def _ship_library(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{resolve_output_folder(spark)}/{package_dir.name}-workers.zip"
    write_bytes(spark, archive.getvalue(), path)
    context.addPyFile(path)
