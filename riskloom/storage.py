"""Helpers for reading and writing tables and small files on shared storage.

All paths go through the Hadoop FileSystem API, so any store that Spark can read is supported.
"""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.session import session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder on shared storage, which survives executor loss.

    On a cluster, `spark.checkpoint.dir` must be set. A local session falls back to a temporary
    folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_folder and sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return `folder` if given, otherwise a unique path inside the shared folder."""
    return folder or f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder inside the shared folder and delete it on exit."""
    folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `df` as a new Parquet table in `folder`, by default the shared folder.

    Unlike a checkpoint, the table supports column pruning, and upstream shuffle files are
    cleaned up as soon as it is written.
    """
    spark = df.sparkSession
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        return write_table(
            df, f"{folder or get_shared_folder(spark)}/table-{uuid.uuid4().hex}"
        )


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, freezing its content and partitioning."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return a DataFrame that reads it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_split(
    df: DataFrame, path: str, condition: Column, split_names: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Write the rows matching `condition` and the remaining rows as two tables in a single pass.

    The tables are the `split=NAME` partitions under `path`.
    """
    tagged_df = df.withColumn(
        "split", when(condition, split_names[0]).otherwise(split_names[1])
    )
    written_df = write_table(tagged_df, path, ["split"])
    matched_df, unmatched_df = (
        written_df.where(col("split") == name).drop("split") for name in split_names
    )
    return matched_df, unmatched_df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising ValueError if it has more than `max_rows` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_json(spark: SparkSession, document: Any, path: str) -> None:
    """Write a small JSON document as a single file."""
    write_bytes(spark, json.dumps(document, indent=2).encode(), path)


def write_bytes(spark: SparkSession, content: bytes, path: str) -> None:
    """Write bytes to a single small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by `write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read up to `max_bytes` bytes from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
