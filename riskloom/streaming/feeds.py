"""Helpers for streaming from Parquet folders and upserting the results into keyed tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import get_schema_ddl
from riskloom.storage import is_file

# State grows with the history, so keep it on disk in RocksDB rather than on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at `path` with the table's declared schema."""
    reader = spark.readStream.schema(get_schema_ddl(table_name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file source requires a folder or a glob, so convert a single file's path to a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start or resume a query that runs every `trigger_interval`, or until caught up if unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_upsert_stream(
    updates_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Upsert each micro-batch with its batch ID as the version, so replays are idempotent.

    Batch IDs come from the checkpoint, so it and the table must be kept or reset together.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            # Already committed, but the batch must still be consumed to advance streaming state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform_batch(batch_df), batch_id)

    writer = updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    with _with_default_settings(updates_df.sparkSession, STATE_STORE_SETTINGS):
        return start(writer, checkpoint_dir, trigger_interval)


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
