"""A Parquet table with atomic, idempotent upserts, for jobs that must be safe to restart."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number
from pyspark.sql.types import StructType

from riskloom.storage import (
    list_folder,
    write_marker,
    read_json,
    write_json,
    write_table,
)

VERSION_COL = "_version"
BUCKETS_SETTING = "spark.riskloom.keyedTable.buckets"

_BUCKET_COL = "key_bucket"


class KeyedTable:
    """A table with one current row per non-null key, hash-bucketed by the first key column.

    An upsert writes only the changed rows, and a lookup reads only the buckets of its keys. Each
    bucket is compacted independently once it has more than `snapshot_every` folders.

    A version is committed once its marker exists in `finished/`. An interrupted job leaves no
    marker, so readers never see its rows and a rerun overwrites them. `BUCKETS_SETTING` sets the
    bucket count of a new table. Folders superseded by compaction are left for the operator's
    retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return [
            int(name) for name in list_folder(self._spark, f"{self._path}/finished")
        ]

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or replace rows, one per key. Replaying a committed version is a no-op."""
        committed_versions = self.versions()
        if version in committed_versions:
            return
        if version < max(committed_versions, default=0):
            raise ValueError(f"Version {version} comes too late for {self._path}")
        df = changes_df.withColumn(VERSION_COL, lit(version).cast("bigint"))
        version_name = f"{version:012d}"
        num_buckets = int(self._spark.conf.get(BUCKETS_SETTING, "16"))
        initial_manifest = {
            "buckets": num_buckets,
            "schema": df.schema.jsonValue(),
            "live": {},
        }
        manifest = self._manifest() if committed_versions else initial_manifest
        live_folders = manifest["live"]

        for bucket, folder in self._write(
            df, manifest, f"{version_name}/changes"
        ).items():
            live_folders.setdefault(bucket, []).append(folder)
        if to_compact := [
            bucket
            for bucket in live_folders
            if len(live_folders[bucket]) > self._snapshot_every
        ]:
            latest_df = self._newest(self._open(manifest, to_compact))
            compacted_folders = self._write(
                latest_df, manifest, f"{version_name}/merged"
            )
            live_folders |= {
                bucket: [folder] for bucket, folder in compacted_folders.items()
            }
        write_json(self._spark, manifest, f"{self._path}/{version_name}/manifest.json")
        write_marker(self._spark, f"{self._path}/finished/{version_name}")

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later upserts."""
        manifest = self._manifest()
        df = self._open(manifest, manifest["live"], slice(1))
        if any(folders[1:] for folders in manifest["live"].values()):
            changes_df = self._newest(
                self._open(manifest, manifest["live"], slice(1, None))
            )
            df = changes_df.unionByName(df.join(changes_df, self._keys, "left_anti"))
        return df.drop(VERSION_COL)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match `keys_df` on the leading key columns it contains."""
        manifest = self._manifest()
        join_keys = [key for key in self._keys if key in keys_df.columns]
        bucket_rows = keys_df.select(self._bucket(manifest)).distinct().collect()
        stored_df = self._open(
            manifest, [f"{_BUCKET_COL}={bucket}" for (bucket,) in bucket_rows]
        )
        return self._newest(
            stored_df.join(keys_df.select(*join_keys), join_keys, "left_semi")
        ).drop(VERSION_COL)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc(VERSION_COL))
        )
        return df.withColumn("_age", row_num).filter("_age = 1").drop("_age")

    def _bucket(self, manifest: dict) -> Column:
        key_field = StructType.fromJson(manifest["schema"])[self._keys[0]]
        return pmod(
            F.hash(col(key_field.name).cast(key_field.dataType)),
            lit(manifest["buckets"]),
        )

    def _write(self, df: DataFrame, manifest: dict, folder: str) -> dict[str, str]:
        """Write rows partitioned by bucket and return the folder of each non-empty bucket."""
        path = f"{self._path}/{folder}"
        write_table(
            df.withColumn(_BUCKET_COL, self._bucket(manifest)), path, [_BUCKET_COL]
        )
        buckets = (
            name
            for name in list_folder(self._spark, path)
            if name.startswith(_BUCKET_COL)
        )
        return {bucket: f"{folder}/{bucket}" for bucket in buckets}

    def _open(
        self, manifest: dict, buckets: Iterable[str], folder_slice: slice = slice(None)
    ) -> DataFrame:
        folders = (
            name
            for bucket in buckets
            for name in manifest["live"].get(bucket, [])[folder_slice]
        )
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*(f"{self._path}/{folder}" for folder in folders))

    def _manifest(self) -> dict:
        """Read the latest committed manifest.

        It holds the bucket count, the schema, and each bucket's live folders, oldest first.
        """
        committed_versions = self.versions()
        if not committed_versions:
            raise FileNotFoundError(f"Nothing has been written to {self._path} yet")
        return read_json(
            self._spark, f"{self._path}/{committed_versions[-1]:012d}/manifest.json"
        )
