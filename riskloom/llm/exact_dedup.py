"""Exact deduplication using an extendible hash index on shared storage and DataFrame functions.

The index has one entry per distinct text, stored in one Parquet directory per bucket. Each bucket
covers a range of hash keys and is written by a single task, which compares texts with the same key
byte for byte and resolves collisions by chaining. An insert rewrites only the affected buckets.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    min_by,
    octet_length,
    row_number,
    sha2,
    struct,
    xxhash64,
)

from riskloom.llm.casing import lower_ascii
from riskloom.llm.hash_directory import (
    MAX_DEPTH,
    Directory,
    key_prefix,
    bucket_prefix_range,
)
from riskloom.operators.joins import join_many_to_one
from riskloom.session import get_shuffle_partitions
from riskloom.storage import (
    checkpointed,
    read_json,
    scratch_folder,
    write_json,
    write_table,
)
from riskloom.versions import find_latest_version, new_version

BUCKET_BYTES = 32 << 20
_ENTRY_OVERHEAD_BYTES = 100

# Only the hottest keys are pre-aggregated before the shuffle by bucket. The rest are shuffled as is.
_MAX_HOT_KEYS = 100_000

_ENTRY_SCHEMA = (
    "key bigint, text string, keep_id bigint, group_size bigint, "
    "text_sha256 string, chain_place int, chain_length bigint"
)


class TextIndex:
    """A persistent index of distinct texts, each with its row count and maximum document id.

    Texts are equal if they are identical after lowercasing A-Z; null is treated as empty. An insert
    becomes visible only once it is complete, so an interrupted insert can safely be retried.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bucket_bytes: int = BUCKET_BYTES
    ):
        self._spark = spark
        self._folder = folder
        self._bucket_bytes = bucket_bytes
        self.directory = Directory()
        self.files: dict[int, str] = {}
        if version_path := find_latest_version(spark, folder):
            manifest = read_json(spark, f"{version_path}/directory.json")
            self.directory = Directory(tuple(manifest["slots"]))
            self.files = {
                int(bucket): path for bucket, path in manifest["files"].items()
            }

    def entries(self, buckets: set[int] | None = None) -> DataFrame:
        """Read the index entries of the given buckets, or of all buckets by default."""
        selected_buckets = (
            self.files.keys() if buckets is None else buckets & self.files.keys()
        )
        paths = [
            f"{self._folder}/{self.files[bucket]}"
            for bucket in sorted(selected_buckets)
        ]
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def insert(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Insert documents and return each one's duplicate group across the whole index.

        The output schema matches `find_exact_duplicates`.
        """
        text = coalesce(col(text_column), lit(""))
        # Equal texts share this key, and it is far cheaper than hashing the `lower_ascii` text.
        rows = docs_df.select(
            col(id_column).cast("bigint"), xxhash64(lower(text)), text
        )
        rows = rows.toDF("doc_id", "key", "text")
        keys_df = checkpointed(
            rows.select("doc_id", "key", octet_length("text").alias("bytes"))
        )
        key_stats_df = checkpointed(
            keys_df.groupBy("key").agg(
                F.max("bytes").alias("bytes"), count("*").alias("copies")
            )
        )

        affected_buckets = _collect_bucket_ids(key_stats_df, self.directory)
        existing_df = self.entries(affected_buckets)
        sizes_df = key_stats_df.select("key", "bytes")
        if affected_buckets & self.files.keys():
            sizes_df = sizes_df.union(
                existing_df.select("key", octet_length("text"))
            ).distinct()
            sizes_df = checkpointed(sizes_df)
        directory = self._grown_directory(sizes_df, len(affected_buckets))
        output_buckets = _collect_bucket_ids(sizes_df, directory)
        incoming_df = self._merge_hot_keys(rows, key_stats_df)
        combined_df = incoming_df.unionByName(existing_df.select(incoming_df.columns))

        with new_version(self._spark, self._folder) as version_path:
            write_table(
                _build_collision_chains(combined_df, directory, len(output_buckets)),
                f"{version_path}/entries",
                ["bucket"],
            )
            version_name = version_path.removeprefix(f"{self._folder}/")
            files = {
                bucket: path
                for bucket, path in self.files.items()
                if bucket not in affected_buckets
            }
            files |= {
                bucket: f"{version_name}/entries/bucket={bucket}"
                for bucket in output_buckets
            }
            manifest = {"slots": directory.slots, "files": files}
            write_json(self._spark, manifest, f"{version_path}/directory.json")
        self.directory, self.files = directory, files
        return _lookup_duplicate_groups(rows, keys_df, self.entries(output_buckets))

    def _grown_directory(
        self, sizes_df: DataFrame, num_affected_buckets: int
    ) -> Directory:
        """Return the directory with oversized buckets split, using a bounded key prefix histogram."""
        total_bytes = F.sum(col("bytes") + _ENTRY_OVERHEAD_BYTES)
        load_factor = (
            (sizes_df.agg(total_bytes).first()[0] or 0)
            / self._bucket_bytes
            / max(num_affected_buckets, 1)
        )
        depth = min(
            self.directory.depth + math.ceil(math.log2(max(load_factor, 1))) + 4,
            MAX_DEPTH,
        )
        histogram = dict(
            sizes_df.groupBy(key_prefix(col("key"), depth)).agg(total_bytes).collect()
        )
        cumulative_bytes = [
            0,
            *accumulate(histogram.get(prefix, 0) for prefix in range(1 << depth)),
        ]

        def is_oversized(bucket: int) -> bool:
            prefixes = bucket_prefix_range(bucket, depth)
            return (
                cumulative_bytes[prefixes.stop] - cumulative_bytes[prefixes.start]
                > self._bucket_bytes
            )

        return self.directory.split(is_oversized, depth)

    def _merge_hot_keys(self, rows: DataFrame, key_stats_df: DataFrame) -> DataFrame:
        """Convert rows to index entries, pre-aggregating hot keys map-side to reduce skew."""
        duplicate_bytes = (col("copies") - 1) * (col("bytes") + _ENTRY_OVERHEAD_BYTES)
        hot_keys_df = key_stats_df.filter(duplicate_bytes > self._bucket_bytes / 2)
        if hot_keys_df.isEmpty():
            return _to_index_entries(rows)
        hot_keys_df = broadcast(
            hot_keys_df.orderBy(desc(duplicate_bytes), "key")
            .limit(_MAX_HOT_KEYS)
            .select("key")
        )
        merged_df = _merge_equal_texts(
            _to_index_entries(rows.join(hot_keys_df, "key", "left_semi"))
        )
        return _to_index_entries(
            rows.join(hot_keys_df, "key", "left_anti")
        ).unionByName(merged_df)


def find_exact_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Group rows whose full texts are identical after lowercasing A-Z.

    Returns one row per input row with `doc_id`, `keep_id` (the group's maximum id), `group_size`,
    `kept` and `text_sha256` (of the normalized text).

    A null text is treated as empty. Fully duplicated rows are each counted and get the same result.
    A row with a null id is kept only if every id in its group is null. Other columns are ignored,
    and empty input produces empty output.
    """
    with scratch_folder(docs_df.sparkSession) as folder:
        index = TextIndex(docs_df.sparkSession, folder, bucket_bytes)
        return checkpointed(index.insert(docs_df, id_column, text_column))


def drop_exact_duplicates(
    docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Keep one row per `find_exact_duplicates` group, preserving the input schema.

    If the retained row occurs more than once, only one copy is kept.
    """
    groups_df = find_exact_duplicates(docs_df, id_column, text_column)
    id_stats_df = groups_df.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max("kept").alias("kept")
    )
    id_stats_df = checkpointed(id_stats_df.filter("kept"))
    is_unique_id = (col("rows") == 1) & col("doc_id").isNotNull()
    text = coalesce(col(text_column), lit(""))
    rows = docs_df.select(col(id_column).cast("bigint"), text, struct("*"))
    rows = rows.toDF("doc_id", "text", "row")

    deduped_df = rows.join(
        id_stats_df.filter(is_unique_id), "doc_id", "left_semi"
    ).select("row")
    ambiguous_ids_df = id_stats_df.filter(~is_unique_id).select(
        col("doc_id").alias("unclear_id")
    )
    if not ambiguous_ids_df.isEmpty():
        # Null or duplicate ids do not identify a single row, so match on the text hash as well.
        rows = rows.join(
            ambiguous_ids_df, col("doc_id").eqNullSafe(col("unclear_id")), "left_semi"
        )
        rows = rows.withColumn("text_sha256", sha2(lower_ascii(col("text")), 256))
        composite_key = struct("doc_id", "text_sha256").alias("identity")
        distinct_df = rows.groupBy(composite_key).agg(
            min_by("row", "text").alias("row")
        )
        retained_df = distinct_df.join(
            groups_df.filter("kept").select(composite_key), "identity", "left_semi"
        )
        deduped_df = deduped_df.union(retained_df.select("row"))
    return deduped_df.select("row.*")


def _to_index_entries(rows: DataFrame) -> DataFrame:
    return rows.select(
        "key",
        lower_ascii(col("text")).alias("text"),
        col("doc_id").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
    )


def _merge_equal_texts(entries_df: DataFrame, *group_columns: str) -> DataFrame:
    return entries_df.groupBy(*group_columns, "key", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _collect_bucket_ids(keys_df: DataFrame, directory: Directory) -> set[int]:
    return {
        row[0]
        for row in keys_df.select(directory.bucket_of(col("key"))).distinct().collect()
    }


def _build_collision_chains(
    entries_df: DataFrame, directory: Directory, buckets: int
) -> DataFrame:
    """Partition by bucket, merge identical texts, and number the distinct texts that share a key."""
    num_partitions = max(
        1, min(buckets, get_shuffle_partitions(entries_df.sparkSession))
    )
    bucketed_df = entries_df.withColumn("bucket", directory.bucket_of(col("key")))
    merged_df = _merge_equal_texts(
        bucketed_df.repartitionById(num_partitions, col("bucket")), "bucket"
    )
    chain_window = Window.partitionBy("bucket", "key").orderBy("text")
    unbounded_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return merged_df.select(
        "*",
        sha2("text", 256).alias("text_sha256"),
        row_number().over(chain_window).alias("chain_place"),
        count("*").over(unbounded_window).alias("chain_length"),
    )


def _lookup_duplicate_groups(
    rows: DataFrame, keys_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Join inserted rows to their index entries on key, or on key and text for hash collisions."""
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    unique_entries_df = entries_df.filter("chain_length = 1").select(
        "key", *columns[1:]
    )
    matched_df = join_many_to_one(keys_df, unique_entries_df, "key").select(columns)
    chained_entries_df = entries_df.filter("chain_length > 1")
    if not chained_entries_df.isEmpty():
        colliding_df = rows.join(chained_entries_df.select("key"), "key", "left_semi")
        colliding_df = checkpointed(
            colliding_df.withColumn("text", lower_ascii(col("text")))
        )
        matched_df = matched_df.union(
            join_many_to_one(colliding_df, chained_entries_df, ["key", "text"]).select(
                columns
            )
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return matched_df.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")
