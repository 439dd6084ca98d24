"""Approximate nearest neighbours from a permutation index (Amato and Savino's MI-File, 2008).

Each vector is represented by its ranked nearest pivots and added to each one's posting list with
that pivot's position. A query scans only the posting lists of its own nearest pivots, ranks vectors
by Spearman footrule distance, and reranks the top candidates by exact inner product.

The inverted index is sharded by a hash of the row id, so clustered vectors do not cause skew, and
a task holds only one shard and one block of queries at a time.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from riskloom.llm.arrays import list_to_ragged, lengths_to_offsets, concat_ranges
from riskloom.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    map_groups,
    with_computed_columns,
)
from riskloom.storage import checkpointed

NUM_PIVOTS = 1024
PREFIX_LENGTH = 64
SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 4096
NUM_TUNING_QUERIES = 200
TARGET_RECALL = 0.97

_ROWS_PER_PASS = 1024
_SHARD_SCHEMA = (
    "shard int, ids array<bigint>, vectors array<double>, "
    "file_offsets array<int>, posted_rows array<int>, posted_places array<smallint>"
)
_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, depth double"


@dataclass(frozen=True)
class PermutationIndex:
    """An index of unit-norm pivots, with one row of posting lists and original vectors per shard.

    Rows are excluded from both indexing and querying if the id is null, or if the vector is null,
    is all zeros, has a non-finite component or differs from the index's most common dimension.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Other columns are
    ignored. An empty index or query set produces an empty result.
    """

    pivots: np.ndarray
    prefix_length: int
    shards: DataFrame
    shard_count: int
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        pivots: int = NUM_PIVOTS,
        prefix_length: int = PREFIX_LENGTH,
        shard_rows: int = SHARD_ROWS,
    ) -> "PermutationIndex":
        """Index all valid rows, selecting pivots from `2 * pivots` rows sampled by id hash."""
        valid_vectors = _filter_valid_vectors(rows, id_column, vector_column)
        dimension_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
        dimension, num_rows = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = checkpointed(_deduplicate_vectors(valid_vectors, dimension))

        sample = vectors.orderBy(xxhash64("id")).limit(2 * pivots).toArrow()
        sample = list_to_ragged(sample["vector"])[0].reshape(-1, dimension)
        pivot_vectors = sample[
            np.sort(np.unique(sample, axis=0, return_index=True)[1])[:pivots]
        ]
        pivot_vectors = pivot_vectors / np.hypot.reduce(
            pivot_vectors, axis=1, keepdims=True, initial=0
        )
        prefix_length = min(prefix_length, len(pivot_vectors))

        shard_count = max(1, math.ceil(num_rows / shard_rows))
        sharded = vectors.withColumn("shard", _hash_partition_id(shard_count))
        build_shard = partial(_build_inverted_index, pivot_vectors, prefix_length)
        shards = checkpointed(
            map_groups(sharded, ["shard"], build_shard, _SHARD_SCHEMA)
        )
        return cls(
            pivot_vectors, prefix_length, shards, shard_count, id_column, vector_column
        )

    def search(
        self, queries: DataFrame, k: int, rerank_share: float | None = None
    ) -> DataFrame:
        """Find each query's approximate top `k` neighbours by inner product, excluding its own id.

        Returns `query_id`, `rank` (one-based, ties broken by smaller id), `vec_id` and the exact
        `score`. `rerank_share` is the fraction of the footrule ranking to score exactly, where 1
        means brute force. It defaults to the result of `tune`.
        """
        share = self.tune(queries, k) if rerank_share is None else rerank_share
        neighbours = self._nearest(self._query_vectors(queries), k, share)
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def tune(
        self, queries: DataFrame, k: int, target_recall: float = TARGET_RECALL
    ) -> float:
        """Estimate the rerank share needed to reach `target_recall`.

        Runs a brute-force search on a sample of up to `NUM_TUNING_QUERIES` queries.
        """
        sample = (
            self._query_vectors(queries)
            .orderBy(F.hash("id"), "id")
            .limit(NUM_TUNING_QUERIES)
        )
        depths = (
            self._nearest(sample, k, 1.0).select("depth").toArrow()["depth"].to_numpy()
        )
        return (
            float(np.quantile(depths, target_recall, method="higher"))
            if len(depths)
            else 1.0
        )

    def _query_vectors(self, queries: DataFrame) -> DataFrame:
        valid_vectors = _filter_valid_vectors(
            queries, self.id_column, self.vector_column
        )
        return _deduplicate_vectors(valid_vectors, self.pivots.shape[1])

    def _nearest(self, queries: DataFrame, k: int, rerank_share: float) -> DataFrame:
        pivots = self.pivots
        prefix_length = self.prefix_length
        result_schema = ddl_to_arrow_schema(_SEARCH_RESULT_SCHEMA)

        def compute_prefixes(vectors: pa.Array) -> Columns:
            matrix = list_to_ragged(vectors)[0].reshape(len(vectors), -1)
            return {"prefix": list(_find_nearest_pivots(matrix, pivots, prefix_length))}

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not shard.num_rows or not query_block.num_rows:
                return result_schema.empty_table()
            return pa.Table.from_pydict(
                _search_shard(shard, query_block, k, rerank_share), result_schema
            )

        queries = with_computed_columns(
            queries, col("vector"), compute_prefixes, "prefix array<int>"
        )
        queries = checkpointed(queries)
        num_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK_ROWS))
        query_blocks = queries.withColumn("block", _hash_partition_id(num_blocks))
        replicated_queries = query_blocks.select(
            "*", _explode_partition_ids("shard", self.shard_count)
        )
        replicated_shards = self.shards.select(
            "*", _explode_partition_ids("block", num_blocks)
        )
        tiles = replicated_shards.groupBy("shard", "block").cogroup(
            replicated_queries.groupBy("shard", "block")
        )
        candidates = tiles.applyInArrow(search_shard, _SEARCH_RESULT_SCHEMA)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return candidates.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = ground_truth.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    recall = joined.agg(avg(coalesce("hit", lit(0)))).first()[0]
    return 1.0 if recall is None else recall


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = vectors.filter(size("vector") == dimension)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(column_name: str, num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1))).alias(column_name)


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return the indices of each vector's `prefix_length` nearest pivots by angle, nearest first."""
    prefixes = np.empty((len(vectors), prefix_length), np.int32)
    for start in range(0, len(vectors) if prefix_length else 0, _ROWS_PER_PASS):
        distances = -vectors[start : start + _ROWS_PER_PASS] @ pivots.T
        nearest = np.argpartition(distances, prefix_length - 1)[:, :prefix_length]
        order = np.argsort(
            np.take_along_axis(distances, nearest, axis=1), kind="stable"
        )
        prefixes[start : start + _ROWS_PER_PASS] = np.take_along_axis(
            nearest, order, axis=1
        )
    return prefixes


def _build_inverted_index(
    pivots: np.ndarray, prefix_length: int, rows: pa.Table
) -> Columns:
    """Build a shard's posting lists, mapping each pivot to (row index, prefix position) entries."""
    rows = rows.sort_by("id")
    vectors = list_to_ragged(rows["vector"])[0]
    prefixes = _find_nearest_pivots(
        vectors.reshape(rows.num_rows, -1), pivots, prefix_length
    ).ravel()
    posting_rows, positions = np.divmod(
        np.argsort(prefixes, kind="stable"), prefix_length
    )
    return {
        "shard": rows["shard"][:1],
        "ids": [rows["id"].to_numpy()],
        "vectors": [vectors],
        "file_offsets": [
            lengths_to_offsets(np.bincount(prefixes, minlength=len(pivots))).astype(
                np.int32
            )
        ],
        "posted_rows": [posting_rows.astype(np.int32)],
        "posted_places": [positions.astype(np.int16)],
    }


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, rerank_share: float
) -> Columns:
    """Return each query's top `k` rows in a shard. `depth` is footrule rank over shard size."""
    columns = "ids", "vectors", "file_offsets", "posted_rows", "posted_places"
    ids, vectors, posting_offsets, posting_rows, positions = (
        list_to_ragged(shard[name])[0] for name in columns
    )
    vectors = vectors.reshape(len(ids), -1)
    posting_counts = np.diff(posting_offsets)
    query_ids = queries["id"].to_numpy()
    query_vectors, prefixes = (
        list_to_ragged(queries[name])[0].reshape(len(query_ids), -1)
        for name in ("vector", "prefix")
    )
    prefix_length = prefixes.shape[1]
    num_candidates = max(math.ceil(rerank_share * len(ids)), 2 * k + 1)
    max_distance = prefix_length * (prefix_length + 1)

    results = []
    for query_id, query_vector, prefix in zip(query_ids, query_vectors, prefixes):
        # A pivot missing from a prefix gets position `prefix_length`, so disjoint prefixes are
        # `max_distance` apart. Each shared pivot subtracts 2 * (prefix_length - its larger position).
        postings = concat_ranges(posting_offsets[prefix], posting_counts[prefix])
        max_positions = np.maximum(
            positions[postings],
            np.repeat(np.arange(prefix_length), posting_counts[prefix]),
        )
        footrule = max_distance - 2 * np.bincount(
            posting_rows[postings], prefix_length - max_positions, len(ids)
        )
        ranking = np.argsort(
            footrule.astype(np.min_scalar_type(max_distance)), kind="stable"
        )

        candidate_ranks = np.flatnonzero(ids[ranking[:num_candidates]] != query_id)
        candidates = ranking[candidate_ranks]
        scores = (vectors[candidates] * query_vector).sum(axis=1)
        top_k = np.lexsort((candidates, -scores))[:k]
        repeated_query_id = np.full(len(top_k), query_id)
        results.append(
            (
                repeated_query_id,
                ids[candidates[top_k]],
                scores[top_k],
                (candidate_ranks[top_k] + 1) / len(ids),
            )
        )
    return dict(
        zip(
            ("query_id", "vec_id", "score", "depth"), map(np.concatenate, zip(*results))
        )
    )
