"""Near-duplicate detection with SetSketch: LSH banding, Jaccard estimation and exact verification.

Candidate pairs are never materialised as rows. Documents with identical shingle sets are
deduplicated first. The rest form candidate groups: all documents in LSH buckets with the same
minimum id, called the pivot. Each task links the members of one bounded block of a group and emits
only a spanning forest. For groups with multiple blocks, a second pass compares only the members
outside the largest component against every block, so groups need no size cap and no link is lost.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from riskloom.llm import setsketch
from riskloom.llm.arrays import (
    ragged_to_list,
    list_to_ragged,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from riskloom.llm.components import connected_components
from riskloom.llm.shingles import Similarity, compute_shingle_sets
from riskloom.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_shards,
    packed_shard_schema,
    pack_by_shard,
    shard_count,
)
from riskloom.operators.joins import join_many_to_one
from riskloom.storage import checkpointed, scratch_folder, materialize

# A document's weight is its shingle count plus `_DOCUMENT_WEIGHT`, which limits a block to about
# a million shingles or a thousand documents.
BLOCK_WEIGHT = 1 << 20
_DOCUMENT_WEIGHT = 1 << 10
_SHINGLES_PER_SHARD = 1 << 20

_SIGNATURE_SCHEMA = (
    "id bigint, n_shingles bigint, fingerprint binary, bands array<bigint>"
)
_SHINGLE_SET_SCHEMA = "id bigint, registers array<smallint>, shingles array<bigint>"
_LINK_SCHEMA = "id bigint, linked bigint"


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near duplicates into connected components, verifying each link on full shingle sets.

    Returns `doc_id`, `n_shingles`, `component_id` (the cluster's minimum id) and `kept` per row.

    Texts that are null or contain no words are never linked. Rows with a null id are never linked
    and are always kept. Rows that share an id count as one document with the links of all its
    texts. Other columns are ignored. Empty input produces an empty result.
    """
    texts = docs.select(col(id_column).cast("bigint"), text_column).toDF("id", "text")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        signatures = materialize(
            map_batches(
                texts, partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA
            ),
            scratch_dir,
        )
        valid_signatures = signatures.filter("id IS NOT NULL AND n_shingles > 0")
        distinct_signatures = checkpointed(
            valid_signatures.groupBy("fingerprint", "n_shingles").agg(
                F.min("id").alias("id"), first("bands").alias("bands")
            )
        )
        canonical_ids = distinct_signatures.select(
            "fingerprint", col("id").alias("linked")
        )
        exact_links = join_many_to_one(
            valid_signatures.select("id", "fingerprint"), canonical_ids, "fingerprint"
        )

        members = _build_candidate_groups(distinct_signatures, block_weight)
        candidates = texts.join(members.select("id").distinct(), "id", "left_semi")
        sets = materialize(
            map_batches(
                candidates,
                partial(_compute_shingle_sets, similarity),
                _SHINGLE_SET_SCHEMA,
            ),
            scratch_dir,
        )
        links = _link(_build_diagonal_tiles(members), sets, similarity)
        labels = connected_components(
            links.unionByName(exact_links.select("id", "linked"))
        )

        multi_block_members = members.filter("blocks > 1")
        if not multi_block_members.isEmpty():
            matchable = _prune_unmatchable_members(
                multi_block_members, sets, similarity
            )
            links = _link(
                _build_unmatched_tiles(matchable, labels, block_weight),
                sets,
                similarity,
            )
            labels = connected_components(links.union(labels))

        component = coalesce("component", "id")
        return checkpointed(
            signatures.join(labels, "id", "left").select(
                col("id").alias("doc_id"),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, preserving the input schema."""
    clusters = find_near_duplicates(docs, similarity, id_column, text_column)
    duplicate_ids = clusters.filter("NOT kept").select(
        col("doc_id").alias("dropped_id")
    )
    return docs.join(
        duplicate_ids, docs[id_column] == duplicate_ids["dropped_id"], "left_anti"
    )


def _build_candidate_groups(signatures: DataFrame, block_weight: int) -> DataFrame:
    """Return each member's `id` and `n_shingles` with its group's `pivot` and `blocks` count."""
    banded = signatures.select("id", "n_shingles", explode("bands").alias("band"))
    id_ranges = banded.groupBy("band").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    pivots = id_ranges.filter("pivot < last").drop("last")
    members = checkpointed(
        join_many_to_one(banded, pivots, "band").drop("band").distinct()
    )
    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum(_member_weight()) / block_weight).alias("blocks")
    )
    with_block_counts = join_many_to_one(
        members, block_counts.filter("blocks > 1"), "pivot", "left"
    )
    return checkpointed(with_block_counts.fillna(1, "blocks"))


def _build_diagonal_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one block, replicating the pivot to all so components can span blocks."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    hashed_block = array(_hash_to_block("blocks"))
    blocks = when(col("id") == col("pivot"), all_blocks).otherwise(hashed_block)
    labelled = members.withColumns({"label": col("id"), "stray_block": lit(0)})
    return _select_tile_members(
        labelled.withColumn("block", explode(blocks)), probes=True, answers=True
    )


def _build_unmatched_tiles(
    members: DataFrame, labels: DataFrame, block_weight: int
) -> DataFrame:
    """Pair each block of members outside a group's largest component with all the group's blocks."""
    labelled = members.join(labels, "id", "left").withColumn(
        "label", coalesce("component", "id")
    )
    labelled = checkpointed(labelled.select("pivot", "id", "n_shingles", "label"))
    component_weights = labelled.groupBy("pivot", "label").agg(
        F.sum(_member_weight()).alias("weight")
    )
    total_weight = F.sum("weight")
    group_stats = component_weights.groupBy("pivot").agg(
        F.max(struct("weight", "label"))["label"].alias("main"),
        ceil(total_weight / block_weight).alias("blocks"),
        ceil((total_weight - F.max("weight")) / block_weight).alias("stray_blocks"),
    )
    with_stats = checkpointed(
        join_many_to_one(labelled, group_stats.filter("stray_blocks > 0"), "pivot")
    )

    def assign_tiles(
        rows: DataFrame, hashed_column: str, exploded_column: str
    ) -> DataFrame:
        all_blocks = explode(sequence(lit(0), col(f"{exploded_column}s") - 1))
        return rows.withColumn(
            hashed_column, _hash_to_block(f"{hashed_column}s")
        ).withColumn(exploded_column, all_blocks)

    unmatched_members = assign_tiles(
        with_stats.filter("label != main"), "stray_block", "block"
    )
    all_members = assign_tiles(with_stats, "block", "stray_block")
    return _select_tile_members(unmatched_members, probes=True, answers=False).union(
        _select_tile_members(all_members, probes=False, answers=True)
    )


def _prune_unmatchable_members(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members with too many unshared shingles to match any other member.

    The filter has no false negatives, and it eliminates candidate groups caused by boilerplate.
    """
    sizes = checkpointed(members.select("id", "n_shingles").distinct())
    total_shingles = sizes.agg(F.sum("n_shingles")).first()[0]
    num_shards = shard_count(members.sparkSession, total_shingles, _SHINGLES_PER_SHARD)

    def partition_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, offsets = list_to_ragged(batch["shingles"])
        owners = np.repeat(batch["owner"].to_numpy(), np.diff(offsets))
        distinct, first_idx, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        records = {
            "shingle": distinct,
            "owner": owners[first_idx],
            "common": counts > 1,
        }
        yield pack_by_shard(distinct, num_shards, records)

    def count_unshared_shingles(records: pa.RecordBatch) -> Columns:
        shingle, owner, is_shared = map(np.asarray, records.columns)
        _, first_idx, counts = np.unique(shingle, return_index=True, return_counts=True)
        owners, unshared_counts = np.unique(
            owner[first_idx][(counts == 1) & ~is_shared[first_idx]], return_counts=True
        )
        return pack_by_shard(
            owners, num_shards, {"owner": owners, "own": unshared_counts}
        )

    def sum_partial_counts(records: pa.RecordBatch) -> Columns:
        owners, owner_idx = np.unique(records["owner"], return_inverse=True)
        return {
            "owner": owners,
            "own": np.bincount(owner_idx, records["own"]).astype(np.int64),
        }

    member_sets = sets.join(sizes, "id", "left_semi").withColumn(
        "owner", xxhash64("id", "shingles")
    )
    member_sets = checkpointed(member_sets.drop("registers"))
    shingle_schema = "shingle bigint, owner bigint, common boolean"
    sharded = map_batches(
        member_sets.select("owner", "shingles"),
        partition_shingles,
        packed_shard_schema(shingle_schema),
    )
    count_schema = "owner bigint, own bigint"
    partial_counts = map_shards(
        sharded, num_shards, count_unshared_shingles, packed_shard_schema(count_schema)
    )
    shingle_counts = member_sets.select(
        "id", "owner", size("shingles").cast("bigint").alias("size")
    ).join(
        map_shards(partial_counts, num_shards, sum_partial_counts, count_schema),
        "owner",
        "left",
    )
    max_overlap = col("size") - coalesce("own", lit(0))
    matchable = shingle_counts.filter(
        100 * max_overlap >= similarity.percent * col("size")
    )
    return members.join(matchable, "id", "left_semi")


def _link(seats: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    members_with_sets = join_many_to_one(seats, sets, "id")
    tile_keys = ["pivot", "block", "stray_block"]
    return map_groups(
        members_with_sets, tile_keys, partial(_link_tile, similarity), _LINK_SCHEMA
    )


def _select_tile_members(rows: DataFrame, probes: bool, answers: bool) -> DataFrame:
    """Select tile assignments. Within a tile, `probes` rows are compared with `answers` rows."""
    role_flags = lit(probes).alias("probes"), lit(answers).alias("answers")
    return rows.select("pivot", "block", "stray_block", "id", "label", *role_flags)


def _member_weight() -> Column:
    return col("n_shingles") + _DOCUMENT_WEIGHT


def _hash_to_block(block_count_column: str) -> Column:
    return pmod(xxhash64("pivot", "id"), col(block_count_column))


def _compute_signatures(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[Columns]:
    shingles, offsets = compute_shingle_sets(batch["text"], similarity.words)
    sketches = setsketch.sketch(shingles, offsets, similarity.registers)
    sets = np.split(shingles, offsets[1:-1])
    yield {
        "id": batch["id"],
        "n_shingles": np.diff(offsets),
        "fingerprint": [
            blake2b(shingle_set, digest_size=16).digest() for shingle_set in sets
        ],
        "bands": list(setsketch.compute_band_keys(sketches, similarity.rows_per_band)),
    }


def _compute_shingle_sets(
    similarity: Similarity, batch: pa.RecordBatch
) -> Iterator[Columns]:
    shingles, offsets = compute_shingle_sets(batch["text"], similarity.words)
    yield {
        "id": batch["id"],
        "registers": list(
            setsketch.sketch(shingles, offsets, similarity.registers).view(np.int16)
        ),
        "shingles": ragged_to_list(shingles.view(np.int64), offsets),
    }


def _link_tile(similarity: Similarity, tile: pa.Table) -> Columns:
    """Merge the component labels of matching members, skipping pairs that already share a label."""
    tile = tile.sort_by([("probes", "descending"), ("id", "ascending")])
    initial_labels = tile["label"].to_numpy()
    is_target = tile["answers"].to_numpy()
    sketches = (
        list_to_ragged(tile["registers"])[0]
        .view(np.uint16)
        .reshape(len(initial_labels), -1)
    )
    bands = setsketch.compute_band_keys(sketches, similarity.rows_per_band)
    shingles, offsets = list_to_ragged(tile["shingles"])
    shingles = shingles.view(np.uint64)
    sizes = np.diff(offsets)
    labels = initial_labels.copy()

    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        candidates = probe + np.flatnonzero(
            is_target[probe:] & (labels[probe:] != labels[probe])
        )
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        if not len(candidates):
            continue
        estimates = setsketch.estimate_jaccard(
            sketches[probe], sketches[candidates], sizes[probe], sizes[candidates]
        )
        candidates = candidates[estimates >= similarity.lowest_estimate]

        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        candidate_shingles = shingles[
            concat_ranges(offsets[candidates], sizes[candidates])
        ]
        is_shared = (
            probe_shingles.take(
                np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlaps = row_sums(
            is_shared.astype(np.int64), lengths_to_offsets(sizes[candidates])
        )
        linked_labels = labels[
            np.append(
                candidates[similarity.links(overlaps, sizes[probe], sizes[candidates])],
                probe,
            )
        ]
        labels[np.isin(labels, linked_labels)] = linked_labels.min()

    distinct_labels, first_idx = np.unique(initial_labels, return_index=True)
    changed = distinct_labels != labels[first_idx]
    return {"id": distinct_labels[changed], "linked": labels[first_idx][changed]}
