"""Exact substring deduplication using a suffix array built in independent shards.

Two suffixes match only if their first `window` bytes are equal, which implies equal anchors.
Suffixes are therefore partitioned by anchor, with each run shuffled as one text fragment, and each
shard builds its own suffix array blockwise. If an anchor occurs only once in the corpus, its
suffixes are unique and are excluded from the shuffle. Hashes are used only for partitioning;
duplicates are always confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    struct,
    when,
)

from riskloom.functions.names import quoted
from riskloom.llm.anchors import MIN_WINDOW, find_anchor_runs
from riskloom.llm.arrays import (
    ragged_to_list,
    iter_bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    text_to_ragged,
)
from riskloom.llm.suffix_sort import find_repeated_suffixes
from riskloom.llm.tasks import (
    BATCH_BYTES,
    Columns,
    map_batches,
    map_shards,
    packed_shard_schema,
    pack_by_shard,
    shard_count,
    with_computed_columns,
)
from riskloom.llm.words import hash_spans
from riskloom.operators.joins import broadcast_if_small
from riskloom.storage import scratch_folder, materialize

WINDOW_BYTES = 100
SHARD_BYTES = 4 << 20

# IDs may not be unique, so documents are keyed by ID and a hash of their text.
_DOCUMENT_KEYS = ["id", "variant"]
_SPAN_SCHEMA = "id bigint, variant int, start int, length int"
_RUN_SCHEMA = f"{_SPAN_SCHEMA}, anchor bigint"
_MAX_ID = 2**63 - 1


def find_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the spans covered by substrings of `window` UTF-8 bytes that also occur earlier.

    Occurrences are ordered by document ID, then start offset; substrings never cross document
    boundaries. Returns one row per input row with `doc_id`, `n_bytes`, `spans` (the maximal
    removed ranges, each a `start` and a `length`) and `kept` (the remaining bytes).

    Null text is treated as empty. Rows with the same ID and text count as one document and get the
    same result. Different texts with the same ID are ordered by hash, and null IDs sort last.
    Other columns are ignored, and empty input produces empty output.
    """
    deduped = _deduplicate_substrings(
        docs.select(id_column, text_column), window, id_column, text_column, shard_bytes
    )
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    return deduped.select(
        col("others")[id_column].alias("doc_id"), n_bytes, "spans", "kept"
    )


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans reported by `find_repeats`, leaving other columns unchanged.

    Partially covered characters are removed entirely. Documents whose text is fully removed are
    dropped, while those with null or empty input text are preserved.
    """
    deduped = _deduplicate_substrings(
        docs, window, id_column, text_column, SHARD_BYTES, whole_characters=True
    )
    retained = deduped.filter((col("text") == "") | (F.length("kept") > 0))
    text = when(~col("is_null"), col("kept").cast("string"))
    return retained.select(
        *(
            (text if c == text_column else col("others")[c]).alias(c)
            for c in docs.columns
        )
    )


def _deduplicate_substrings(
    docs: DataFrame,
    window: int,
    id_column: str,
    text_column: str,
    shard_bytes: int,
    whole_characters: bool = False,
) -> DataFrame:
    if window < MIN_WINDOW:
        raise ValueError(f"A window needs at least {MIN_WINDOW} bytes")
    text = coalesce(col(text_column), lit(""))
    keyed_docs = docs.select(
        coalesce(col(id_column).cast("bigint"), lit(_MAX_ID)).alias("id"),
        F.hash(text).alias("variant"),
        text.alias("text"),
        col(text_column).isNull().alias("is_null"),
        struct(*(quoted(c) for c in docs.columns if c != text_column)).alias("others"),
    )
    texts = keyed_docs.select(*_DOCUMENT_KEYS, "text").filter(
        octet_length("text") >= window
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        runs = materialize(
            _find_candidate_runs(texts, window, shard_bytes), scratch_dir
        )
        spans = materialize(_find_repeated_spans(texts, runs, window, shard_bytes))
    spans_by_doc = spans.groupBy(_DOCUMENT_KEYS).agg(
        collect_list(struct("start", "length")).alias("found")
    )
    return with_computed_columns(
        keyed_docs.join(spans_by_doc, _DOCUMENT_KEYS, "left"),
        struct("text", "found"),
        partial(_remove_spans, whole_characters),
        "spans array<struct<start: int, length: int>>, kept binary",
    )


def _find_candidate_runs(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return the runs whose anchor occurs more than once.

    If an anchor is skewed enough to overload a shard, some of its runs are flagged as `crowded`.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0]
    shards = shard_count(texts.sparkSession, total_bytes, shard_bytes * window // 25)

    def partition_anchor_runs(batch: pa.RecordBatch) -> Iterator[Columns]:
        runs = find_anchor_runs(*text_to_ragged(batch["text"]), window)
        ids = batch["id"].to_numpy()[runs.row]
        length = runs.windows + window - 1
        # Only the first run of each anchor in this batch is partitioned by anchor. The rest are
        # already known to have a repeated anchor, so they are spread across shards to avoid skew.
        _, first_idx, anchor_idx = np.unique(
            runs.anchor, return_index=True, return_inverse=True
        )
        extra_bytes = np.full(len(length), -1)
        extra_bytes[first_idx] = (
            np.bincount(anchor_idx, length * (1 + runs.periodic)) - length[first_idx]
        )
        records = {
            "id": ids,
            "variant": batch["variant"].take(runs.row),
            "start": runs.start,
            "length": length,
            "anchor": runs.anchor,
            "further_bytes": extra_bytes,
        }
        yield pack_by_shard(
            np.where(extra_bytes < 0, ids + runs.start, runs.anchor), shards, records
        )

    def keep_repeated_anchors(runs: pa.RecordBatch) -> Columns:
        length = runs["length"].to_numpy()
        extra_bytes = runs["further_bytes"].to_numpy()
        _, anchor_idx = np.unique(runs["anchor"], return_inverse=True)
        anchor_bytes = np.bincount(
            anchor_idx, np.where(extra_bytes < 0, 0, length + extra_bytes)
        )[anchor_idx]
        runs = runs.append_column("crowded", pa.array(anchor_bytes > shard_bytes // 2))
        return _to_column_dict(runs.filter((extra_bytes < 0) | (anchor_bytes > length)))

    packed_runs = map_batches(
        texts,
        partition_anchor_runs,
        packed_shard_schema(f"{_RUN_SCHEMA}, further_bytes bigint"),
    )
    return map_shards(
        packed_runs, shards, keep_repeated_anchors, f"{_RUN_SCHEMA}, crowded boolean"
    )


def _find_repeated_spans(
    texts: DataFrame, runs: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Find duplicate spans by sharding the runs' text and sorting suffixes. Spans may overlap."""
    skewed_anchors = broadcast_if_small(
        runs.filter("crowded").select("anchor", "crowded").distinct()
    )
    runs = (
        runs.drop("crowded")
        .join(skewed_anchors, "anchor", "left")
        .fillna(False, "crowded")
    )
    exploded_bytes = (col("length") - window + 1) * window
    size_df = runs.agg(
        F.sum(when(col("crowded"), exploded_bytes).otherwise(col("length")))
    )
    shards = shard_count(texts.sparkSession, size_df.first()[0], shard_bytes)

    run = struct("start", "length", "anchor", "crowded")
    runs_by_doc = runs.groupBy(_DOCUMENT_KEYS).agg(collect_list(run).alias("runs"))
    fragments = map_batches(
        texts.join(runs_by_doc, _DOCUMENT_KEYS),
        partial(_partition_fragments, window, shards),
        packed_shard_schema(f"{_SPAN_SCHEMA}, fragment binary"),
    )
    return map_shards(
        fragments, shards, partial(_find_shard_repeats, window), _SPAN_SCHEMA
    )


def _partition_fragments(
    window: int, shards: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Partition fragments by anchor.

    Fragments with a skewed anchor are split into windows and partitioned by content hash instead.
    """
    data, offsets = text_to_ragged(batch["text"])
    content = data.tobytes()
    ids = batch["id"].to_numpy()
    variants = batch["variant"].to_numpy()

    def extract_fragments(
        row: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> pa.RecordBatch:
        bounds = zip((offsets[row] + start).tolist(), length.tolist())
        fragment = pa.array(
            [content[offset : offset + size] for offset, size in bounds], pa.binary()
        )
        columns = {
            "id": ids[row],
            "variant": variants[row],
            "start": start,
            "length": length,
        }
        return _deduplicate_fragments(
            pa.record_batch({**columns, "fragment": fragment})
        )

    def pack_fragments(fragments: pa.RecordBatch, keys: np.ndarray) -> Columns:
        position_keys = fragments["id"].to_numpy() + fragments["start"].to_numpy()
        keys = np.where(fragments["fragment"].is_null(), position_keys, keys)
        return pack_by_shard(keys, shards, _to_column_dict(fragments))

    rows = offsets_to_row_indices(lengths_to_offsets(batch["runs"].value_lengths()))
    starts, lengths, anchors, is_skewed = map(
        np.asarray, batch["runs"].flatten().flatten()
    )
    fragments = extract_fragments(rows, starts, lengths)
    to_split = is_skewed & np.asarray(fragments["fragment"].is_valid())
    yield pack_fragments(fragments.filter(~to_split), anchors[~to_split])

    rows = rows[to_split]
    starts = starts[to_split]
    counts = lengths[to_split] - window + 1
    for chunk in iter_bounded_slices(counts, BATCH_BYTES // window):
        start = concat_ranges(starts[chunk], counts[chunk])
        windows = extract_fragments(
            np.repeat(rows[chunk], counts[chunk]), start, np.full(len(start), window)
        )
        window_data, bounds = text_to_ragged(windows["fragment"])
        yield pack_fragments(
            windows,
            hash_spans(window_data, bounds[:-1], np.diff(bounds)).view(np.int64),
        )


def _deduplicate_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Mark exact duplicates of an earlier fragment by setting their content to null.

    This prevents a passage with millions of copies from overloading one shard.
    """
    sort_keys = [fragments[name].to_numpy() for name in ("start", "variant", "id")]
    order = np.lexsort(sort_keys)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(run_start_mask(*(column[order] for column in sort_keys)))
    content_ids = fragments["fragment"].dictionary_encode().indices.to_numpy()
    min_rank = np.full(len(rank), len(rank))
    np.minimum.at(min_rank, content_ids, rank)
    content = pc.if_else(rank == min_rank[content_ids], fragments["fragment"], None)
    return fragments.drop_columns("fragment").append_column("fragment", content)


def _find_shard_repeats(window: int, fragments: pa.RecordBatch) -> Columns:
    """Find a shard's duplicate spans, adding each distinct fragment to the suffix array once."""
    known_duplicates = fragments.filter(fragments["fragment"].is_null())
    fragments = pa.concat_batches(
        [known_duplicates, _deduplicate_fragments(fragments.drop_null())]
    )
    duplicates = fragments.filter(fragments["fragment"].is_null()).drop_columns(
        "fragment"
    )
    sort_keys = ["id", "variant", "start"]
    fragments = fragments.drop_null().sort_by(
        [(name, "ascending") for name in sort_keys]
    )
    fragments = fragments.filter(
        run_start_mask(*(fragments[name].to_numpy() for name in sort_keys))
    )

    text, offsets = text_to_ragged(fragments["fragment"])
    suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    repeats = find_repeated_suffixes(text, suffixes, window)
    run_starts = np.flatnonzero(run_start_mask(repeats - np.arange(len(repeats))))
    fragment_idx = np.searchsorted(offsets, repeats[run_starts], "right") - 1
    spans = {
        "id": fragments["id"].take(fragment_idx),
        "variant": fragments["variant"].take(fragment_idx),
        "start": fragments["start"].to_numpy()[fragment_idx]
        + repeats[run_starts]
        - offsets[fragment_idx],
        "length": np.diff(run_starts, append=len(repeats)) + window - 1,
    }
    return _to_column_dict(
        pa.concat_batches(
            [duplicates, pa.record_batch(spans, schema=duplicates.schema)]
        )
    )


def _remove_spans(whole_characters: bool, documents: pa.StructArray) -> Columns:
    """Merge each document's overlapping spans and remove those byte ranges from its text."""
    texts, raw_spans = documents.flatten()
    data, offsets = text_to_ragged(texts)
    row = offsets_to_row_indices(
        lengths_to_offsets(raw_spans.value_lengths().fill_null(0))
    )
    start, length = map(np.asarray, raw_spans.flatten().flatten())
    start = offsets[row] + start
    end = start + length
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            start = start - is_continuation[start]
            end = end + is_continuation[end]

    order = np.argsort(start)
    row = row[order]
    start = start[order]
    max_end = np.maximum.accumulate(end[order])
    is_span_start = run_start_mask(row) | (start > np.roll(max_end, 1))
    row = row[is_span_start]
    start = start[is_span_start]
    end = max_end[np.roll(is_span_start, -1)]

    bounds = np.concatenate([[0], np.column_stack([start, end]).ravel(), [len(data)]])
    retained_bytes = data[
        np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    ]
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    retained_offsets = offsets - lengths_to_offsets(row_sums(end - start, span_offsets))
    spans = pa.StructArray.from_arrays(
        [start - offsets[row], end - start], ["start", "length"]
    )
    buffers = [None, pa.py_buffer(retained_offsets), pa.py_buffer(retained_bytes)]
    return {
        "spans": ragged_to_list(spans, span_offsets),
        "kept": pa.Array.from_buffers(pa.large_binary(), len(texts), buffers),
    }


def _to_column_dict(records: pa.RecordBatch) -> Columns:
    return dict(zip(records.column_names, records.columns))
