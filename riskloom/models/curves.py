"""Exact AUC of a model after each boosting iteration.

Every row has one margin per tree. Margins are shuffled as sorted arrays split into range buckets,
rather than as individual rows. Pairs are counted within and then across buckets, as in `roc_auc`.

UDFs are nested functions so that executors do not need this package installed.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from riskloom.operators.ordering import RANGE_BUCKET_COL
from riskloom.operators.roc import auc_from_buckets
from riskloom.sources.schemas import APPLICANT_ID, TARGET

# Approximate sample size for the quantiles used as bucket boundaries. Does not affect the result.
_QUANTILE_SAMPLE_ROWS = 4096
# A task buffers about this many margins before sorting them and counting each distinct value.
_GATHERED_MARGINS = 8_000_000

_GROUP_KEYS = ("held_out", "tree", RANGE_BUCKET_COL)
_KEY_SCHEMA = f"held_out boolean, tree bigint, {RANGE_BUCKET_COL} bigint"
_COUNTS_SCHEMA = f"{_KEY_SCHEMA}, label bigint, margins binary, counts binary"
_WINS_SCHEMA = f"{_KEY_SCHEMA}, positives bigint, negatives bigint, wins double"

MarginFunction = Callable[[pa.Array], Iterator[tuple[int, np.ndarray]]]


def quantile_sample_flag(rows: int) -> Column:
    """Build the `guide` flag that samples rows for bucket boundaries, given the total row count."""
    step = max(1, rows // _QUANTILE_SAMPLE_ROWS)
    return (pmod(xxhash64(APPLICANT_ID), lit(step)) == 0).alias("guide")


def compute_auc_per_tree(
    leaves_df: DataFrame, leaf_values: Sequence[Sequence[float]], tree_range: range
) -> DataFrame:
    """Compute `auc` per `held_out` value after each `tree` in the zero-based `tree_range`.

    `leaves_df` has the label, `held_out`, `leaves` and the `quantile_sample_flag` column.
    `leaf_values` holds each leaf's contribution to the margin. A bucket holds about as many
    margins as a partition of `leaves_df` has rows.
    """
    margins = _make_cumulative_margin_fn(leaf_values, tree_range)
    counts = _count_per_margin(
        leaves_df, margins, _compute_slice_boundaries(leaves_df, margins)
    )
    return auc_from_buckets(_count_concordant_pairs(counts), ["held_out", "tree"])


def _make_cumulative_margin_fn(
    leaf_values: Sequence[Sequence[float]], tree_range: range
) -> MarginFunction:
    values_by_tree = [np.array(values) for values in leaf_values[: tree_range.stop]]

    def iter_margins(leaves: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        leaf_indices = leaves.flatten().to_numpy().reshape(len(leaves), -1)
        margin = np.zeros(len(leaves))
        for tree, values in enumerate(values_by_tree):
            margin = margin + values[leaf_indices[:, tree]]
            if tree in tree_range:
                yield tree, margin

    return iter_margins


def _compute_slice_boundaries(
    leaves_df: DataFrame, margins: MarginFunction
) -> dict[int, np.ndarray]:
    sample = (
        leaves_df.filter("guide")
        .select("leaves")
        .limit(2 * _QUANTILE_SAMPLE_ROWS)
        .toArrow()
    )
    if not sample.num_rows:
        return {}
    quantiles = np.linspace(0, 1, leaves_df.rdd.getNumPartitions() + 1)[1:-1]
    leaves = sample["leaves"].combine_chunks()
    return {
        tree: np.unique(np.quantile(margin, quantiles))
        for tree, margin in margins(leaves)
    }


def _count_per_margin(
    leaves_df: DataFrame, margins: MarginFunction, boundaries: Mapping[int, np.ndarray]
) -> DataFrame:
    """Compute partial counts of each distinct margin by `held_out`, tree, bucket and label.

    Adjacent sorted margins are close in value. Their bit patterns are delta-encoded and then
    byte-transposed (all first bytes, then all second bytes, etc.) to improve shuffle compression.
    """

    def transpose_bytes(values: np.ndarray) -> bytes:
        return values.view(np.uint8).reshape(len(values), -1).T.tobytes()

    def encode_buckets(
        held_out: bool, label: int, tree: int, margin: np.ndarray
    ) -> Iterator[dict]:
        distinct, counts = np.unique(margin, return_counts=True)
        edges = [0, *np.searchsorted(distinct, boundaries.get(tree, [])), len(distinct)]
        for bucket_id, (start, stop) in enumerate(zip(edges, edges[1:])):
            if start < stop:
                encoded = {
                    "margins": transpose_bytes(
                        np.diff(distinct[start:stop].view(np.int64), prepend=0)
                    ),
                    "counts": transpose_bytes(counts[start:stop].astype(np.int32)),
                }
                yield dict(
                    zip(_GROUP_KEYS, (held_out, tree, bucket_id)), label=label
                ) | encoded

    def flush_buffer(buffer: dict[tuple, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        while buffer:
            key, chunks = buffer.popitem()
            if records := list(encode_buckets(*key, np.concatenate(chunks))):
                yield pa.RecordBatch.from_pylist(records)

    def count_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = defaultdict(list), 0
        for batch in filter(len, batches):
            held_out_flags, labels = (
                batch[c].to_numpy(zero_copy_only=False) for c in ("held_out", TARGET)
            )
            groups = {
                (held_out, label): np.flatnonzero(
                    (held_out_flags == held_out) & (labels == label)
                )
                for held_out, label in product((False, True), (0, 1))
            }
            for tree, margin in margins(batch["leaves"]):
                buffer_size += len(margin)
                for (held_out, label), row_indices in groups.items():
                    buffer[held_out, label, tree].append(margin[row_indices])
            if buffer_size >= _GATHERED_MARGINS:
                yield from flush_buffer(buffer)
                buffer_size = 0
        yield from flush_buffer(buffer)

    return leaves_df.drop("guide").mapInArrow(count_margins, _COUNTS_SCHEMA)


def _count_concordant_pairs(counts: DataFrame) -> DataFrame:
    """Count positives, negatives and concordant pairs per bucket. Ties count as half a pair."""

    def untranspose_bytes(blob: bytes, dtype: type) -> np.ndarray:
        byte_planes = np.frombuffer(blob, np.uint8).reshape(
            np.dtype(dtype).itemsize, -1
        )
        return byte_planes.T.ravel().view(dtype)

    def decode_bucket(bucket: pa.Table, label: int) -> tuple[np.ndarray, np.ndarray]:
        label_rows = bucket.filter(bucket["label"].to_numpy() == label)
        margin_bytes = b"".join(
            untranspose_bytes(blob, np.int64).cumsum()
            for blob in label_rows["margins"].to_pylist()
        )
        count_bytes = b"".join(
            untranspose_bytes(blob, np.int32)
            for blob in label_rows["counts"].to_pylist()
        )
        return np.frombuffer(margin_bytes, np.float64), np.frombuffer(
            count_bytes, np.int32
        )

    def count_pairs(bucket: pa.Table) -> pa.Table:
        (pos_margins, pos_counts), (neg_margins, neg_counts) = decode_bucket(
            bucket, 1
        ), decode_bucket(bucket, 0)
        order = np.argsort(pos_margins)
        pos_sorted = pos_margins[order]
        pos_above = pos_counts.sum() - np.append(0, pos_counts[order].cumsum())
        doubled_pairs = sum(
            pos_above[np.searchsorted(pos_sorted, neg_margins, side)]
            for side in ("left", "right")
        )
        totals = {
            "positives": int(pos_counts.sum()),
            "negatives": int(neg_counts.sum()),
            "wins": float((doubled_pairs / 2 * neg_counts).sum()),
        }
        return pa.Table.from_pylist(
            [{key: bucket[key][0].as_py() for key in _GROUP_KEYS} | totals]
        )

    return counts.groupBy(*_GROUP_KEYS).applyInArrow(count_pairs, _WINS_SCHEMA)
