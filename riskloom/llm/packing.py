"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A 5,000-token document is split into chunks of 2048, 2048, 512, 256, 128 and 8 tokens. Each chunk is
a separate sequence and sequences are bucketed by length, so batches need neither padding nor
cross-document attention masks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from riskloom.functions.names import make_unique_column_name
from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.byte_bpe import load_byte_bpe
from riskloom.llm.tasks import Columns, map_batches
from riskloom.llm.vocabularies import broadcast_file
from riskloom.operators.ordering import with_row_number
from riskloom.storage import materialize, write_table

MAX_TOKENS = 2048

_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, bucket int, ids binary"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = MAX_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split into power-of-two chunks, longest first.

    Returns one row per chunk with `doc_id`, `start`, `length`, `doc_tokens`, `bucket` (log2 of the
    length) and `ids` (packed as little-endian unsigned 32-bit integers).

    A null or empty text produces one chunk containing only `end_id`. Rows are chunked
    independently, even if their ids are null or duplicated. Other columns are ignored. Empty input
    produces an empty result.
    """
    if max_tokens < 1 or max_tokens.bit_count() != 1:
        raise ValueError(
            f"The longest sequence must be a power of two, not {max_tokens}"
        )
    tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)
    buckets = np.arange(max_tokens.bit_length())[::-1]

    def chunk_documents(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = load_byte_bpe(tokenizer.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = doc_lengths[:, None] >> buckets
        chunk_counts[:, 1:] &= 1
        row_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
        bucket = np.repeat(np.tile(buckets, len(doc_lengths)), chunk_counts.ravel())
        chunk_offsets = lengths_to_offsets(1 << bucket)
        buffers = [None, pa.py_buffer(chunk_offsets * ids.itemsize), pa.py_buffer(ids)]
        yield {
            "doc_id": batch["doc_id"].take(row_idx),
            "start": chunk_offsets[:-1] - lengths_to_offsets(doc_lengths)[row_idx],
            "length": 1 << bucket,
            "doc_tokens": doc_lengths[row_idx],
            "bucket": bucket,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(row_idx), buffers),
        }

    texts = docs.select(col(id_column).cast("bigint"), text_column).toDF(
        "doc_id", "text"
    )
    return map_batches(texts, chunk_documents, _CHUNK_SCHEMA)


def assign_sequence_ids(chunks: DataFrame) -> DataFrame:
    """Assign each chunk a zero-based sequence id, keeping equal-length chunks contiguous.

    Adds `sequence_id`, ordered by bucket, document and start regardless of partitioning, and
    `offset`, which is always 0. Tied chunks get consecutive ids. Existing columns with these names
    are replaced, and all others are preserved.

    Only the chunk keys are sorted, using multiple tasks per bucket. Token ids are shuffled once, by
    hash, to avoid the skew of concentrating the longest chunks in a few tasks.
    """
    join_key = make_unique_column_name("piece", chunks)
    unassigned = chunks.drop("sequence_id", "offset")
    keyed_chunks = materialize(
        unassigned.withColumn(join_key, monotonically_increasing_id())
    )
    sort_keys = ["bucket", "doc_id", "start", join_key]
    assignments = with_row_number(keyed_chunks.select(sort_keys), sort_keys).select(
        join_key,
        (col("row_no") - 1).alias("sequence_id"),
        lit(0).cast("bigint").alias("offset"),
    )
    return keyed_chunks.join(assignments, join_key).drop(join_key)


def write_buckets(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences as Parquet partitioned by length, so a trainer can batch per partition."""
    return write_table(sequences, path, ["length"])
