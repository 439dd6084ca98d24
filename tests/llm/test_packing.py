"""Tests for sequence packing against reference token IDs from the tokenizers library."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from riskloom.llm.byte_bpe import ByteBpeTokenizer
from riskloom.llm.jobs import build_packing_manifest
from riskloom.llm.packing import assign_sequence_ids, tokenize_and_chunk, write_buckets
from riskloom.llm.vocabularies import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.helpers import assert_same_rows, query_duckdb_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_strings,
    generate_text,
)


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def expected_chunks(rows, max_tokens):
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids, start = [*ids, 1], 0
        while start < len(ids):
            length = min(max_tokens, 1 << (len(ids) - start).bit_length() - 1)
            packed_ids = struct.pack(f"<{length}I", *ids[start : start + length])
            yield doc_id, start, length, len(ids), packed_ids
            start += length


def test_per_word_encoding_matches_full_text_encoding():
    alphabet = (
        [" "] * 12
        + list("ab'sZ09.\n\t\x1c\x85\xa0\u2003éЖ漢😀")
        + ["the", "<|endoftext|>"]
    )
    codepoint_texts = [f" a{chr(n)}b {chr(n)}{chr(n)} 1{chr(n)} " for n in range(0x600)]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(1, 5000, alphabet),
        *codepoint_texts,
    ]
    tokenizer = ByteBpeTokenizer(
        Path(resolve_tokenizer_path(BYTE_BPE_FILE)).read_bytes()
    )
    ids, offsets = tokenizer.encode(pa.array(texts))
    rows = np.split(ids, offsets[1:-1])
    assert [row.tolist() for row in rows] == reference_token_ids(texts)
    assert [tokenizer.decode(row) for row in rows] == [text or "" for text in texts]


def test_handles_edge_case_long_and_duplicate_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    rows.append((99, generate_text(1, 60_000)))
    docs_df = documents(spark, rows, "length", "bucket", "ids")
    sequences_df = assign_sequence_ids(
        tokenize_and_chunk(
            docs_df, resolve_tokenizer_path(BYTE_BPE_FILE), 1, max_tokens=256
        )
    )
    written_rows = (
        write_buckets(sequences_df, f"{tmp_path}/buckets")
        .orderBy("sequence_id")
        .collect()
    )
    chunks = [
        (r.doc_id, r.start, r.length, r.doc_tokens, bytes(r.ids)) for r in written_rows
    ]
    assert_same_rows(chunks, expected_chunks(rows, 256))
    assert [(r.sequence_id, r.offset) for r in written_rows] == [
        (n, 0) for n in range(len(written_rows))
    ]
    assert [r.length for r in written_rows] == sorted(
        1 << r.bucket for r in written_rows
    )
    assert (tmp_path / "buckets" / "length=256").is_dir()


def test_job_checksums_every_chunk(spark, supplied):
    chunks = expected_chunks(
        query_duckdb_rows(supplied, "SELECT doc_id, text FROM documents"), 2048
    )
    columns = "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    manifest_df = build_packing_manifest(spark, supplied).select(*columns)
    assert_same_rows(
        manifest_df, [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    )


def test_sequence_ids_are_independent_of_partitioning_and_output_is_balanced(
    spark, at_scale
):
    docs_df = documents(spark, [(n, generate_text(n, 40 + n)) for n in range(300)])
    chunks_df = tokenize_and_chunk(docs_df, resolve_tokenizer_path(BYTE_BPE_FILE), 1)
    chunks_df = chunks_df.withColumns(
        dict.fromkeys(["piece", "row_no", "sequence_id"], lit("extra"))
    )
    baseline_df, repartitioned_df = (
        assign_sequence_ids(chunks_df.repartition(num_partitions))
        for num_partitions in (1, 5)
    )
    assert_same_rows(baseline_df, repartitioned_df.collect())
    assert baseline_df.select("piece", "row_no").distinct().collect() == [
        ("extra", "extra")
    ]
    tokens_per_partition = dict(
        baseline_df.groupBy(spark_partition_id()).sum("length").collect()
    ).values()
    assert max(tokens_per_partition) < 0.2 * sum(tokens_per_partition)


def test_empty_input_returns_no_sequences(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), resolve_tokenizer_path(BYTE_BPE_FILE), 1
    )
    assert assign_sequence_ids(chunks_df).collect() == []


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(
            documents(spark, []),
            resolve_tokenizer_path(BYTE_BPE_FILE),
            1,
            max_tokens=1000,
        )
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpeTokenizer(Path(resolve_tokenizer_path("word_bpe_49k.json")).read_bytes())
