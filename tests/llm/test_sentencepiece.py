"""Parity tests for the converted tokenizer against the sentencepiece library."""

import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from riskloom.llm.jobs import encode_sentencepiece_documents
from riskloom.llm.sentencepiece_codec import decode_ids, encode_texts
from riskloom.llm.sentencepiece_model import ModelType, PieceType, SentencePieceModel
from riskloom.llm.vocabularies import SENTENCEPIECE_FILE, resolve_tokenizer_path
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, query_duckdb_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_strings,
    generate_text,
)


def encode_protobuf_field(field_number, payload):
    size = len(payload)
    encoded = bytes([field_number << 3 | 2])
    while size > 0x7F:
        size, encoded = size >> 7, encoded + bytes([size & 0x7F | 0x80])
    return encoded + bytes([size]) + payload


def write_sentencepiece_model(
    output_dir, vocabulary, model_type, byte_fallback, normalizer_spec=b""
):
    """Write a synthetic model with decreasing piece scores and return its path."""
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("</s>", PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, PieceType.NORMAL) for text in vocabulary]
    content = b""
    for n, (text, piece_type) in enumerate(pieces):
        score_and_type = struct.pack(
            "<BfBB",
            0x15,
            -(n**0.5) * (piece_type is PieceType.NORMAL),
            0x18,
            piece_type,
        )
        content += encode_protobuf_field(
            1, encode_protobuf_field(1, text.encode()) + score_and_type
        )
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, byte_fallback])
    (output_dir / "made_up.model").write_bytes(
        content
        + encode_protobuf_field(2, trainer_spec)
        + encode_protobuf_field(3, normalizer_spec)
    )
    return f"{output_dir}/made_up.model"


def assert_parity(spark, path, rows):
    reference = SentencePieceProcessor(model_file=path)
    encoded_df = encode_texts(documents(spark, rows, "ids", "decoded"), path, threads=2)
    actual_rows = decode_ids(encoded_df, path).collect()
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        ids = reference.encode(row.text or "")
        assert (row.ids, row.decoded, row.parity) == (
            ids,
            reference.decode(ids),
            True,
        ), row.text


def test_handles_edge_case_long_and_duplicate_rows(spark):
    alphabet = [" "] * 6 + list("abé▁\n1漢🙂") + ["the", "</s>", " " * 14]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(1, 2000, alphabet),
        *("a" + " " * n + "b" for n in range(70)),
    ]
    rows = [
        *enumerate(texts),
        (None, "twice"),
        (None, "twice"),
        (-1, generate_text(1, 60_000)),
    ]
    assert_parity(spark, resolve_tokenizer_path(SENTENCEPIECE_FILE), rows)
    assert_parity(spark, resolve_tokenizer_path(SENTENCEPIECE_FILE), [(1, None)])
    assert_parity(spark, resolve_tokenizer_path(SENTENCEPIECE_FILE), [])


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_with_character_map_matches_reference(
    spark, tmp_path, byte_fallback
):
    pieces = ["▁the", "▁ab", "abc", "bc", "▁", "he", *"abcefhit<>/s"]
    normalizer_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    ).serialized_normalizer_spec()
    path = write_sentencepiece_model(
        tmp_path, pieces, ModelType.UNIGRAM, byte_fallback, normalizer_spec
    )
    texts = generate_random_strings(
        2, 500, [" ", " ", "\t", "the", "abc", "b", "c", "ﬁ", "Ａ", "漢", "</s>"]
    )
    assert_parity(spark, path, list(enumerate(texts)))


def test_parity_mismatch_is_flagged_only_on_affected_rows(spark, tmp_path):
    # SentencePiece can form "xy" even though "x" and "y" are out of vocabulary; a merge list cannot.
    path = write_sentencepiece_model(
        tmp_path, ["xy", "▁a", "▁", "a"], ModelType.BPE, byte_fallback=True
    )
    docs_df = documents(spark, [(1, "a aa"), (2, "a xy"), (3, "aaa")]).coalesce(1)
    parity_df = encode_texts(docs_df, path).select("doc_id", "parity")
    assert_same_rows(parity_df, [(1, True), (2, False), (3, True)])


def test_decode_skips_invalid_and_control_ids(spark):
    path = resolve_tokenizer_path(SENTENCEPIECE_FILE)
    (hello_id,) = SentencePieceProcessor(model_file=path).encode("Hello")
    cases = [(None, ""), ([], ""), ([1, -5, hello_id, None, 10**6, 2], "Hello")]
    cases.append(([3 + 0xFF], "\ufffd"))
    rows = decode_ids(
        create_small_df(spark, cases, "ids array<int>, wanted string"), path
    ).collect()
    assert [row.decoded for row in rows] == [row.wanted for row in rows]


def test_job_encodes_every_document(spark, supplied):
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_FILE)
    )
    texts = dict(query_duckdb_rows(supplied, "SELECT doc_id, text FROM documents"))
    actual_rows = encode_sentencepiece_documents(spark, supplied).collect()
    assert {row.doc_id: row.ids for row in actual_rows} == {
        n: reference.encode(texts[n]) for n in texts
    }
    assert all(row.parity and row.round_trip for row in actual_rows)


def test_rejects_truncated_model_file():
    with pytest.raises(ValueError, match="Not a SentencePiece model"):
        SentencePieceModel.parse(
            Path(resolve_tokenizer_path(SENTENCEPIECE_FILE)).read_bytes()[:-3]
        )
