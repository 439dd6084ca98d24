"""Tests for token counting against a reference WordPiece tokenizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from riskloom.llm.jobs import count_document_tokens
from riskloom.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    resolve_tokenizer_path,
)
from riskloom.llm.wordpiece import LongestMatchAutomaton, count_tokens, read_vocabulary
from tests.helpers import assert_same_rows, query_duckdb_rows, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

PIECES = st.tuples(
    st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
).map("".join)


def build_reference_tokenizer(vocabulary):
    ids = {piece: n for n, piece in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(models.WordPiece(ids, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def expected_counts(vocabulary, rows):
    encodings = build_reference_tokenizer(vocabulary).encode_batch(
        [text or "" for _, text in rows]
    )
    return [
        (row[0], len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for row, encoding in zip(rows, encodings)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sets(PIECES, min_size=6, max_size=25),
    st.lists(st.text("abc", min_size=1), max_size=20),
)
def test_automaton_count_matches_greedy_tokenization(vocabulary, words):
    automaton = LongestMatchAutomaton(vocabulary)
    tokenizer = build_reference_tokenizer(vocabulary)
    for word in words:
        ids = tokenizer.encode(word).ids
        assert automaton.count(word) == (0 if ids == [0] else len(ids))


def test_handles_edge_case_long_and_duplicate_rows(spark):
    vocabulary = read_vocabulary(resolve_tokenizer_path(SENTENCEPIECE_FILE))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (99, generate_text(1, 100_000)),
    ]
    result_df = count_tokens(documents(spark, rows, "n_tokens"), vocabulary)
    counts_df = result_df.select("doc_id", "n_words", "n_tokens", "n_unknown")
    assert_same_rows(counts_df, expected_counts(vocabulary, rows))
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_job_counts_tokens_for_every_document_in_one_pass(spark, supplied):
    rows = query_duckdb_rows(supplied, "SELECT doc_id, text FROM documents")
    counts_df = count_document_tokens(spark, supplied)
    plan = get_physical_plan(counts_df)
    assert "Exchange" not in plan and plan.count("count_pieces(") == 1
    assert_same_rows(
        counts_df,
        expected_counts(
            read_vocabulary(resolve_tokenizer_path(SENTENCEPIECE_FILE)), rows
        ),
    )


def test_reads_wordpiece_vocabulary_files_and_rejects_byte_bpe(tmp_path):
    (tmp_path / "vocab.txt").write_text("[UNK]\nun\n##able\n")
    build_reference_tokenizer(["un", "##able"]).save(f"{tmp_path}/tokenizer.json")
    for name in ("vocab.txt", "tokenizer.json"):
        assert read_vocabulary(f"{tmp_path}/{name}") == ["[UNK]", "un", "##able"]
    with pytest.raises(ValueError, match="not word pieces"):
        read_vocabulary(resolve_tokenizer_path(BYTE_BPE_FILE))
