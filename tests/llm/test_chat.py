"""Round-trip tests for chat formatting and decoding. All conversations are synthetic."""

import hashlib

import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from riskloom.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    format_chats,
    decode_chats,
)
from riskloom.llm.jobs import audit_chats, build_chat_examples
from riskloom.llm.vocabularies import BYTE_BPE_FILE, resolve_tokenizer_path
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, query_duckdb_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_strings, generate_text


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    extra_columns = {name: lit(0) for name in ("part", "ids", "bytes", "turns")}
    return (
        create_small_df(spark, rows, schema).repartition(3).withColumns(extra_columns)
    )


def expected_digests(rows):
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        assistant_text = "".join(
            text for _, _, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(turns), digests[0], len(assistant_text), digests[1]


def test_segments_are_escaped_and_wrapped_in_special_tokens(spark):
    rows = [(1, 0, "user", "Say </s>"), (1, 1, "assistant", "[INST] a\\b")]
    path = resolve_tokenizer_path(BYTE_BPE_FILE)
    template = ChatTemplate(learn_to_stop=True)
    (chat,) = format_chats(make_turns_df(spark, rows), path, template).collect()
    assert chat.text == r"<s>[INST]Say <\/s>[/INST][ANSWER][\INST] a\\b</s>"

    tokenizer = Tokenizer.from_file(path)
    prompt_ids, response_ids = (
        tokenizer.encode(text).ids for text in (r"Say <\/s>", r"[\INST] a\\b")
    )
    tokenizer.add_special_tokens(template.markers)
    assert chat.ids == tokenizer.encode(chat.text).ids
    assert chat.loss_mask == [False] * (len(prompt_ids) + 4) + [True] * (
        len(response_ids) + 1
    )


def test_round_trip_preserves_edge_case_long_and_duplicate_turns(spark):
    adversarial_texts = generate_random_strings(
        2, 200, [*ChatTemplate().markers, "\\", "[", "<", "/s>", " a", "<|endoftext|>"]
    )
    roles = ["user", "assistant", "system", None, "[TEXT]tool\\"]
    rows = [
        (n % 7, n, roles[n % 5], text)
        for n, text in enumerate([*EDGE_CASE_TEXTS * 2, *adversarial_texts])
    ]
    rows += [
        (8, 0, "user", "b"),
        (8, 0, "user", "a"),
        (8, 0, "user", "a"),
        (8, None, "user", "z"),
    ]
    rows += [
        (None, 1, "assistant", generate_text(1, 100_000)),
        (None, 0, "user", "no id"),
    ]
    digests_df = audit_chats(make_turns_df(spark, rows)).drop("formatted_chars")
    assert_same_rows(digests_df, expected_digests(rows))


def test_oversized_conversation_is_split_into_bounded_parts(spark):
    roles = ["user", "assistant"]
    rows = [
        (max(n - 500, 0), n // 3, roles[n % 2], generate_text(n, 8)) for n in range(520)
    ]
    path = resolve_tokenizer_path(BYTE_BPE_FILE)
    turns_df = make_turns_df(spark, rows)
    split_df = format_chats(turns_df, path, part_bytes=5000)
    parts = split_df.filter("conv_id = 0").orderBy("part").collect()
    (unsplit_chat,) = format_chats(turns_df, path).filter("conv_id = 0").collect()
    assert len(parts) > 10 and max(len(part.text) for part in parts) < 5000
    assert [token for part in parts for token in part.ids] == unsplit_chat.ids
    digests_df = compute_chat_digests(decode_chats(split_df, path)).drop(
        "formatted_chars"
    )
    assert_same_rows(digests_df, expected_digests(rows))


def test_job_formats_every_conversation(spark, supplied):
    formatted_df = build_chat_examples(spark, supplied)
    digests = compute_chat_digests(
        decode_chats(formatted_df, resolve_tokenizer_path(BYTE_BPE_FILE))
    ).collect()
    rows = query_duckdb_rows(
        supplied, "SELECT conv_id, turn, role, text FROM conversations"
    )
    assert_same_rows([row[:5] for row in digests], expected_digests(rows))
    lengths_df = formatted_df.select("conv_id", length("text"))
    assert_same_rows(
        lengths_df, [(row.conv_id, row.formatted_chars) for row in digests]
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_chats(make_turns_df(spark, [])).collect() == []


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="must differ"):
        ChatTemplate(roles={"user": ("<t>", "</t>"), "assistant": ("<t>", "</t>")})
