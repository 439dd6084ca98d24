"""Tests for exact deduplication against a dict-based reference, and for incremental indexing."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, octet_length

from riskloom.llm import exact_dedup
from riskloom.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from riskloom.llm.expected import EXACT_DUPLICATES_SQL
from riskloom.llm.hash_directory import Directory
from riskloom.llm.jobs import report_exact_duplicates
from tests.helpers import assert_same_rows, assert_same_table, query_duckdb
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, "Same Text", "sAME tEXT", "Émile", "émile", "ÉMILE"]),
    *[(50, "twice")] * 2,
    (50, "same id, other text"),
    (51, "Same id, other text"),
    (None, "a"),
    *[(None, "only without id")] * 2,
    (60, "long " * 200_000 + "a"),
    (61, "long " * 200_000 + "b"),
    (62, "LONG " * 200_000 + "A"),
]


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((n for n in ids if n is not None), default=None)
        yield from (
            (n, keep_id, len(ids), n == keep_id, hashlib.sha256(text).hexdigest())
            for n in ids
        )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    docs_df = documents(
        spark, EDGE_CASE_ROWS, "key", "bucket", "keep_id", "kept", "row"
    )
    assert_same_rows(find_exact_duplicates(docs_df), expected_groups(EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {
        (row[1], row[1], 1, True, row[4]) for row in expected_groups(EDGE_CASE_ROWS)
    }
    assert_same_rows(expected_groups(row[:2] for row in deduped_df.collect()), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, supplied):
    assert_same_table(
        report_exact_duplicates(spark, supplied),
        query_duckdb(supplied, EXACT_DUPLICATES_SQL),
    )


def test_directory_doubles_only_when_splitting_bucket_at_global_depth():
    directory = Directory().split(
        lambda bucket: bucket in (0b1, 0b11, 0b110), max_depth=8
    )
    assert directory.slots == (0b10,) * 4 + (0b1100, 0b1101, 0b111, 0b111)
    assert directory.split(lambda bucket: bucket == 0b10, max_depth=8).depth == 3
    assert Directory().split(lambda bucket: True, max_depth=2).slots == (4, 5, 6, 7)


def test_incremental_insert_rewrites_only_affected_buckets(spark, tmp_path):
    first_batch = [
        (n, "copy" if n % 3 == 0 else generate_text(n, 10)) for n in range(600)
    ] + [(600, "É")]
    index = TextIndex(spark, str(tmp_path), bucket_bytes=8000)
    assert_same_rows(
        index.insert(documents(spark, first_batch)), expected_groups(first_batch)
    )
    assert index.directory.depth >= 3
    sizes_df = (
        index.entries().groupBy(input_file_name()).agg(F.sum(octet_length("text")))
    )
    assert all(size <= 8000 for _, size in sizes_df.collect())

    second_batch = [(700, "COPY"), (701, "é")]
    reopened = TextIndex(spark, str(tmp_path), bucket_bytes=4000)
    expected = [
        row for row in expected_groups(first_batch + second_batch) if row[0] >= 700
    ]
    assert_same_rows(reopened.insert(documents(spark, second_batch)), expected)
    assert 1 <= len(index.files.items() - reopened.files.items()) <= 2
    assert len(reopened.files) > len(index.files)
    assert reopened.entries().agg(F.sum("group_size")).first()[0] == len(
        first_batch + second_batch
    )
    chained_df = (
        reopened.entries().filter("chain_length > 1").select("text", "chain_place")
    )
    assert_same_rows(chained_df, [("É", 1), ("é", 2)])


def test_failed_insert_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise RuntimeError("stopped")

    rows = [(1, "a"), (2, "A")]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(exact_dedup, "write_json", fail_write)
        TextIndex(spark, str(tmp_path)).insert(documents(spark, rows))
    retry_df = TextIndex(spark, str(tmp_path)).insert(documents(spark, rows))
    assert_same_rows(retry_df, expected_groups(rows))
