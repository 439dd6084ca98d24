"""Tests for substring deduplication against brute force, and suffix sorting against `sorted`."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest

from riskloom.llm.jobs import report_repeated_passages
from riskloom.llm.substring_dedup import find_repeats, remove_repeats
from riskloom.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.helpers import assert_same_rows, query_duckdb_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def expected_dedup_results(rows, window):
    """Return the expected (doc_id, byte count, removed spans, remaining bytes) for each row."""
    seen, results_by_id = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = True
            seen.add(data[start : start + window])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        ]
        remaining = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results_by_id[doc_id] = (
            doc_id,
            len(data),
            [(run[0], len(run)) for run in runs],
            remaining,
        )
    return [results_by_id[doc_id] for doc_id, _ in rows]


def actual_dedup_results(docs_df, **options):
    rows = find_repeats(docs_df, **options).collect()
    return [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("seed", range(12))
def test_buckets_form_suffix_array_for_repetitive_text(seed):
    rng = random.Random(seed)
    patterns = [
        bytes(rng.choices(b"\x00a\xff"[: 1 + seed % 3], k=n)) for n in (1, 7, 150)
    ]
    text = b"".join(rng.choice(patterns) * rng.randint(1, 9) for _ in range(1 + seed))
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    buckets = list(sorter.buckets(np.arange(len(text)), size=50))
    assert max(map(len, buckets)) <= 50
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    passage = generate_text(1, 100)
    long_text = generate_text(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"<{passage[:99]}>",
        f"<{passage[200:300]}>",
        passage[:60],
    ]
    texts += [
        passage[60:130],
        long_text + long_text[5000:5200],
        long_text[-300:],
        "abc" * 400,
        "é" * 120,
    ]
    rows = [
        *enumerate(texts, start=-3),
        *[(50, generate_text(3, 50) + passage)] * 2,
        (None, passage),
    ]
    docs_df = documents(spark, rows, "id", "variant", "kept", "spans")
    assert_same_rows(actual_dedup_results(docs_df), expected_dedup_results(rows, 100))


@pytest.mark.parametrize("window, shard_bytes", [(8, 4000), (30, 100_000), (100, 4000)])
def test_deduplicates_common_passages_across_small_shards(spark, window, shard_bytes):
    rng = random.Random(window)
    passages = [
        generate_text(n, num_words, 40)
        for n, num_words in enumerate([1, 2, 5, 12, 20, 45])
    ] + ["=" * 130]
    rows = [
        (n, " ".join(rng.choices([*passages, generate_text(-n, 9)], k=6)))
        for n in range(80)
    ]
    actual_rows = actual_dedup_results(
        documents(spark, rows), window=window, shard_bytes=shard_bytes
    )
    assert_same_rows(actual_rows, expected_dedup_results(rows, window))


def test_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text(4, 40)
    other_passage = generate_text(5, 40)
    rows = [
        (1, f"é{passage}é"),
        (2, f"a©{passage}èb"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(
        spark,
        [*rows, (6, f"x{other_passage}"), (6, f"y{other_passage}")],
        "kept",
        "others",
        "id",
    )
    deduped_df = remove_repeats(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual_rows = sorted(
        (row[:2] for row in deduped_df.collect()), key=lambda r: (r[0], len(r[1] or ""))
    )
    assert actual_rows[:4] == [rows[0], (2, "ab"), (4, None), (5, "")]
    assert [len(text) for _, text in actual_rows[4:]] == [1, 1 + len(other_passage)]


def test_empty_input_returns_no_rows(spark):
    assert actual_dedup_results(documents(spark, [])) == []


def test_job_reports_digest_of_remaining_bytes(spark, supplied):
    dedup_results = expected_dedup_results(
        query_duckdb_rows(supplied, "SELECT doc_id, text FROM documents"), 100
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in dedup_results
    ]
    assert_same_rows(report_repeated_passages(spark, supplied), expected)
