"""Tests for near-duplicate detection against an all-pairs reference, and for its building blocks."""

import random
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import near_dedup, setsketch
from riskloom.llm.arrays import mix64, lengths_to_offsets
from riskloom.llm.components import connected_components
from riskloom.llm.expected import NEAR_DUPLICATES_SQL
from riskloom.llm.jobs import report_near_duplicates
from riskloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from riskloom.llm.shingles import Similarity
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, assert_same_table, query_duckdb
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def sketches(*sets):
    hashes = mix64(np.concatenate([np.array(members, np.uint64) for members in sets]))
    return setsketch.sketch(
        hashes, lengths_to_offsets([len(members) for members in sets]), 256
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def expected_groups(rows, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for (id_a, a), (id_b, b) in combinations(shingles.items(), 2):
        if (
            a
            and labels[id_a] != labels[id_b]
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            low, high = sorted([labels[id_a], labels[id_b]])
            labels = {n: low if label == high else label for n, label in labels.items()}
    return [(n, len(shingles[n]), labels[n], labels[n] == n) for n, _ in rows]


def test_merged_sketches_equal_sketch_of_union():
    a, b, union, empty = sketches(range(3), range(2, 5000), range(5000), [])
    assert (setsketch.merge(a, b) == union).all()
    assert a.all() and not empty.any()


@pytest.mark.parametrize(
    "size, shared, other", [(20, 17, 17), (900, 600, 700), (50, 0, 50)]
)
def test_jaccard_estimate_is_unbiased_and_no_noisier_than_collision_rate(
    size, shared, other
):
    starts = range(0, 600_000, 2000)
    true_jaccard = shared / (size + other - shared)
    left = sketches(*(range(n, n + size) for n in starts))
    right = sketches(
        *(range(n + size - shared, n + size - shared + other) for n in starts)
    )
    estimates = setsketch.estimate_jaccard(
        left, right, size, np.full(len(right), other)
    )
    collision_rates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
    assert collision_rates.std() == pytest.approx(
        (true_jaccard * (1 - true_jaccard) / 256) ** 0.5, abs=0.004
    )
    assert estimates.std() <= collision_rates.std() + 0.001


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 24)
    texts = [
        *EDGE_CASE_TEXTS,
        "A",
        "few words",
        " FEW\twords ",
        "É b",
        "é b",
        long_text,
        apply_random_edits(long_text, 1, 200),
    ]
    texts += [
        long_text[:200_000] + generate_text(3, 20_000),
        short_text,
        short_text.rsplit(" ", 3)[0],
    ]
    texts += [generate_text(4, 24), generate_text(4, 20)]
    rows = [*enumerate(texts), (1, ""), (4, "a")]
    docs_df = documents(
        spark, [*rows, (None, "a")], "id", "component", "kept", "dropped_id"
    )
    expected = [*expected_groups(rows, 85), (None, 1, None, True)]
    assert_same_rows(find_near_duplicates(docs_df, Similarity(85)), expected)
    deduped_df = drop_near_duplicates(docs_df, Similarity(85))
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_finds_all_matches_across_multiple_blocks(spark):
    base_text = generate_text(5, 150)
    texts = [apply_random_edits(base_text, n, n % 6) for n in range(150)]
    texts += [apply_random_edits(texts[n], -n, 1) for n in range(5, 150, 6)]
    texts += [f"{generate_text(6, 60)} {generate_text(n + 10, 20)}" for n in range(60)]
    random.Random(7).shuffle(texts)
    rows = list(enumerate(texts))
    actual_df = find_near_duplicates(
        documents(spark, rows), Similarity(85), block_weight=12_000
    )
    assert_same_rows(actual_df, expected_groups(rows, 85))


def test_shared_boilerplate_causes_no_comparisons_across_blocks(spark, monkeypatch):
    row_counts, original_link = [], near_dedup._link

    def spy_link(df, *args):
        row_counts.append(df.count())
        return original_link(df, *args)

    monkeypatch.setattr(near_dedup, "_link", spy_link)
    rows = [
        (n, f"{generate_text(6, 60)} {generate_text(n + 10, 20)}") for n in range(200)
    ]
    actual_df = find_near_duplicates(documents(spark, rows), block_weight=12_000)
    assert actual_df.filter("kept").count() == 200
    assert row_counts[0] > 0 and row_counts[1] == 0


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, supplied):
    assert_same_table(
        report_near_duplicates(spark, supplied),
        query_duckdb(supplied, NEAR_DUPLICATES_SQL),
    )


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(8).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), (500, 501), (501, 500), (600, 600)]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(components_df, [(n, 0) for n in range(1, 100)] + [(501, 500)])
