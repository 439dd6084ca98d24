"""Toxicity scoring as expected severity, using ordinal regression on bag-of-words features.

Terms are words and their byte prefixes (stems), which generalize to unseen inflections. Features
are capped term counts rather than relative frequencies, so a long text does not dilute a slur. Long
texts do match more terms by chance, so one extra feature per doubling of length controls for this.
Coefficients are sign-constrained: terms can only increase severity and length can only decrease it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, octet_length, xxhash64

from riskloom.functions.names import make_unique_column_name
from riskloom.llm.arrays import (
    RaggedArray,
    ragged_to_list,
    distinct_per_row,
    list_to_ragged,
    lengths_to_offsets,
    sliding_byte_view,
    concat_ranges,
    text_to_ragged,
)
from riskloom.llm.ordinal import OrdinalModel, fit_ordinal
from riskloom.llm.tasks import (
    Columns,
    map_batches,
    map_shards,
    packed_shard_schema,
    pack_by_shard,
    shard_count,
    with_computed_columns,
)
from riskloom.llm.words import hash_spans, find_word_spans
from riskloom.storage import checkpointed, read_json, write_json

MAX_EXAMPLES = 200_000
MAX_TERMS = 2048
L1_PENALTY = 0.1
STEM_BYTES = range(4, 9)
SATURATING_COUNT = 4

# Texts with fewer terms share one length bucket, so scoring an empty text does not extrapolate.
_NUM_LENGTH_TERMS = 32
_MAX_LENGTH_DOUBLINGS = 32
_TEXT_BYTES_PER_SHARD = 16 << 20
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_SCORE_SCHEMA = "severity double, p_toxic double, grade int"


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term ids and an ordinal regression on their counts and the text length."""

    terms: np.ndarray
    regression: OrdinalModel

    def score(self, texts: pa.Array) -> Columns:
        """Return the expected grade, the probability of a grade above 0, and the median grade."""
        probabilities = self.regression.probabilities(*_features(texts, self.terms))
        grades = self.regression.grades
        return {
            "severity": probabilities @ grades,
            "p_toxic": probabilities @ (grades > 0),
            "grade": grades[(probabilities.cumsum(axis=1) < 0.5).sum(axis=1)],
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        arrays = {"terms": self.terms, **vars(self.regression)}
        write_json(
            spark, {name: values.tolist() for name, values in arrays.items()}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model."""
        payload = read_json(spark, path)
        terms = np.array(payload.pop("terms"), np.int64)
        return cls(
            terms, OrdinalModel(**{name: np.array(v) for name, v in payload.items()})
        )


def fit_toxicity(
    docs: DataFrame,
    grades: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    l1: float = L1_PENALTY,
) -> ToxicityModel:
    """Fit a model on `grades`, a table of document ids and an integer `grade` (0 is non-toxic).

    At most `max_examples` labelled documents are sampled by id hash. Spark counts all their terms
    and selects the `max_terms` most strongly associated with high grades; only the counts of those
    terms are collected to the driver for fitting.

    Labels with a null id or grade, or with no matching document, are ignored. Duplicate labels
    resolve to the highest grade. With no labels, the model scores every text as non-toxic.
    """
    texts_df = docs.select(id_column, text_column).toDF("id", "text")
    labels_df = (
        grades.select(id_column, col("grade").cast("int")).toDF("id", "grade").dropna()
    )
    labels_df = (
        labels_df.groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .join(texts_df, "id", "left_semi")
    )
    sample_df = checkpointed(
        labels_df.orderBy(xxhash64("id"), "id").limit(max_examples)
    )
    examples_df = texts_df.join(broadcast(sample_df), "id").drop("id")
    terms = _select_predictive_terms(examples_df, max_terms)

    def extract_features(texts: pa.Array) -> Columns:
        return {"terms": ragged_to_list(*_features(texts, terms))}

    features_df = with_computed_columns(
        examples_df, col("text"), extract_features, "terms array<int>"
    )
    counts_df = checkpointed(features_df.groupBy("terms", "grade").count()).orderBy(
        "terms", "grade"
    )
    table = counts_df.toArrow()
    labels, weights = (table[name].to_numpy() for name in ("grade", "count"))
    signs = np.repeat([1, -1], [len(terms), _MAX_LENGTH_DOUBLINGS])
    regression = fit_ordinal(
        *list_to_ragged(table["terms"]), labels, weights, len(signs), l1, signs
    )
    return ToxicityModel(terms, regression)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add `severity` (the expected grade), `p_toxic` and `grade` (the median), without a shuffle.

    Texts are not truncated. A null or empty text scores like any short text with no model terms.
    Rows are scored independently, so duplicates and empty inputs need no special handling. Existing
    columns are preserved unless they share a name with an output column.
    """
    return with_computed_columns(docs, col(text_column), model.score, _SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    max_p_toxic: float = 0.5,
) -> DataFrame:
    """Keep rows whose toxicity probability is at most `max_p_toxic`, preserving the schema."""
    score_column = make_unique_column_name("p_toxic", docs)

    def score_batch(texts: pa.Array) -> Columns:
        return {score_column: model.score(texts)["p_toxic"]}

    scored_df = with_computed_columns(
        docs, col(text_column), score_batch, f"{score_column} double"
    )
    return scored_df.filter(col(score_column) <= max_p_toxic).drop(score_column)


def _select_predictive_terms(examples_df: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms whose mean grade is the most standard errors above the overall mean."""
    mean_grade, text_bytes = examples_df.agg(
        avg("grade"), F.sum(octet_length("text"))
    ).first()
    num_shards = shard_count(
        examples_df.sparkSession, text_bytes, _TEXT_BYTES_PER_SHARD
    )

    def count_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
        terms, offsets = distinct_per_row(
            *_extract_terms(batch["text"]), SATURATING_COUNT
        )
        grades = np.repeat(batch["grade"].to_numpy(), np.diff(offsets))
        totals = _aggregate_by_term(terms, None, grades)
        yield pack_by_shard(totals["term"], num_shards, totals)

    def rank_terms(batch: pa.RecordBatch) -> Columns:
        terms, counts, grade_sums = _aggregate_by_term(
            *map(np.asarray, batch.columns)
        ).values()
        scores = (grade_sums - counts * mean_grade) / np.sqrt(counts)
        top_indices = np.argsort(-scores, kind="stable")[:max_terms]
        return {"term": terms[top_indices], "excess": scores[top_indices]}

    counts_df = map_batches(
        examples_df,
        count_terms,
        packed_shard_schema("term bigint, uses int, grades int"),
    )
    ranked_df = map_shards(
        counts_df, num_shards, rank_terms, "term bigint, excess double"
    )
    top_rows = ranked_df.orderBy(desc("excess"), "term").limit(max_terms).collect()
    return np.sort(np.array([row.term for row in top_rows], np.int64))


def _aggregate_by_term(
    terms: np.ndarray, counts: np.ndarray | None, grades: np.ndarray
) -> Columns:
    unique_terms, inverse = np.unique(terms, return_inverse=True)
    counts, grades = (
        np.bincount(inverse, values).astype(np.int32) for values in (counts, grades)
    )
    return {"term": unique_terms, "uses": counts, "grades": grades}


def _features(texts: pa.Array, terms: np.ndarray) -> RaggedArray:
    """Encode each text as indices into `terms`, repeated per occurrence up to `SATURATING_COUNT`.

    Indices from `len(terms)` onward are length features, one per doubling of the text's length.
    """
    text_terms, offsets = _extract_terms(texts)
    doublings = np.frexp(np.diff(offsets) // _NUM_LENGTH_TERMS)[1].astype(np.int64)
    matches = pc.index_in(text_terms, pa.array(terms))
    offsets = np.searchsorted(np.flatnonzero(matches.is_valid()), offsets)
    term_indices, offsets = distinct_per_row(
        matches.drop_null().to_numpy(), offsets, SATURATING_COUNT
    )
    length_indices = len(terms) + concat_ranges(0, doublings)
    row_ends = np.repeat(offsets[1:], doublings)
    return np.insert(
        term_indices, row_ends, length_indices
    ), offsets + lengths_to_offsets(doublings)


def _extract_terms(texts: pa.Array) -> RaggedArray:
    """Return a term id for every lowercased word and each of its stems.

    Words are split on whitespace and on ASCII, Latin-1 or typographic punctuation.
    """
    data, offsets = text_to_ragged(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    latin1_punct = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero((data & 0xFE) == 0xE2)
    three_byte_punct = three_byte_starts[data[three_byte_starts + 1] == 0x80]
    in_word[latin1_punct[:, None] + np.arange(2)] = False
    in_word[three_byte_punct[:, None] + np.arange(3)] = False
    starts, lengths, offsets = find_word_spans(in_word, offsets)
    prefixes = sliding_byte_view(data, "<i8")[starts]
    stems = (prefixes << (64 - 8 * size) for size in STEM_BYTES)
    terms = np.column_stack([hash_spans(data, starts, lengths).view(np.int64), *stems])
    is_valid = lengths[:, None] > np.array([0, *STEM_BYTES])
    return terms[is_valid], lengths_to_offsets(is_valid.sum(axis=1))[offsets]
