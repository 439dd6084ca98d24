"""Pipeline stages that turn raw documents into training sequences, and a sequential runner."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.jobs import END_OF_DOCUMENT_ID, labels_to_severity_grades
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.packing import assign_sequence_ids, tokenize_and_chunk
from riskloom.llm.substring_dedup import remove_repeats
from riskloom.llm.toxicity import drop_toxic, fit_toxicity
from riskloom.llm.vocabularies import BYTE_BPE_FILE, resolve_tokenizer_path
from riskloom.sources.tables import read_table
from riskloom.storage import exists, write_marker, resolve_output_folder, write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labels in `data_dir` and drop the documents it flags."""
    grades = labels_to_severity_grades(read_table(spark, data_dir, "labels"))
    return drop_toxic(docs, fit_toxicity(docs, grades))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs)


def without_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


def as_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of power-of-two lengths."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE), END_OF_DOCUMENT_ID
    )
    return assign_sequence_ids(chunks).withColumn("ids_crc32", crc32("ids"))


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Run named stages in order on the documents in `data_dir`, writing each result as Parquet.

    Pass the `output_dir` of an interrupted run to resume after its last completed stage.
    """
    output_root = resolve_output_folder(spark, output_dir)
    df = read_table(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(stages, start=1):
        path = f"{output_root}/{stage_number}-{name}"
        if not exists(spark, f"{path}/_COMPLETE"):
            write_table(stage(spark, df, data_dir), path)
            write_marker(spark, f"{path}/_COMPLETE")
        df = spark.read.parquet(path)
    return df
