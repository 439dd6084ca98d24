"""Corpus pipeline: toxicity filtering, three deduplication stages and sequence packing."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import stages

STAGES = [
    ("toxicity", stages.without_toxic),
    ("exact_dedup", stages.without_copies),
    ("near_dedup", stages.without_near_copies),
    ("suffix_array_dedup", stages.without_repeated_passages),
    ("packing", stages.as_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed sequences.

    Each stage's output is checkpointed under `output_dir`, which defaults to a new directory on
    shared storage. Pass the directory of an interrupted run to resume it.
    """
    return stages.run_stages(spark, sf_dir, STAGES, output_dir)
