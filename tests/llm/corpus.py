"""Synthetic text data for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.storage import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n ",
    "a",
    "  two  spaces   and trailing  ",
    "line one\nline two\r\n\n\tindented",
    "Ünïcödé ÉÀ straße ΣΊΣΥΦΟΣ привет 漢字かな 😀👍🏽",
    "nul\x00byte and\u00a0no-break\u2003em\u0085next \u3000 wide",
    "it's they'll 123456 3.14 (x) --- ##tag",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁marker▁▁",
    "x" * 3000,
    " " * 47 + "deep",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(num_words))


def generate_random_strings(seed: int, count: int, alphabet: list[str]) -> list[str]:
    """Generate short strings of tokens sampled from `alphabet`."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(count)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition documents DataFrame, with extra columns to test name collisions."""
    docs_df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(3)
    return docs_df.select("*", *(lit("extra").alias(name) for name in extra_columns))
