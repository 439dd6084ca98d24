"""One-hot encoding options and category vocabularies for each source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.operators.encoding import (
    EncodingOptions,
    Vocabulary,
    collect_vocabularies,
    learn_vocabulary,
    build_vocabulary_table,
)
from riskloom.sources.tables import Sources

ENCODINGS = {
    "application": EncodingOptions(null_level=False, drop_first=True),
    "bureau": EncodingOptions(),
    "bureau_balance": EncodingOptions(),
    "previous_application": EncodingOptions(),
    "pos_cash_balance": EncodingOptions(drop_first=True),
    "installments_payments": EncodingOptions(drop_first=True),
    "credit_card_balance": EncodingOptions(drop_first=True),
}


def fit_vocabularies(
    tables: Sources, encodings: Mapping[str, EncodingOptions] = ENCODINGS
) -> dict[str, Vocabulary]:
    """Fit the vocabularies of multiple sources in a single query."""
    vocabularies = collect_vocabularies(build_vocabulary_table(tables, encodings))
    return {name: vocabularies[name] for name in tables}


def fit_vocabulary(source: str, df: DataFrame) -> Vocabulary:
    """Fit the vocabulary of a single source."""
    return learn_vocabulary(df, ENCODINGS[source])
