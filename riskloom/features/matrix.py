"""The feature matrix: one wide row per applicant, built from the eight source tables."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from operator import call

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.applications import (
    LABEL_ENCODED_COLUMNS,
    ApplicationStatistics,
    build_application_features,
    fit_statistics,
    union_applications,
)
from riskloom.features.balances import summarize_card_months, summarize_loan_months
from riskloom.features.bureau import summarize_credits, summarize_months
from riskloom.features.payments import summarize_payments
from riskloom.features.previous import summarize_previous
from riskloom.features.vocabularies import ENCODINGS, fit_vocabularies
from riskloom.operators.cleaning import split_by_label, union_with_tag
from riskloom.operators.encoding import (
    EncodingOptions,
    Vocabulary,
    collect_vocabularies,
)
from riskloom.operators.joins import join_aggregates, broadcast_keys
from riskloom.operators.profiling import table_shape
from riskloom.session import run_concurrently
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    HISTORY_TABLES,
    TARGET,
)
from riskloom.sources.tables import Sources
from riskloom.storage import read_json, write_json

# Aggregation functions for the history stages that read a single source table.
_HISTORY_AGGREGATORS = {
    "previous_application": summarize_previous,
    "pos_cash_balance": summarize_loan_months,
    "installments_payments": summarize_payments,
    "credit_card_balance": summarize_card_months,
}


@dataclass(frozen=True)
class FeatureRecipe:
    """Fitted state of the feature pipeline. The same recipe always produces the same columns."""

    statistics: ApplicationStatistics
    vocabularies: dict[str, Vocabulary]
    column_types: dict[str, dict[str, str]]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the recipe to a single JSON file."""
        write_json(spark, asdict(self), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureRecipe":
        """Load a recipe written by `save`."""
        data = read_json(spark, path)
        return cls(ApplicationStatistics(**data.pop("statistics")), **data)


def get_applications(sources: Sources) -> DataFrame:
    """Return the cleaned union of the application tables present in `sources`."""
    return union_applications(
        *(sources[name] for name in APPLICATION_TABLES if name in sources)
    )


def prefilter_histories(sources: Sources) -> Sources:
    """Semi-join the history tables on the applicant IDs to avoid aggregating unused rows.

    Return the sources unchanged if there are too many applicants to broadcast. The resulting
    matrix is the same either way.
    """
    applicant_ids = broadcast_keys(get_applications(sources), APPLICANT_ID)
    if applicant_ids is None:
        return sources
    history_names = ["bureau", *_HISTORY_AGGREGATORS]
    filtered = {
        name: sources[name].join(applicant_ids, APPLICANT_ID, "left_semi")
        for name in history_names
    }
    return {**sources, **filtered}


def get_vocabulary_sources(sources: Sources) -> dict[str, DataFrame]:
    """Return the DataFrame each vocabulary is fitted on, keyed like `ENCODINGS`."""
    histories = {name: sources[name] for name in HISTORY_TABLES if name in sources}
    return {
        "application": get_applications(sources).drop(*LABEL_ENCODED_COLUMNS),
        **histories,
    }


def fit_recipe(
    sources: Sources,
    encodings: Mapping[str, EncodingOptions] = ENCODINGS,
    saved_vocabulary: DataFrame | None = None,
) -> FeatureRecipe:
    """Fit a feature recipe. Omit `application_test` from `sources` to avoid fitting on it.

    `encodings` only needs entries for the stages that override the defaults. If given,
    `saved_vocabulary` (saved `build_vocabulary_table` output) takes precedence over `encodings`
    and avoids scanning every source's string columns.
    """
    applications = get_applications(sources)
    vocabulary_sources = get_vocabulary_sources(sources)

    def resolve_vocabularies() -> dict[str, Vocabulary]:
        if saved_vocabulary is None:
            return fit_vocabularies(vocabulary_sources, {**ENCODINGS, **encodings})
        vocabularies = collect_vocabularies(saved_vocabulary)
        return {name: vocabularies[name] for name in vocabulary_sources}

    column_types = {name: dict(df.dtypes) for name, df in sources.items()}
    column_types.setdefault(
        "application_test", column_types.get("application_train", {})
    )
    tasks = (lambda: fit_statistics(applications), resolve_vocabularies)
    return FeatureRecipe(
        *run_concurrently(applications.sparkSession, call, tasks), column_types
    )


def build_stages(sources: Sources, recipe: FeatureRecipe) -> dict[str, DataFrame]:
    """Build the application features, then the five history aggregates, keyed by source name."""
    vocabularies = recipe.vocabularies
    applications = get_applications(sources)

    def build_stage(name: str) -> DataFrame:
        if name == "application":
            return build_application_features(
                applications, recipe.statistics, vocabularies[name]
            )
        if name == "bureau":
            month_summary = summarize_months(
                sources["bureau_balance"], vocabularies["bureau_balance"]
            )
            return summarize_credits(sources[name], month_summary, vocabularies[name])
        return _HISTORY_AGGREGATORS[name](sources[name], vocabularies[name])

    # No jobs run yet, but plan analysis over hundreds of columns is slow enough to parallelize.
    names = ["application", "bureau", *_HISTORY_AGGREGATORS]
    return dict(
        zip(names, run_concurrently(applications.sparkSession, build_stage, names))
    )


def join_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Join `build_stages` output. Applicants absent from a history get null for its features."""
    applications, *aggregates = stages.values()
    return join_aggregates(applications, aggregates, APPLICANT_ID)


def build_matrix(sources: Sources, recipe: FeatureRecipe | None = None) -> DataFrame:
    """Build the full feature matrix, fitting a recipe on `sources` if none is given."""
    return join_stages(build_stages(sources, recipe or fit_recipe(sources)))


def describe_stages(
    sources: Sources,
    stages: Mapping[str, DataFrame],
    pruned_stages: Mapping[str, DataFrame],
) -> DataFrame:
    """Return row and column counts for the application tables, stages and pruned matrix splits.

    The matrix is split into labelled and unlabelled rows. A history aggregate's join key is not
    counted because it adds no column to the matrix. The matrix has one row per cleaned
    application, so its rows are counted without building it.
    """
    applications = get_applications(sources)
    matrix_width = 1 + sum(len(df.columns) - 1 for df in pruned_stages.values())
    shapes = {name: table_shape(sources[name]) for name in APPLICATION_TABLES}
    for name, df in stages.items():
        if name == "application":
            shapes[name] = table_shape(applications, len(df.columns))
        else:
            shapes[name] = table_shape(df, len(df.columns) - 1)
    for name, split_df in zip(
        ("labelled", "unlabelled"), split_by_label(applications, TARGET)
    ):
        shapes[name] = table_shape(split_df, matrix_width)
    return union_with_tag(shapes, "stage_name")
