"""Jobs that build the per-applicant feature tables.

Output tables contain all features. The returned DataFrames contain only those with fixed names,
excluding the indicators and shares whose names depend on the category levels in the data.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from riskloom.features.applications import (
    LABEL_ENCODED_COLUMNS,
    KEPT_DOCUMENT_FLAG,
    build_application_features,
    join_statistics,
    fit_statistics,
    write_statistics_tables,
    union_applications,
)
from riskloom.features.balances import summarize_card_months, summarize_loan_months
from riskloom.features.bureau import (
    summarize_credit_states,
    summarize_credits,
    summarize_months,
)
from riskloom.features.matrix import (
    get_applications,
    build_matrix,
    build_stages,
    describe_stages,
    join_stages,
    fit_recipe,
)
from riskloom.features.payments import (
    PAYMENT_BLOCK,
    summarize_payments,
    summarize_payments_by_loan,
    summarize_recent_payments,
    with_payment_features,
)
from riskloom.features.previous import summarize_previous, summarize_schedules
from riskloom.features.pruning import prune_stages, build_pruning_report
from riskloom.features.vocabularies import fit_vocabularies, fit_vocabulary
from riskloom.functions.names import get_feature_names
from riskloom.operators.aggregate import (
    AggregationBlock,
    join_child_aggregates,
    count_rows_per_key,
)
from riskloom.operators.columns import drop_columns
from riskloom.operators.encoding import Vocabulary, indicator_name
from riskloom.operators.incremental import IncrementalAggregate
from riskloom.operators.profiling import table_shapes
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    LOAD_DAY_COL,
    LOAN_ID,
    TARGET,
)
from riskloom.sources.tables import read_sources, read_table
from riskloom.storage import resolve_output_folder, write_json, write_split, write_table

log = logging.getLogger(__name__)

# Inclusive upper bound on the load day of each payment batch. The final batch has none.
LOAD_CUTOFFS = (-365, -30)

# Columns added or modified when building the application features, in report order.
_APPLICATION_REPORT_COLUMNS = (
    APPLICANT_ID,
    TARGET,
    *LABEL_ENCODED_COLUMNS,
    "days_employed",
    KEPT_DOCUMENT_FLAG,
    "new_credit_to_annuity_ratio",
    "new_credit_to_goods_ratio",
    "new_doc_ind_kurt",
    "new_live_ind_sum",
    "new_inc_per_chld",
    "new_inc_by_org",
    "new_employ_to_birth_ratio",
    "new_annuity_to_income_ratio",
    "new_ext_sources_prod",
    "new_ext_sources_mean",
    "new_scores_std",
    "new_car_to_birth_ratio",
    "new_car_to_employ_ratio",
    "new_phone_to_birth_ratio",
    "new_phone_to_employed_ratio",
    "new_credit_to_income_ratio",
)


def application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union and clean the applications, derive sixteen features and encode categorical columns."""
    output_path = resolve_output_folder(spark, output_dir)
    sources = read_sources(spark, data_dir, APPLICATION_TABLES)
    row_counts = {
        shape.table_name: shape.row_count for shape in table_shapes(sources).collect()
    }
    log.info("Application rows: %s", row_counts)
    write_json(spark, row_counts, f"{output_path}/application_rows.json")
    recipe = fit_recipe(sources)
    features_df = build_application_features(
        get_applications(sources), recipe.statistics, recipe.vocabularies["application"]
    )
    return write_table(features_df, f"{output_path}/application_features").select(
        *_APPLICATION_REPORT_COLUMNS
    )


def apply_saved_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the training medians, fill value and label encodings, and apply them to the test set."""
    statistics_path = (
        f"{resolve_output_folder(spark, output_dir)}/application_statistics"
    )
    train_df, test_df = read_sources(spark, data_dir, APPLICATION_TABLES).values()
    write_statistics_tables(union_applications(train_df), statistics_path)
    return join_statistics(union_applications(test_df), statistics_path).select(
        APPLICANT_ID,
        "new_inc_by_org",
        "new_scores_std",
        "std_filled",
        *LABEL_ENCODED_COLUMNS,
    )


def bureau_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each applicant's bureau credits, overall and for closed credits."""
    sources = read_sources(spark, data_dir, ["bureau", "bureau_balance"])
    vocabularies = fit_vocabularies(sources)
    per_credit_df = summarize_months(
        sources["bureau_balance"], vocabularies["bureau_balance"]
    )
    summary_df = summarize_credits(
        sources["bureau"], per_credit_df, vocabularies["bureau"]
    )
    output_df = write_table(
        summary_df, f"{resolve_output_folder(spark, output_dir)}/bureau_features"
    )
    return _drop_level_features(output_df, vocabularies.values())


def previous_application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each applicant's previous applications: all, approved and refused."""
    return _write_aggregates(
        spark, data_dir, output_dir, "previous_application", summarize_previous
    )


def pos_cash_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each applicant's monthly point-of-sale and cash loan records."""
    return _write_aggregates(
        spark, data_dir, output_dir, "pos_cash_balance", summarize_loan_months
    )


def installment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each applicant's late, early and underpaid instalments."""
    return _write_aggregates(
        spark, data_dir, output_dir, "installments_payments", summarize_payments
    )


def credit_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute five statistics per applicant for each credit card balance column."""
    return _write_aggregates(
        spark, data_dir, output_dir, "credit_card_balance", summarize_card_months
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the application features and the five history aggregates, one row per applicant."""
    output_path = resolve_output_folder(spark, output_dir)
    sources = read_sources(spark, data_dir)
    recipe = fit_recipe(sources)
    recipe.save(spark, f"{output_path}/recipe.json")
    matrix_df = write_table(
        build_matrix(sources, recipe), f"{output_path}/feature_matrix"
    )
    passthrough_columns = set(sources["application_train"].columns).difference(
        _APPLICATION_REPORT_COLUMNS
    )
    return _drop_level_features(matrix_df, recipe.vocabularies.values()).drop(
        *passthrough_columns
    )


def prune_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the pruned matrix as training and scoring tables, and return the pruning report.

    With `strict`, the job fails before writing if a name in the drop list matches no feature.
    """
    sources = read_sources(spark, data_dir)
    drop_list_df = read_table(spark, data_dir, "feature_drop_list")
    stages = build_stages(sources, fit_recipe(sources))
    pruned_df = join_stages(prune_stages(stages, drop_list_df, strict))
    path = f"{resolve_output_folder(spark, output_dir)}/pruned_matrix"
    write_split(pruned_df, path, col(TARGET).isNotNull(), ("training", "scoring"))
    return build_pruning_report(stages.values(), drop_list_df)


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the inputs and of every stage up to the pruned matrix."""
    sources = read_sources(spark, data_dir)
    stages = build_stages(sources, fit_recipe(sources))
    pruned_stages = prune_stages(
        stages, read_table(spark, data_dir, "feature_drop_list")
    )
    return describe_stages(sources, stages, pruned_stages)


def installment_features_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_offs: Sequence[int] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally update the stored instalment aggregates, skipping batches already applied."""
    payments_df = with_payment_features(
        read_table(spark, data_dir, "installments_payments")
    )
    path = f"{resolve_output_folder(spark, output_dir)}/installment_summary"
    aggregate = IncrementalAggregate(spark, path, APPLICANT_ID, PAYMENT_BLOCK)
    for batch_id, (lower_bound, upper_bound) in enumerate(
        pairwise([None, *cut_offs, None]), start=1
    ):
        batch_df = (
            payments_df
            if lower_bound is None
            else payments_df.filter(col(LOAD_DAY_COL) > lower_bound)
        )
        aggregate.apply(
            (
                batch_df
                if upper_bound is None
                else batch_df.filter(col(LOAD_DAY_COL) <= upper_bound)
            ),
            batch_id,
        )
    return aggregate.read()


def bureau_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's bureau credits by credit status."""
    bureau_df, balance_df = read_sources(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    return summarize_credit_states(bureau_df, summarize_months(balance_df, {}))


def previous_schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the schedule days of each applicant's previous loans, ignoring sentinel values."""
    return summarize_schedules(read_table(spark, data_dir, "previous_application"))


def recent_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each applicant's payments over the last 90, 365 and 730 days."""
    return summarize_recent_payments(
        read_table(spark, data_dir, "installments_payments")
    )


def loan_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments per previous loan and then per applicant."""
    tables = read_sources(
        spark, data_dir, ["previous_application", "installments_payments"]
    )
    return summarize_payments_by_loan(*tables.values())


def history_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each applicant's distinct loans and cards, plus the row counts used as features."""
    table_names = {
        "pos": "pos_cash_balance",
        "instal": "installments_payments",
        "cc": "credit_card_balance",
    }
    tables = dict(
        zip(table_names, read_sources(spark, data_dir, table_names.values()).values())
    )
    count_exprs = []
    for prefix in table_names:
        count_exprs.append(F.sum(prefix).alias(f"{prefix}_rows"))
        count_exprs.append(count_if(col(prefix) > 0).alias(f"{prefix}_accounts"))
    per_account_df = count_rows_per_key(tables, APPLICANT_ID, LOAN_ID)
    return per_account_df.groupBy(APPLICANT_ID).agg(
        *count_exprs, count("*").alias("all_accounts")
    )


def customer_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items per order and orders per customer, with a finished-order segment."""
    tables = read_sources(spark, data_dir, ["customer", "orders", "lineitem"])
    customers_df, orders_df, line_items_df = tables.values()
    return_flags_df = line_items_df.select(
        col("l_orderkey").alias("o_orderkey"),
        col("l_returnflag").eqNullSafe("R").cast("int").alias("returned"),
    )
    line_item_block = AggregationBlock("line", {"returned": ["mean"]}, count=True)
    enriched_orders_df = join_child_aggregates(
        orders_df, return_flags_df, "o_orderkey", line_item_block
    )
    order_aggs = {
        "line_count": ["sum"],
        "line_returned_mean": ["mean"],
        "o_totalprice": ["mean"],
    }
    return join_child_aggregates(
        customers_df,
        enriched_orders_df.withColumnRenamed("o_custkey", "c_custkey"),
        "c_custkey",
        AggregationBlock("order", order_aggs, count=True),
        AggregationBlock(
            "finished", {"o_totalprice": ["max"]}, where=col("o_orderstatus") == "F"
        ),
    ).select(
        "c_custkey",
        "order_count",
        col("order_line_count_sum").cast("bigint").alias("line_count"),
        col("order_line_returned_mean_mean").alias("returned_share"),
        col("order_o_totalprice_mean").alias("mean_price"),
        col("finished_o_totalprice_max").alias("finished_max_price"),
    )


def _write_aggregates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    source: str,
    aggregate_fn: Callable[[DataFrame, Vocabulary], DataFrame],
) -> DataFrame:
    df = read_table(spark, data_dir, source)
    vocabulary = fit_vocabulary(source, df)
    path = f"{resolve_output_folder(spark, output_dir)}/{source}_features"
    return _drop_level_features(
        write_table(aggregate_fn(df, vocabulary), path), [vocabulary]
    )


def _drop_level_features(
    df: DataFrame, vocabularies: Iterable[Vocabulary]
) -> DataFrame:
    """Drop features named after a categorical column and one of its levels."""
    prefixes = [
        indicator_name(column, "")
        for vocabulary in vocabularies
        for column in vocabulary
    ]
    feature_names = get_feature_names(df).values()
    return drop_columns(
        df,
        [name for name in feature_names if any(prefix in name for prefix in prefixes)],
    )
