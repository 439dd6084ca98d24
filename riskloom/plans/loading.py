"""Jobs that ingest source files and bureau deliveries, and sample applicants across tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from riskloom.operators.aggregate import count_rows_per_key
from riskloom.operators.cleaning import union_tables, union_with_tag
from riskloom.operators.folds import SEED
from riskloom.operators.joins import join_aggregate, join_many_to_one
from riskloom.operators.profiling import control_totals
from riskloom.operators.sampling import is_sampled
from riskloom.session import run_concurrently
from riskloom.sources.deliveries import (
    POSITION,
    REPORT_COLUMNS,
    CreditRegister,
    first_records,
    infer_field_types,
    load_reports,
)
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION_TABLES, CREDIT_ID
from riskloom.sources.tables import (
    DEBUG_ROWS,
    Sources,
    read_sources,
    read_table,
    write_sources,
)
from riskloom.storage import resolve_output_folder, write_table

# Maps each row count column to its history table, for the tables that have an applicant id.
_HISTORY_COUNT_COLUMNS = {
    "bureau_rows": "bureau",
    "previous_rows": "previous_application",
    "pos_rows": "pos_cash_balance",
    "installment_rows": "installments_payments",
    "card_rows": "credit_card_balance",
}


def ingest_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the eight CSV sources into typed Parquet tables, and report control totals per column.

    The output directory can be used as `data_dir` for any other job. A rerun overwrites the tables.
    """
    sources = read_sources(spark, data_dir, csv_only=True)
    output_tables = write_sources(
        spark, sources, resolve_output_folder(spark, output_dir)
    )
    totals = {name: control_totals(df) for name, df in output_tables.items()}
    return union_with_tag(totals, "table_name")


def load_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load both application CSV files into one typed table; `in_train` flags the training rows."""
    application_dfs = read_sources(
        spark, data_dir, APPLICATION_TABLES, csv_only=True
    ).values()
    combined_df = union_with_tag(dict(zip((True, False), application_dfs)), "in_train")
    return write_table(
        combined_df, f"{resolve_output_folder(spark, output_dir)}/applications"
    )


def bureau_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the bureau deliveries, loading valid records and quarantining invalid lines."""
    valid_df, quarantine_df = _load_deliveries(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    parsed_df = union_tables([valid_df.withColumn("verdict", lit("ok")), quarantine_df])
    return parsed_df.select(*POSITION, "verdict", *REPORT_COLUMNS)


def bureau_delivery_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered reports into the credit register, keeping the latest per credit."""
    output_path = resolve_output_folder(spark, output_dir)
    register = CreditRegister(spark, f"{output_path}/credit_register")
    register.start_from(read_table(spark, data_dir, "bureau"))
    valid_df, _ = _load_deliveries(spark, data_dir, output_path)
    register.merge(valid_df)
    return register.read()


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema to find numeric columns that would become categorical."""
    return infer_field_types(read_table(spark, data_dir, "bureau_csv_lines"))


def csv_first_rows(
    spark: SparkSession, data_dir: str, count: int = DEBUG_ROWS
) -> DataFrame:
    """Return the first `count` records of each delivered file, as a debug run would read them."""
    return first_records(read_table(spark, data_dir, "bureau_csv_lines"), count)


def linked_applicant_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Write a sample of applicants with their full histories; return row counts per applicant.

    Unlike truncating each file, this produces a small dataset that keeps referential integrity.
    """
    sampled_sources = _sample_sources(
        spark, read_sources(spark, data_dir), fraction, seed
    )
    sample = write_sources(
        spark, sampled_sources, f"{resolve_output_folder(spark, output_dir)}/sample"
    )

    tables_to_count = {name: sample[name] for name in APPLICATION_TABLES}
    tables_to_count |= {
        count_col: sample[name] for count_col, name in _HISTORY_COUNT_COLUMNS.items()
    }
    balance_counts_df = (
        count_rows_per_key({"months": sample["bureau_balance"]}, CREDIT_ID)
        .join(sample["bureau"], CREDIT_ID)
        .groupBy(APPLICANT_ID)
        .agg(F.sum("months").alias("months"))
    )
    bureau_count_col, *other_count_cols = _HISTORY_COUNT_COLUMNS
    return join_aggregate(
        count_rows_per_key(tables_to_count, APPLICANT_ID),
        balance_counts_df,
        APPLICANT_ID,
    ).select(
        APPLICANT_ID,
        (col("application_train") > 0).alias("in_train"),
        bureau_count_col,
        zeroifnull("months").alias("bureau_balance_rows"),
        *other_count_cols,
    )


def _sample_sources(
    spark: SparkSession, sources: Sources, fraction: float, seed: int
) -> Sources:
    """Sample by applicant, filtering before the joins so that only sampled rows are shuffled."""
    in_sample = is_sampled(APPLICANT_ID, fraction, seed)
    sample = {name: sources[name].filter(in_sample) for name in APPLICATION_TABLES}
    applicant_ids_df = union_tables(df.select(APPLICANT_ID) for df in sample.values())

    def sample_history(name: str) -> DataFrame:
        return join_many_to_one(
            sources[name].filter(in_sample), applicant_ids_df, APPLICANT_ID, "left_semi"
        )

    history_tables = _HISTORY_COUNT_COLUMNS.values()
    sample |= zip(
        history_tables, run_concurrently(spark, sample_history, history_tables)
    )
    balance_df = sources["bureau_balance"]
    credit_ids_df = sample["bureau"].select(CREDIT_ID)
    sample["bureau_balance"] = join_many_to_one(
        balance_df, credit_ids_df, CREDIT_ID, "left_semi"
    )
    return {name: sample[name].select(*df.columns) for name, df in sources.items()}


def _load_deliveries(
    spark: SparkSession, data_dir: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    return load_reports(
        read_table(spark, data_dir, "bureau_csv_lines"), f"{output_path}/deliveries"
    )
