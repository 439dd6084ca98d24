"""Shared test helpers: Spark sessions, DuckDB queries, row assertions and reference metrics."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from riskloom.session import build_session

# Disable automatic broadcast joins and partition coalescing so small tables behave like large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

LABELLED_SQL = """
    SELECT sk_id_curr, target FROM application_train
    WHERE target IS NOT NULL AND code_gender IS DISTINCT FROM 'XNA'"""


def start_spark(tmp_dir: Path) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    return session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_tuples(query_duckdb(data_dir, sql))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring order."""
    actual_table = actual.toArrow()
    assert {f.name: f.type for f in actual_table.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert_same_rows(
        _to_tuples(actual_table), _to_tuples(expected.select(actual_table.column_names))
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a tolerance for floats. NaN never matches."""
    actual_rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = [
            (index, a, b)
            for index, (a, b) in enumerate(zip(actual_row, expected_row, strict=True))
            if not _values_match(a, b)
        ]
        assert (
            not differences
        ), f"row starting {tuple(actual_row[:3])} differs at {differences}"


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute AUC by brute force, comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def read_csv_parts(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read the header and records from a folder of CSV part files without Spark."""
    headers, records = set(), []
    for part_path in sorted(folder.glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            header, *part_records = csv.reader(csv_file)
        headers.add(tuple(header))
        records += part_records
    (header,) = headers
    return list(header), records


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    floats = [value for value in row if isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [round(x, 6) for x in floats],
        floats,
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b
