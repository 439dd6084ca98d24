"""Tests for CSV round trips, prediction files, file ingestion, keyed tables and sampling."""

import csv
import math

import pyarrow.parquet as pq
import pytest

from riskloom.features.matrix import fit_recipe
from riskloom.functions.csv_fields import NULL_VALUES
from riskloom.plans.categories import category_vocabulary
from riskloom.plans.loading import (
    bureau_csv_load,
    bureau_delivery_upsert,
    csv_first_rows,
    ingest_sources,
    linked_applicant_sample,
)
from riskloom.sources.csv_files import read_csv, write_csv
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.schemas import HISTORY_TABLES, SOURCE_SCHEMAS
from riskloom.sources.tables import limit_source_rows, read_sources, read_table
from riskloom.storage import create_small_df
from tests.helpers import assert_same_rows, query_duckdb, query_duckdb_rows, settings


def export_as_csv(data_dir, output_dir):
    """Export the source tables to CSV without Spark and return the rows expected on load."""
    output_dir.mkdir()
    expected = {}
    for name in SOURCE_SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = [
            [None if x != x else x for x in row.values()] for row in table.to_pylist()
        ]
        with (output_dir / f"{name.upper()}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows([map(str.upper, table.column_names), *rows])
        expected[name] = [
            [None if x in NULL_VALUES else x for x in row] for row in rows
        ]
    return expected


def test_ingest_preserves_values_and_is_idempotent(spark, odd, tmp_path):
    expected = export_as_csv(odd, tmp_path / "csv")
    for _ in range(2):
        report_df = ingest_sources(
            spark, str(tmp_path / "csv"), str(tmp_path / "tables")
        )

    stats = []
    for name, rows in expected.items():
        assert_same_rows(read_table(spark, str(tmp_path / "tables"), name), rows)
        for (column, dtype), values in zip(SOURCE_SCHEMAS[name].items(), zip(*rows)):
            non_null = [value for value in values if value is not None]
            if dtype == "string":
                sums = (None, sum(map(len, non_null)))
            else:
                sums = (float(sum(map(abs, non_null))), None)
            stats.append(
                (name, column, dtype, len(values), len(values) - len(non_null), *sums)
            )
    assert_same_rows(report_df, stats)


def test_missing_source_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bureau_balance"):
        read_table(spark, str(tmp_path), "bureau_balance")
    (tmp_path / "bureau_balance.csv").write_text("SK_ID_BUREAU,STATUS\n1,0\n")
    with pytest.raises(ValueError, match="months_balance"):
        read_table(spark, str(tmp_path), "bureau_balance")


def test_resolves_columns_by_name_and_infers_undeclared_types(spark, tmp_path):
    text = "STATUS,WHOLE,GAPPY,MONTHS_BALANCE,WORDS,SK_ID_BUREAU\n01,1,1,-3,1,5\n2,2,NA,,x,6\n"
    (tmp_path / "bureau_balance.csv").write_text(text)
    df = read_table(spark, str(tmp_path), "bureau_balance")
    assert [
        dtype for _, dtype in df.dtypes
    ] == "string bigint double bigint string bigint".split()
    assert_same_rows(df, [("01", 1, 1.0, -3, "1", 5), ("2", 2, None, None, "x", 6)])


def test_read_csv_rejects_text_in_numeric_column(spark, tmp_path):
    (tmp_path / "amounts.csv").write_text("AMOUNT\n1\nplenty\n")
    with pytest.raises(Exception, match="plenty"):
        read_csv(spark, str(tmp_path / "amounts.csv"), {"amount": "double"}).collect()


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        " a ",
        'b,"c"',
        "back\\",
        '\\"',
        "#d",
        "1\n2",
        "e\r\nf",
        "g\rh",
        "\t",
        "é",
        None,
    ]
    rows = [(text, math.pi * 10.0**n, 2**62 + n) for n, text in enumerate(texts)]
    rows += [(None, None, None)]
    df = create_small_df(spark, rows, "text string, x double, n bigint")
    assert sorted(write_csv(df, str(tmp_path / "t")).collect(), key=str) == sorted(
        df.collect(), key=str
    )
    assert_same_rows(read_csv(spark, str(tmp_path / "t"), dict(df.dtypes)), rows)


def test_invalid_lines_are_quarantined_with_raw_text(spark, odd, tmp_path):
    rejected_df = bureau_csv_load(spark, odd, str(tmp_path)).filter("verdict != 'ok'")
    columns = ["file_id", "line_no", "verdict", "line_text"]
    lines_df = read_table(spark, odd, "bureau_csv_lines")
    expected_df = rejected_df.join(lines_df, columns[:2]).select(columns)
    quarantine_df = spark.read.parquet(
        str(tmp_path / "deliveries" / "split=quarantine")
    )
    assert_same_rows(quarantine_df.select(columns), expected_df.collect())
    assert rejected_df.select("verdict").distinct().count() == 4


@pytest.mark.parametrize("count", [1, 29, 200])
def test_row_limit_applies_per_file(spark, odd, at_scale, count):
    sql = f"""
        SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS n,
            line_no, line_text
        FROM bureau_csv_lines WHERE line_no > 1 AND line_text <> '' QUALIFY n <= {count}"""
    assert_same_rows(csv_first_rows(spark, odd, count), query_duckdb_rows(odd, sql))


@pytest.mark.parametrize("count", range(1, 9))
def test_source_row_limit_keeps_lowest_keys_with_nulls_last(spark, count):
    sorted_rows = [(-1,), (2,), (2,), (2,), (3,), (None,), (None,)]
    df = create_small_df(spark, reversed(sorted_rows), "sk_id_bureau bigint")
    assert_same_rows(limit_source_rows(df, count), sorted_rows[:count])


def test_keyed_table_keeps_latest_row_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=3)
    expected = {}
    for version in range(7):
        changes = {version: f"new in {version}", version // 2: f"changed in {version}"}
        table.upsert(
            create_small_df(spark, changes.items(), "key int, text string"), version
        )
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    keys_df = create_small_df(spark, [(3,), (99,)], "key int")
    assert_same_rows(reopened.lookup(keys_df), [(3, expected[3])])


def test_keyed_table_ignores_uncommitted_and_duplicate_versions(spark, tmp_path):
    def create_update_df(text):
        return create_small_df(spark, [(1, text)], "key int, text string")

    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(create_update_df("first"), 1)
    table.upsert(create_update_df("repeated"), 1)
    failing_df = spark.range(1).selectExpr(
        "1 AS key", "string(raise_error('stopped')) AS text"
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df, 3)
    assert_same_rows(table.read(), [(1, "first")])
    table.upsert(create_update_df("second"), 3)
    assert_same_rows(table.read(), [(1, "second")])
    with pytest.raises(ValueError, match="too late"):
        table.upsert(create_update_df("late"), 2)


def test_linked_sample_contains_exactly_the_sampled_applicant_histories(
    spark, data_dir, tmp_path
):
    rows = linked_applicant_sample(spark, data_dir, str(tmp_path)).collect()
    sampled_ids = ", ".join(str(row.sk_id_curr) for row in rows)
    id_filter = f"sk_id_curr IN ({sampled_ids})"
    for name in SOURCE_SCHEMAS:
        predicate = id_filter
        if name == "bureau_balance":
            predicate = (
                f"sk_id_bureau IN (SELECT sk_id_bureau FROM bureau WHERE {id_filter})"
            )
        expected = query_duckdb(data_dir, f"FROM {name} WHERE {predicate} ORDER BY ALL")
        actual = query_duckdb(str(tmp_path / "sample"), f"FROM {name} ORDER BY ALL")
        assert actual.schema == expected.schema
        assert str(actual.to_pylist()) == str(expected.to_pylist())

    histories = [
        "bureau",
        "bureau JOIN bureau_balance USING (sk_id_bureau)",
        *HISTORY_TABLES[2:],
    ]
    counts = ", ".join(
        f"(SELECT count(*) FROM {h} WHERE sk_id_curr = id)" for h in histories
    )
    sql = f"""
        SELECT id, id IN (SELECT sk_id_curr FROM application_train), {counts}
        FROM (SELECT unnest([{sampled_ids}]) AS id)"""
    assert_same_rows(rows, query_duckdb_rows(data_dir, sql))


def test_linked_sample_selects_about_ten_percent_of_lower_and_upper_ids(
    spark, supplied
):
    sample = {
        row.sk_id_curr for row in linked_applicant_sample(spark, supplied).collect()
    }
    sql = "SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test"
    ids = sorted(key for (key,) in query_duckdb_rows(supplied, sql))
    for part in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :]):
        assert (
            abs(len(sample.intersection(part)) - len(part) / 10)
            <= 1 + 1.2 * len(part) ** 0.5
        )


def test_only_multiline_csv_files_are_read_unsplit(spark, tmp_path):
    folder = tmp_path / "a b" / "bureau_balance.csv"
    header = "SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n"
    folder.mkdir(parents=True)
    (folder / "plain.csv").write_text(header + '1,-3.0,"a,""b"""\n' * 3000)
    (folder / "broken.csv").write_text(header + '2,0,"two\nlines"\n3\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_table(spark, str(folder.parent), "bureau_balance")
        assert df.count() == 3002
        assert df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert_same_rows(
        df.distinct(), [(1, -3, 'a,"b"'), (2, 0, "two\nlines"), (3, None, None)]
    )


@pytest.mark.parametrize(
    ("record", "complaint"), [("1,2,3", "too many"), ("1.5,2", "1.5")]
)
def test_read_csv_rejects_extra_fields_and_non_integer_values(
    spark, tmp_path, record, complaint
):
    (tmp_path / "counts.csv").write_text(f"A,B\n{record}\n")
    with pytest.raises(Exception, match=complaint):
        read_csv(
            spark, str(tmp_path / "counts.csv"), {"a": "int", "b": "int"}
        ).collect()


def test_undeclared_string_column_keeps_its_type_when_empty(spark, odd, tmp_path):
    export_as_csv(odd, tmp_path / "csv")
    for name, note in (("application_train", "call back"), ("application_test", "")):
        columns = list(SOURCE_SCHEMAS[name])
        text = f"{','.join(columns)},NOTE\n1{',' * len(columns)}{note}\n"
        (tmp_path / "csv" / f"{name.upper()}.csv").write_text(text)
    csv_dir = str(tmp_path / "csv")
    sources = read_sources(spark, csv_dir, ["application_train", "application_test"])
    assert ("note", "string") in sources.pop("application_test").dtypes
    column_types = fit_recipe(sources).column_types
    (test_df,) = read_sources(
        spark, csv_dir, ["application_test"], column_types
    ).values()
    assert ("note", "string") in test_df.dtypes


def test_fit_recipe_reuses_saved_vocabulary(spark, odd, supplied):
    vocabulary_df = category_vocabulary(spark, odd)
    recipe = fit_recipe(read_sources(spark, supplied), saved_vocabulary=vocabulary_df)
    assert recipe.vocabularies == fit_recipe(read_sources(spark, odd)).vocabularies


def test_single_key_lookup_and_upsert_touch_only_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=2)
    table.upsert(spark.range(500).selectExpr("id", "0 AS value"), 0)
    key_df = spark.range(7, 8)
    for version in (1, 2):
        table.upsert(key_df.selectExpr("id", f"{version} AS value"), version)
    assert len(list(tmp_path.glob("*0/changes/*=*"))) == 16
    assert len(list(tmp_path.glob("*2/merged/*=*"))) == 1
    result_df = table.lookup(key_df)
    assert len({file.rpartition("/")[0] for file in result_df.inputFiles()}) == 1
    assert_same_rows(result_df, [(7, 2)])
    assert table.read().count() == 500


def test_read_csv_supports_gzip_part_files(spark, tmp_path):
    records = [(1, ' a,"b" '), (2, "two\nlines"), (3, None)]
    write_csv(
        spark.createDataFrame(records, "n int, note string"),
        str(tmp_path / "notes"),
        "gzip",
    )
    assert {part.suffix for part in (tmp_path / "notes").glob("part-*")} == {".gz"}
    assert_same_rows(read_csv(spark, str(tmp_path / "notes"), {"n": "int"}), records)
