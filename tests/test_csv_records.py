"""Tests for reading large CSV files with multiline quoted fields."""

import random

import pytest

from riskloom.sources.csv_files import read_csv_as_strings
from tests.helpers import settings

SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "1500"}

# Synthetic field values, including deliberately malformed quoting.
FIELDS = [
    *("", "NA", "plain", " é ", '5" disk', '""', '"a,b"', '"say ""no"""', '"a"b'),
    *('"two\nlines"', '"\n\n"', '"x\r\ny"', '"x\ry"', '"""\n"""', '"1,2\n3,4,5\n"'),
]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_split_read_matches_single_partition_read(spark, tmp_path, ending):
    rng, path = random.Random(5), tmp_path / "a b.csv"
    records = [
        ",".join([str(n), *rng.choices(FIELDS, k=rng.randrange(4))]) for n in range(500)
    ]
    records[200] = '200,"' + f"longer than a split,{ending}" * 200 + '"'
    path.write_bytes(
        ending.join(["N,A.B,C D,E", *records[:9], "", *records[9:]]).encode()
    )
    expected_df = read_csv_as_strings(spark, str(path))
    assert expected_df.rdd.getNumPartitions() == 1
    with settings(spark, SMALL_PARTITION_CONF):
        df = read_csv_as_strings(spark, str(path))
        actual = df.selectExpr("*", "spark_partition_id()").collect()
    assert df.columns == expected_df.columns
    assert len(actual) == 500 and len({row[-1] for row in actual}) > 4
    assert {row.n: row[:-1] for row in actual} == {
        row.n: row[:] for row in expected_df.collect()
    }


@pytest.mark.parametrize(
    ("start", "complaint"), [("A,B\n1,2,3\n", "too many"), ("B,A\n", "same header")]
)
def test_split_read_rejects_extra_fields_and_mismatched_headers(
    spark, tmp_path, start, complaint
):
    for name, prefix in (("one", "A,B\n"), ("two", start)):
        (tmp_path / f"{name}.csv").write_text(prefix + '1,"two\nlines"\n' * 200)
    with settings(spark, SMALL_PARTITION_CONF), pytest.raises(
        Exception, match=complaint
    ):
        read_csv_as_strings(spark, str(tmp_path)).collect()
