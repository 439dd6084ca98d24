"""Tests for URL classification against brute-force rule matching, and for the Bloom filter."""

import random

from pyspark.sql.functions import create_map, lit

from riskloom.llm.bloom import BlockedBloomFilter
from riskloom.llm.expected import PAGE_VERDICTS_SQL
from riskloom.llm.jobs import URL_RULES_SQL, classify_pages
from riskloom.llm.url_filter import drop_blocked, classify_urls
from riskloom.storage import create_small_df
from tests.helpers import (
    assert_same_rows,
    assert_same_table,
    query_duckdb,
    largest_partition_share,
)

# Synthetic URLs with the expected host, path, rule and verdict under the job's rules.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    (
        "http://EXAMPLE.com/en/A?x=/#y",
        "example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://É.net/es", "É.net", "/es", None, "allow"),
    ("x://a.org?u=http://b.net/es/", "a.org", "", None, "allow"),
    ("://net/fr/" + "a\n" * 50_000, "net", "/fr/" + "a\n" * 50_000, "net/fr/", "block"),
]


def url_table(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url string")


def rule_table(spark, rules):
    return create_small_df(spark, rules, "host string, path string, verdict string")


def test_handles_edge_case_and_duplicate_urls_with_column_name_collisions(spark):
    extra_columns = {
        name: lit(7) for name in ("host", "verdict", "rule_host", "block", "_salt")
    }
    pages_df = url_table(spark, [case[0] for case in CASES * 2]).withColumns(
        extra_columns
    )
    pages_df = pages_df.withColumn("headers", create_map(lit("a"), lit("b")))
    classified_df = classify_urls(pages_df, spark.sql(URL_RULES_SQL))
    columns = "url", "host", "path", "rule", "verdict", "_salt"
    assert_same_rows(classified_df.select(*columns), [(*case, 7) for case in CASES * 2])
    allowed_df = drop_blocked(pages_df, spark.sql(URL_RULES_SQL))
    assert (
        allowed_df.columns == pages_df.columns
        and allowed_df.filter("host = 7").count() == 18
    )


def test_saturated_bloom_filter_false_positives_do_not_affect_results(spark):
    rng = random.Random(3)

    def generate_host_path(max_length):
        host = ".".join(rng.choices("abcd", k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    def expected_row(host, path):
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best = max(
            matches, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None
        )
        return (
            (host, path, best[0] + best[1], best[2])
            if best
            else (host, path, None, "block")
        )

    rules = [
        (*generate_host_path(4), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    host_paths = [generate_host_path(5) for _ in range(1000)]
    rules_df = rule_table(spark, [*rules, (None, "/", "block"), ("a", "/", None)])
    pages_df = url_table(spark, [f"https://{host}{path}" for host, path in host_paths])
    classified_df = classify_urls(pages_df, rules_df, default="block", bits_per_key=0.1)
    assert_same_rows(
        classified_df.drop("url"),
        [expected_row(*host_path) for host_path in host_paths],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(spark.range(20_000))
    hits_df = bloom.possible_hits(spark.range(220_000), "id")
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and 0 < false_positives < 600


def test_handles_empty_urls_or_rules(spark):
    assert classify_urls(url_table(spark, []), spark.sql(URL_RULES_SQL)).collect() == []
    (row,) = classify_urls(
        url_table(spark, ["http://a.b/c"]), rule_table(spark, [])
    ).collect()
    assert (row.rule, row.verdict) == (None, "allow")


def test_hot_url_does_not_cause_partition_skew(spark, at_scale):
    pages_df = spark.range(9000).selectExpr(
        "id", "'http://a.net/es/' || if(id % 2 = 0, 0, id) AS url"
    )
    assert (
        largest_partition_share(classify_urls(pages_df, spark.sql(URL_RULES_SQL)))
        < 0.25
    )


def test_job_matches_reference_sql(spark, supplied):
    assert_same_table(
        classify_pages(spark, supplied), query_duckdb(supplied, PAGE_VERDICTS_SQL)
    )
