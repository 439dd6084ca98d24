"""URL filtering against allowlists and blocklists of any size, using only DataFrame functions.

Each URL is expanded into the few (host suffix, path prefix) join keys that could match a rule.
A Bloom filter over the rules drops nearly all of those keys before the shuffle, and an exact hash
join removes the remaining false positives. A broadcast of the rules table is never forced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from riskloom.functions.names import quoted
from riskloom.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from riskloom.llm.casing import lower_ascii
from riskloom.operators.joins import join_many_to_one
from riskloom.storage import checkpointed, collect_bounded

ALLOW, BLOCK = "allow", "block"

_MAX_RULE_SHAPES = 100_000
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def normalize_url(url: Column) -> dict[str, Column]:
    """Extract a URL's `host` (ASCII-lowercased) and `path`; both are empty if it has no `://`."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return {"host": lower_ascii(host), "path": path}


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    default: str = ALLOW,
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` (its host and path) and the `verdict`.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, then the longer
    host, then block over allow. If no rule matches, `rule` is null and the verdict is `default`.

    Null or malformed URLs match no rule. Rules missing a host or verdict are ignored, and a null
    rule path matches every path. Rules are deduplicated; pages are not. Either input may be empty.
    Existing columns are preserved unless they share a name with an output column.
    """
    parsed_df = pages.withColumns(normalize_url(col(url_column))).drop(
        "rule", "verdict"
    )
    normalized_rules = checkpointed(_normalize_rules(rules))
    join_keys = ["rule_host", "rule_path"]
    bloom = BlockedBloomFilter.build(normalized_rules.select(join_keys), bits_per_key)

    candidates_df = bloom.possible_hits(
        _build_lookup_keys(parsed_df.select("host", "path"), normalized_rules),
        *join_keys,
    )
    matches_df = join_many_to_one(
        checkpointed(candidates_df.distinct()),
        normalized_rules.hint("shuffle_hash"),
        join_keys,
    )
    rule = concat(*join_keys)
    precedence = struct(
        length(rule), length("rule_host"), rule.alias("rule"), "verdict"
    )
    best_match_df = matches_df.groupBy("host", "path").agg(
        F.max(precedence).alias("best")
    )

    verdicts_df = best_match_df.select("host", "path", "best.rule", "best.verdict")
    classified_df = join_many_to_one(parsed_df, verdicts_df, ["host", "path"], "left")
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return classified_df.select(*map(quoted, parsed_df.columns), "rule", verdict)


def drop_blocked(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Keep the pages that `classify_urls` allows, preserving the input columns."""
    nested_df = pages.select(col(url_column).alias("url"), struct("*").alias("page"))
    classified_df = classify_urls(nested_df, rules, default=default)
    return classified_df.filter(col("verdict") == ALLOW).select("page.*")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    verdict_error = raise_error(
        concat(lit("A verdict must be allow or block: "), "verdict")
    )
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        verdict_error
    )
    valid_df = rules.filter((col("host") != "") & col("verdict").isNotNull())
    return valid_df.groupBy(
        lower_ascii(col("host")).alias("rule_host"),
        coalesce("path", lit("")).alias("rule_path"),
    ).agg(F.max(verdict).alias("verdict"))


def _build_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into join keys for every host label count and path length in the rules."""
    shapes = rules.select(
        size(split("rule_host", r"\.")), length("rule_path")
    ).distinct()
    shapes = collect_bounded(shapes, _MAX_RULE_SHAPES, "shapes of rules")
    host_depths, path_lengths = (
        lit(sorted({s[n] for s in shapes})).cast("array<int>") for n in (0, 1)
    )

    def get_host_suffix(num_labels: Column) -> Column:
        return call_function("substring_index", col("host"), lit("."), -num_labels)

    suffixes = array_distinct(transform(host_depths, get_host_suffix))
    prefixes = transform(
        F.filter(path_lengths, lambda n: n <= length("path")), lambda n: left("path", n)
    )
    host_keys_df = urls.withColumn("rule_host", explode(suffixes))
    return host_keys_df.withColumn("rule_path", explode(prefixes))
