"""Allow or block pages using host and path rules, entirely in Spark SQL.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are
joined to 32-bit prefixes of the rules' SHA-256 digests, which can still be broadcast when the rule
table itself is far too large. Only the few candidate matches are then joined on the full digest.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.llm.corpus import text_or_empty
from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.joins import lookup_join
from tallyrisk.sources.workspace import materialise

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_PAGE_COLUMNS = ("page_id", "host", "path")


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a rule table for `apply_url_rules` from a small list of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(0, 1, 1, 1).select(F.inline(rows.cast(schema)))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and the `verdict` for each page row.

    The host runs from the first "://" up to "/", "?" or "#", with ASCII letters lowercased. The path
    runs from there up to "?" or "#". A rule matches its `host` and all subdomains if the URL path
    starts with its `path`. The longest rule takes precedence, then the longest host, then "block".

    Unmatched URLs get the `default` verdict, but URLs without a host are blocked. This includes null
    URLs and those without "://", whose host and path are empty. A null rule path is treated as empty;
    rules without a host or with an unknown `verdict` are ignored.
    """
    rules = materialise(_hashed_rules(rules))
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.select("page_id", *alias_columns(host=_ascii_lower(host), path=path))

    lookup_keys = _build_lookup_keys(parsed, rules).withColumn(
        "prefix", _short(F.col("digest"))
    )
    prefixes = rules.select(_short(F.col("digest")).alias("prefix")).distinct()
    candidates = lookup_join(lookup_keys, prefixes, "prefix", "left_semi")
    matches = lookup_join(candidates, rules.select("digest", "precedence"), "digest")
    best_matches = matches.groupBy(F.struct(*_PAGE_COLUMNS).alias("page")).agg(
        F.max("precedence").alias("winner")
    )
    fallback = F.when(F.col("host") == "", BLOCK).otherwise(default)
    return parsed.join(
        best_matches, F.struct(*_PAGE_COLUMNS) == F.col("page"), "left"
    ).select(
        *_PAGE_COLUMNS,
        "winner.rule",
        F.coalesce("winner.verdict", fallback).alias("verdict"),
    )


def _hashed_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    rule = F.concat(host, path)
    sort_keys = alias_columns(
        length=F.length(rule), host_length=F.length(host), verdict=F.col("verdict")
    )
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            _digest(host, path).alias("digest"),
            _count_host_labels(host).alias("labels"),
            F.length(path).alias("path_length"),
            F.struct(*sort_keys, rule.alias("rule")).alias("precedence"),
        )
        .distinct()
    )


def _build_lookup_keys(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Hash each (host suffix, path prefix) pair, using only the depths and lengths found in the rules.

    This bounds the number of keys for a URL of any length without missing a matching rule.
    """
    host_depths, path_lengths = (
        F.lit(sorted(values)).cast("array<int>")
        for values in rules.agg(
            F.collect_set("labels"), F.collect_set("path_length")
        ).first()
    )
    return (
        parsed.withColumn("depth", F.explode(host_depths))
        .filter(F.col("depth") <= _count_host_labels(F.col("host")))
        .withColumn("length", F.explode(path_lengths))
        .filter(F.col("length") <= F.length("path"))
        .select(
            *_PAGE_COLUMNS,
            _digest(
                F.expr("substring_index(host, '.', -depth)"), F.left("path", "length")
            ).alias("digest"),
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."))) + 1


def _digest(host: Column, path: Column) -> Column:
    """Hash the host and path. "?" is a safe delimiter because neither URL part can contain it."""
    return F.sha2(F.concat_ws("?", host, path), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
