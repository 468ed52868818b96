"""Tests for URL filtering rules, checked against a brute-force reference."""

import random
import re
from itertools import product

from tallyrisk.llm.url_filter import apply_url_rules, build_rule_table
from tallyrisk.sources.tables import create_literal_df
from tests.llm.support import pages
from tests.support import assert_same_rows

HOSTS = [
    "com",
    "example.com",
    "www.example.com",
    "badexample.com",
    "a.b.example.net",
    "é.net",
]
PATHS = ["", "/", "/en", "/en/", "/english", "/en/deep/er", "/é"]


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = re.sub("[A-Z]", lambda match: match[0].lower(), host), slash + path
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(
        matching_rules, default=("allow" if host else "block", None)
    )
    return host, path, rule, verdict


def test_verdicts_match_brute_force(spark, either_join):
    rng = random.Random(0)
    rules = rng.sample(list(product(["allow", "block"], [*HOSTS, "net"], PATHS)), 40)
    hosts = [
        *HOSTS,
        "WWW.Example.COM",
        "É.net",
        "example.com:80",
        "example.com.",
        ".com",
        "",
    ]
    suffixes = ["", "?u=a://com/", "#/en/"]
    urls = ["".join(parts) for parts in product(["http://"], hosts, PATHS, suffixes)]
    urls += [
        None,
        "",
        "example.com/en/",
        "://com/\n",
        f"x://{'a.' * 5000}com/en/{'b/' * 50_000}",
    ]
    rows = [*enumerate(urls), (None, urls[30]), (7, urls[7]), (7, urls[50])]

    pages_df = pages(spark, [(*row, None) for row in rows])
    invalid_rules = [("maybe", "com", "/"), ("block", None, "/"), ("block", "", "")]
    rules_df = create_literal_df(
        spark, rules + invalid_rules, "verdict string, host string, path string"
    )
    expected = [(page_id, *reference_url_verdict(url, rules)) for page_id, url in rows]
    assert_same_rows(apply_url_rules(pages_df, rules_df), expected)


def test_hash_prefix_collision_does_not_match(spark, monkeypatch):
    monkeypatch.setattr(
        "tallyrisk.llm.url_filter._short", lambda digest: digest.isNull()
    )
    pages_df = pages(
        spark, [(1, "http://good.org/", None), (2, "http://bad.org/", None)]
    )
    result_df = apply_url_rules(
        pages_df, build_rule_table(spark, [("block", "bad.org", "/")])
    )
    assert_same_rows(
        result_df.select("page_id", "verdict"), [(1, "allow"), (2, "block")]
    )


def test_empty_rule_table_uses_default_verdict(spark):
    result_df = apply_url_rules(
        pages(spark, [(1, "http://a.org/", None)]), build_rule_table(spark, []), "block"
    )
    assert_same_rows(result_df, [(1, "a.org", "/", None, "block")])
