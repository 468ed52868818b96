"""Tests for keyword rule matching and keyword discovery."""

from tallyrisk.operators import keywords
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    count_rows_shuffled,
    to_tuples,
    txn,
)

RULES = [
    ("loans", "Payday  Loan", False),
    ("loans", "payday", False),
    ("loans", "LOAN!", False),
    ("loans", "loan", True),
    ("income", "payday", True),
    ("income", "never seen", False),
    ("junk", "404", False),
]
LEDGER = [
    txn("T1", text="PAYDAY-77-loan loan"),
    txn("T1", text="PAYDAY-77-loan loan"),
    txn(None, None, None, 5, text="loan before payday"),
    txn("T3", "B", amount=None, text="payday sloane never"),
    txn("T4", "C", text=None),
]


def test_tags_each_row_once_per_category(spark, either_join):
    tables = create_df(spark, "ledger", LEDGER), create_df(
        spark, "keyword_rules", RULES
    )
    assert_same_rows(
        keywords.tag_transactions(*tables).select(
            "transaction_id", "category", "keywords"
        ),
        [
            ("T1", "loans", ["loan", "payday", "payday loan"]),
            ("T1", "loans", ["loan", "payday", "payday loan"]),
            (None, "loans", ["loan", "payday"]),
            (None, "income", ["payday"]),
            ("T3", "loans", ["payday"]),
        ],
    )


def test_keyword_hits_count_rows_and_include_unmatched_keywords(spark):
    day = at("2025-01-01")
    assert_same_rows(
        keywords.count_keyword_hits(
            create_df(spark, "ledger", LEDGER), create_df(spark, "keyword_rules", RULES)
        ),
        [
            ("loans", "payday loan", 2, 1, day, day),
            ("loans", "payday", 4, 2, day, day),
            ("loans", "loan", 3, 1, day, day),
            ("income", "payday", 1, 0, None, None),
            ("income", "never seen", 0, 0, None, None),
        ],
    )


def test_discovery_excludes_rule_words_and_breaks_ties_alphabetically(spark):
    tables = create_df(spark, "ledger", LEDGER), create_df(
        spark, "keyword_rules", RULES
    )
    assert to_tuples(keywords.discover_keywords(*tables, top=1)) == [
        ("before", 1, 1, 0, None)
    ]


def test_default_rate_comparison_group_includes_customers_without_words(
    spark, either_join
):
    labels_df = create_df(
        spark, "customer_labels", [("A", 1), ("B", 0), ("C", 1), ("absent", 0)]
    )
    rates_df = keywords.compute_word_default_rates(
        create_df(spark, "ledger", LEDGER), labels_df, min_customers=2
    )
    assert to_tuples(rates_df) == [("payday", 2, 1, 0.5, 1.0)]


def test_discovery_does_not_shuffle_every_customer_word_pair(spark):
    vocabulary = [
        first + second for first in "abcdefghijkl" for second in "abcdefghijkl"
    ]
    rows = [
        txn(customer=f"C{n}", text=" ".join(vocabulary[: n + 1])) for n in range(144)
    ]
    rows += [txn(customer=None, when=None, text="nobody")] * 145
    tables = (
        create_df(spark, "ledger", rows),
        create_df(spark, "keyword_rules", RULES),
    )
    actual = []

    def run_discovery():
        actual.extend(to_tuples(keywords.discover_keywords(*tables, top=131)))

    assert count_rows_shuffled(spark, run_discovery) < 144 * 144 / 5
    expected_ranking = [
        (vocabulary[n], n + 2, 144 - n, 144 - n, at("2025-01-01")) for n in range(130)
    ]
    assert actual == [("nobody", 1, 145, 0, None), *expected_ranking]
