"""Tests for recurring payment detection and risk factors, using synthetic transactions."""

from tallyrisk.operators.commitments import recurring_payments, risk_factors
from tests.support import assert_same_rows, create_df, txn


def monthly_transactions(description, months, amount=-10, customer="A"):
    return [
        txn("T1", customer, f"2024-{month:02d}-05", amount, text=description)
        for month in months
    ]


def test_recurring_payments_require_regularity_and_ignore_reference_numbers(spark):
    rows = [
        *monthly_transactions("Gym REF 12", [1, 2]),
        *monthly_transactions("GYM #77", [4, 4]),
        *monthly_transactions("REFUGE TRUST", [10, 11, 12], amount=-3),
        *monthly_transactions("NOW AND THEN", [1, 5, 9]),
        *monthly_transactions("TWICE", [11, 12]),
        *monthly_transactions("SALARY", [1, 2, 3], amount=900),
        *monthly_transactions(None, [1, 2, 3]),
        *monthly_transactions("GYM", [1, 2, 3], customer=None),
        txn(when=None, text="GYM"),
    ]
    assert_same_rows(
        recurring_payments(create_df(spark, "ledger", rows)).drop(
            "first_paid", "last_paid"
        ),
        [
            ("A", "gym", 4, 3, 0.75, 40 / 3, True),
            ("A", "refuge trust", 3, 3, 1.0, 3.0, False),
        ],
    )


def test_commitment_is_flagged_only_for_high_cost_or_declining_income(spark):
    rows = [
        *monthly_transactions("SALARY", [12], 1000, "steady"),
        *monthly_transactions("RENT", [12], -400, "steady"),
        *monthly_transactions("NETFLIX HULU", [12], -50, "steady"),
        *monthly_transactions("SALARY", [1], 1000, "strained"),
        *monthly_transactions("RENT", [1, 2], -500, "strained"),
        *monthly_transactions("NETFLIX HULU", [3], -51, "strained"),
        *monthly_transactions("SHOP", [3], None, "blank"),
    ]
    ledger_df = create_df(spark, "ledger", rows)
    results = risk_factors(ledger_df).collect()
    factors = {row.customer_id: row.factors for row in results}
    assert factors["steady"] == [] and factors["blank"] == ["no_recent_income"]
    assert len(factors["strained"]) == 6
