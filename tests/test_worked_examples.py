"""Test queries against hand-calculated results for a small synthetic banking dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import exp, log, sqrt

import pytest

from tallyrisk.queries.catalogue import QUERIES
from tallyrisk.schemas import REQUEST_FIELDS
from tests.support import assert_same_rows, at, call, write_all_tables, txn

# The ledger spans 89 days and ends on 31 March, so the recent period starts exactly on 1 March.
LEDGER = [
    txn("T1", "A", "2025-01-01", 300, "credit", "PAYROLL"),
    txn("T2", "A", "2025-03-01", 100, "credit", "GIFT"),
    txn("T3", "A", "2025-03-01", -200, "debit", "RENT + NETFLIX"),
    txn("T4", "B", "2025-02-28T23:59:59", 50, "debit", "BONUS"),
    txn(None, "B", "2025-03-10", -50, "debit", "BET365"),
    txn("T6", "C", None, -30, None, "TESCO"),
    txn("T7", "D", "2025-03-05", None, "debit", None, landed="2025-03-06"),
    txn("T8", None, "2025-03-31", 0, "credit", "FEE"),
]
LABELS = [("A", 0), ("B", 1), ("B", 2), ("C", 1), ("D", 0), ("D", 1), (None, None)]
RAW = [
    ("T1", "A", "soon", "" if n < 2 else "1", None, "NA" if n < 1 else "x")
    for n in range(5)
]
# z = total_debit / 100 - total_credit / 100 + kw_rent
MODEL = (
    "v1.0",
    date(2025, 1, 1),
    0.0,
    REQUEST_FIELDS,
    [0, 0.01, -0.01, 0, 1, 0, 0, 0, 0],
)


def scored_call(
    call_id: int, timestamp: str, probability: float | None, customer_id: str | None
) -> tuple:
    body = f'{{"prediction": 0, "probability": {probability or "null"}}}'
    return call(call_id, timestamp, body=body, customer=customer_id)


# 3 March is a Monday, so the first week and the baseline window both end on 9 March (inclusive).
CALLS = 2 * [
    scored_call(1, "2025-03-03", 0.1, "A"),
    scored_call(2, "2025-03-09T23:59:59", 1.0, "B"),
    scored_call(3, "2025-03-10", 0.9, "A"),
    scored_call(4, "2025-03-10", 0.95, None),
    scored_call(5, "2025-03-10", None, "B"),
]
# PSI when all of a day's calls fall in one bin and the baseline is split evenly across two bins.
ONE_BIN_PSI = 0.5 * log(2) + (0.0001 - 0.5) * log(0.0001 / 0.5)

EXAMPLES = {
    "income_profile": [
        ("A", 100, 60, 200, 2, 1, 0.5),
        ("B", 0, 10, 50, 1, 1, 1),
        ("C", 0, None, None, 0, 0, None),
        ("D", 0, 1, 0, 0, 0, None),
    ],
    "scoring_features": [
        ("A", 3, 200, 400, 200 / 3, 1, 1, 0, 1, 0),
        ("B", 1, 50, 50, 0, 0, 0, 0, 0, 1),
        ("C", 1, 30, 0, -30, 0, 0, 1, 0, 0),
        ("D", 1, 0, 0, None, 0, 0, 0, 0, 0),
    ],
    "score_customers": [
        ("A", 1 / (1 + exp(1)), 0),
        ("B", 0.5, 1),
        ("C", 1 / (1 + exp(-0.3)), 1),
        ("D", None, None),
    ],
    "transactions_per_month": [
        ("A", 3, 2, 1.5),
        ("B", 1, 1, 1),
        ("C", 1, None, None),
        ("D", 1, 1, 1),
    ],
    "amount_volatility": [
        ("A", sqrt(190_000 / 3), None, sqrt(20_000)),
        ("B", sqrt(5000), None, None),
        ("C", None, None, None),
        ("D", None, None, None),
    ],
    "commitment_burden": [
        ("A", 1, 200, 200, 1, 0.5, 0.5),
        ("B", 0, 0, 0, 0, 0, 0),
        ("C", 0, 0, 0, 0, None, None),
        ("D", 0, 0, 0, 0, None, None),
    ],
    "risky_spend_consistency": [
        ("A", 1, 0, 0, 0),
        ("B", 1, 1, 1, 1),
        ("C", 0, 0, None, 0),
        ("D", 0, 0, None, 0),
    ],
    "monthly_cash_flow": [
        ("A", date(2025, 1, 1), 1, 300, 0, 300, 300, 0),
        ("A", date(2025, 3, 1), 2, 100, 200, -100, 200, 2),
        ("B", date(2025, 2, 1), 1, 50, 0, 50, 50, 0),
        ("B", date(2025, 3, 1), 1, 0, 50, -50, 0, 2),
        ("D", date(2025, 3, 1), 1, 0, 0, 0, 0, None),
    ],
    "risk_bands": [
        ("A", "moderate", "declining", 0),
        ("B", "moderate", "none", 0),
        ("C", "unknown", "unknown", 0),
        ("D", "unknown", "unknown", 0),
    ],
    "cap_outliers": [
        ("A", 30, 0.495, log(31), log(1.5)),
        ("B", 30, 0, log(31), 0),
        ("C", 90, None, log(91), None),
        ("D", 90, None, log(91), None),
    ],
    "impute_features": [
        ("A", 3, -200, 400, 200 / 3, 0.5, 30, 0.5, 0, 0, 1, 1, 0, 0, 0),
        ("B", 1, -50, 50, 0, 1, 30, 0, 1, 0, 0, 0, 0, 0, 0),
        ("C", 1, -30, 0, -30, 0.75, 90, 0.25, 0, 0, 0, 0, 0, 1, 1),
        ("D", 1, 0, 0, 0, 0.75, 90, 0.25, 0, 0, 0, 0, 1, 1, 1),
    ],
    "normalise_features": [
        ("A", 1, 0, 1, 1, 0, 0, 1, 0, 0, 1, 1),
        ("B", 0, 0.75, 0.125, 9 / 29, 1, 0, 0, 1, 0, 0, 0),
        ("C", 0, 0.85, 0, 0, None, 1, None, 0, 0, 0, 0),
        ("D", 0, 1, 0, None, None, 1, None, 0, 0, 0, 0),
    ],
    "target_correlation": [
        ("txn_count", 3, -1),
        ("total_debit", 3, 16 / sqrt(259)),
        ("total_credit", 3, -15 / sqrt(228)),
        ("avg_amount", 3, -49 / sqrt(2644)),
        ("debit_to_credit_ratio", 2, 1),
        ("days_since_last_credit", 3, 0.5),
        ("income_stability_ratio", 2, -1),
        ("flag_consistent_salary", 3, 0.5),
        ("flag_risky_spend", 3, None),
        ("flag_rent_mortgage", 3, -1),
        ("flag_subscription", 3, -1),
    ],
    "default_rate_by_segment": [
        ("flag_consistent_salary", "0", 2, 1, 0.5, 0.75),
        ("flag_consistent_salary", "1", 1, 1, 1, 1.5),
        ("flag_risky_spend", "0", 3, 2, 2 / 3, 1),
        ("flag_rent_mortgage", "0", 2, 2, 1, 1.5),
        ("flag_rent_mortgage", "1", 1, 0, 0, 0),
        ("flag_subscription", "0", 2, 2, 1, 1.5),
        ("flag_subscription", "1", 1, 0, 0, 0),
        ("spend_band", "moderate", 2, 1, 0.5, 0.75),
        ("spend_band", "unknown", 1, 1, 1, 1.5),
        ("stability_band", "declining", 1, 0, 0, 0),
        ("stability_band", "none", 1, 1, 1, 1.5),
        ("stability_band", "unknown", 1, 1, 1, 1.5),
        ("has_recent_salary", "0", 3, 2, 2 / 3, 1),
    ],
    "ledger_summary": [
        (8, 3, 4, 400, -200, 170, at("2025-01-01"), at("2025-03-31"), 89)
        + (-200, 300, 170 / 7, 0, sqrt((145_900 - 170**2 / 7) / 6), 1, 3, 1.75, 1.5)
    ],
    "label_summary": [(7, 5, 2, 5 / 6)],
    "repair_monitor": [
        (date(2025, 1, 2), 7, 2, 1, 1, 0, 1, 4, 4 / 7),
        (date(2025, 3, 6), 1, 1, 0, 0, 0, 0, 0, 0),
    ],
    "missing_value_alerts": [
        (date(2025, 3, 1), "transaction_id", 5, 0, 0, False),
        (date(2025, 3, 1), "customer_id", 5, 0, 0, False),
        (date(2025, 3, 1), "txn_timestamp", 5, 0, 0, False),
        (date(2025, 3, 1), "amount", 5, 2, 0.4, True),
        (date(2025, 3, 1), "txn_type", 5, 5, 1, False),
        (date(2025, 3, 1), "description", 5, 1, 0.2, False),
    ],
    "prediction_drift": [
        ("v1", date(2025, 3, 3), 1, 0.1, ONE_BIN_PSI),
        ("v1", date(2025, 3, 9), 1, 1, ONE_BIN_PSI),
        ("v1", date(2025, 3, 10), 2, 0.925, ONE_BIN_PSI),
    ],
    "concept_drift": [
        (date(2025, 3, 3), 1, 1, 0.1, 0, 0),
        (date(2025, 3, 3), 9, 1, 1, 1, 1),
        (date(2025, 3, 10), 9, 1, 0.9, 0, 1),
    ],
    "description_drift": [
        (date(2025, 1, 1), 1, 1, None, None, None),
        (date(2025, 2, 1), 1, 0, 1, 1, 1),
        (date(2025, 3, 1), 5, 0.2, 5, 0.8, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    tables = {
        "ledger": LEDGER,
        "ledger_raw": [(*row, date(2025, 3, 1)) for row in RAW],
        "customer_labels": LABELS,
        "model_versions": [MODEL],
        "request_log": CALLS,
        "keyword_rules": [
            ("pay", "Payroll", True),
            ("home", "rent", False),
            ("risk", "bet", True),
        ],
    }
    input_dir = write_all_tables(tmp_path_factory.mktemp("worked"), tables)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(), QUERIES[name]
            )
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_calculated_values(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name])
