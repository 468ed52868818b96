"""Tests for customer features, using ledgers with hand-calculated expected results."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyrisk.operators import exploration, preprocessing, snapshots, spending
from tallyrisk.operators.features import customer_features
from tallyrisk.operators.labels import get_consistent_labels, attach_labels
from tallyrisk.plans.training_set import TRAINING_SET, prepare
from tallyrisk.policy import FeaturePolicy
from tallyrisk.queries import features as queries
from tallyrisk.queries import features_sql
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, FEATURES, LABEL_COLUMN
from tallyrisk.sources.tables import create_literal_df
from tests.support import (
    assert_same_rows,
    append_table_file,
    write_all_tables,
    create_df,
    random_ledger,
    run_sql,
    to_tuples,
    txn,
)

# Transactions for five fictitious customers, followed by the expected training set.
SAMPLE_TRANSACTIONS = """transaction_id,customer_id,txn_timestamp,amount,txn_type,description
T00001,CUST_0001,2025-02-01T10:05:00,2500.00,credit,"ACME LTD PAYROLL FEB"
T00002,CUST_0001,2025-02-02T12:15:00,-45.99,debit,"TESCO 1234 LONDON"
T00003,CUST_0001,2025-02-04T08:05:00,-19.99,debit,"NETFLIX.COM"
T00004,CUST_0002,2025-02-01T09:00:00,1800.00,credit,"ACME LTD PAYROLL FEB"
T00005,CUST_0002,2025-02-03T18:05:00,-650.00,debit,"RENT FEB"
T00006,CUST_0003,2025-02-02T13:00:00,1200.00,credit,"UPWORK PAYOUT"
T00007,CUST_0003,2025-02-03T08:30:00,-300.00,debit,"AIRBNB HOST FEE"
T00008,CUST_0004,2025-02-01T11:45:00,900.00,credit,"ACME LTD PAYROLL FEB"
T00009,CUST_0004,2025-02-02T20:30:00,-400.00,debit,"RENT FEB"
T00010,CUST_0005,2025-02-01T06:30:00,6500.00,credit,"BONUS PAYMENT"
"""
SAMPLE_TRAINING_SET = [
    ("CUST_0001", 3, -65.98, 2500, 811.34, 0.026392, 2, 1, 1, 0, 0, 1, 0),
    ("CUST_0002", 2, -650, 1800, 575, 650 / 1800, 2, 1, 1, 0, 1, 0, 1),
    ("CUST_0003", 2, -300, 1200, 450, 0.25, 1, 1, 1, 0, 0, 0, 0),
    ("CUST_0004", 2, -400, 900, 250, 400 / 900, 2, 1, 1, 0, 1, 0, 1),
    ("CUST_0005", 1, 0, 6500, 6500, 0, 3, 1, 1, 0, 0, 0, 0),
]

EDGE_LEDGER = [
    txn("R01", None, "2025-06-30T12:00:00", -1, "debit", "FEE"),
    txn("R02", "NOCREDIT", "2025-01-01", -40, "debit", "BET365"),
    txn("R03", "CUTOFF", "2025-05-31T12:00:00", 100, "credit", "SALARY"),
    txn("R04", "CUTOFF", "2025-05-31T11:59:59", 300, "credit", "GIFT"),
    txn("R05", "REFUND", "2025-06-29T12:00:01", 50, "debit", "RENT REFUND"),
    txn("R06", "LONG", "2025-04-01", 750, "credit", "PAYROLL"),
    txn("R07", "LONG", "2025-05-10", -9, "debit", "Amazon*Prime"),
    txn("R08", "LONG", "2025-05-11", 0, "debit", None),
    txn("R09", "LONG", "2025-06-29", 150, "credit", "ALPHABET CURRENT"),
    txn(None, "NOID", "2025-03-01", -20, "debit", "CASINO"),
    txn("R11", "NOTIME", None, 70, "credit", "SALARY"),
    txn("R12", "NOAMOUNT", "2025-02-01", None, "debit", "HULU"),
]
EDGE_FEATURES = [
    ("CUTOFF", 2, 0, 400, 200, 0, 30, 0.25, 1, 0, 0, 0),
    ("LONG", 4, -9, 900, 222.75, 0.01, 1, 0.5, 0, 0, 0, 1),
    ("NOAMOUNT", 1, 0, 0, None, None, 181, None, 0, 0, 0, 1),
    ("NOCREDIT", 1, -40, 0, -40, None, 181, None, 0, 1, 0, 0),
    ("NOID", 0, -20, 0, -20, None, 181, None, 0, 0, 0, 0),
    ("NOTIME", 1, 0, 70, 70, 0, 181, None, 0, 0, 0, 0),
    ("REFUND", 1, 0, 50, 50, 0, 0, 1, 0, 0, 1, 0),
]


def read_exported_lines(store) -> list[str]:
    files = sorted(Path(store.folders(TRAINING_SET)[0]).glob("part-*"))
    return [line for file in files for line in file.read_text().splitlines()]


def test_csv_input_produces_expected_export(spark, tmp_path):
    ledger_path = tmp_path / "transactions.csv"
    labels_path = tmp_path / "labels.csv"
    ledger_path.write_text(SAMPLE_TRANSACTIONS)
    label_lines = "".join(f"{row[-1]},{row[0]}\n" for row in SAMPLE_TRAINING_SET)
    labels_path.write_text(f"{LABEL_COLUMN},{CUSTOMER_ID_COLUMN}\n{label_lines}")

    store = prepare(
        spark, str(ledger_path), str(labels_path), str(tmp_path / "new" / "folder")
    )

    assert_same_rows(store.read(TRAINING_SET), SAMPLE_TRAINING_SET, tolerance=1e-12)
    shape = {"rows": 5, "columns": 13, "features": 11}
    assert store.notes == {**shape, "ragged_transactions": 0, "ragged_labels": 0}
    header, *lines = read_exported_lines(store)
    assert header.split(",") == [CUSTOMER_ID_COLUMN, *FEATURES, LABEL_COLUMN]
    assert [line.split(",")[0] for line in lines] == [
        row[0] for row in SAMPLE_TRAINING_SET
    ]


def test_export_overwrites_previous_output_and_preserves_edge_case_ids(spark, tmp_path):
    customers = [
        "",
        " ",
        "A ",
        'say "hi", twice',
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "NULL",
        "#1",
    ]
    customers += ["\x00x", "\r", "\tx\t", '"', '""', "\ufeffx", "\uffff", "\U0001f4b3"]
    labels_path = append_table_file(tmp_path, "customer_labels", [])
    output_dir = str(tmp_path / "out")
    prepare(
        spark,
        append_table_file(tmp_path / "first", "ledger", EDGE_LEDGER),
        labels_path,
        output_dir,
    )
    ledger_path = append_table_file(
        tmp_path, "ledger", [txn(customer=customer) for customer in customers]
    )
    store = prepare(spark, ledger_path, labels_path, output_dir)
    assert_same_rows(
        store.read(TRAINING_SET).select(CUSTOMER_ID_COLUMN), zip(customers)
    )


def test_sums_keep_cent_precision_without_overflow(spark):
    max_amount = "9" * 16 + ".99"
    rows = (
        [txn(amount="0.10")] * 30
        + [txn(amount=-3)]
        + [txn(customer="B", amount=max_amount)] * 100
    )
    totals_df = customer_features(create_df(spark, "ledger", rows)).select(
        "total_credit", "avg_amount"
    )
    assert sorted(to_tuples(totals_df)) == [(3.0, 0.0), (1e18, 1e16)]


def test_csv_input_preserves_sub_cent_amounts(spark, tmp_path):
    header = SAMPLE_TRANSACTIONS.splitlines()[0]
    (tmp_path / "ledger.csv").write_text(
        f"{header}\nT1,A,,0.004,credit,x\nT2,A,,7D,credit,x\n"
    )
    labels_path = append_table_file(tmp_path, "customer_labels", [])
    store = prepare(
        spark, str(tmp_path / "ledger.csv"), labels_path, str(tmp_path / "out")
    )
    assert store.read(TRAINING_SET).first().total_credit == pytest.approx(0.004)


def test_customer_features_handle_edge_cases(spark):
    assert_same_rows(
        customer_features(create_df(spark, "ledger", EDGE_LEDGER)), EDGE_FEATURES
    )


@pytest.mark.parametrize(("months", "expected"), [(10, 1), (9, 0)])
def test_consistent_salary_flag_allows_one_missing_month_in_ten(
    spark, months, expected
):
    texts = ["GIFT"] + ["SALARY"] * (months - 1)
    rows = [
        txn(when=f"{1900 + 16 * n}-01-15", amount=5, text=t)
        for n, t in enumerate(texts)
    ]
    features_df = customer_features(create_df(spark, "ledger", rows * 2))
    assert features_df.first().flag_consistent_salary == expected


def test_policy_overrides_keywords_and_lookback_window(spark):
    policy = FeaturePolicy(risky_words=("gift",), housing_words=(), recent_days=31)
    features_df = customer_features(create_df(spark, "ledger", EDGE_LEDGER), policy)
    cutoff_row = features_df.filter(F.col(CUSTOMER_ID_COLUMN) == "CUTOFF").first()
    assert (cutoff_row.flag_risky_spend, cutoff_row.income_stability_ratio) == (1, 1.0)
    assert features_df.filter("flag_rent_mortgage = 1").isEmpty()


def test_label_join_fans_out_without_adding_or_dropping_customers(spark, either_join):
    features_df = create_literal_df(
        spark, zip(["hot", "torn", "none", "odd"]), f"{CUSTOMER_ID_COLUMN} string"
    )
    rows = [("hot", 1)] * 300 + [
        ("torn", 0),
        ("torn", 1),
        ("odd", None),
        ("odd", 2),
        ("odd", 0),
    ]
    labels_df = create_df(spark, "customer_labels", [*rows, (None, 1), ("gone", 1)])
    assert_same_rows(attach_labels(features_df, labels_df), [*rows, ("none", None)])
    assert_same_rows(
        get_consistent_labels(labels_df), [("hot", 1), ("odd", 0), ("gone", 1)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "training_set",
        "feature_backfill",
        "income_profile",
        "scoring_features",
        "commitment_burden",
        "risky_spend_consistency",
        "monthly_cash_flow",
        "impute_features",
        "normalise_features",
    ],
)
def test_features_match_sql_on_dirty_multi_year_ledger(spark, tmp_path, name):
    labels = [("C1", 1), ("C1", 0), ("C2", None)]
    input_dir = write_all_tables(
        tmp_path, {"ledger": random_ledger(400), "customer_labels": labels}
    )
    expected = run_sql(input_dir, getattr(features_sql, name.upper()))
    assert_same_rows(getattr(queries, name)(spark, input_dir), expected)


def test_credit_can_stay_in_lookback_window_for_three_snapshots(spark):
    rows = [
        txn(when="2025-01-31", amount=10),
        txn(customer="B", when="2025-02-10"),
        txn(customer=None, when="2025-03-02"),
        txn(customer="B", when="2025-06-01"),
    ]
    history_df = snapshots.build_monthly_snapshots(
        create_df(spark, "ledger", rows)
    ).filter("customer_id = 'A'")
    assert_same_rows(
        history_df.select(
            F.month("month_start"), "days_since_last_credit", "income_stability_ratio"
        ),
        [(1, 0, 1.0), (2, 10, 1.0), (3, 30, 1.0), (6, 121, 0.0)],
    )


def test_snapshot_diff_lists_changed_features(spark):
    late_arrival = {"landed": "2025-02-01"}
    ledger_df = create_df(
        spark,
        "ledger",
        [
            txn(customer="same"),
            txn(customer="changed", amount=None),
            txn(None, "changed", amount=0, **late_arrival),
            txn(customer="added", **late_arrival),
        ],
    )
    assert_same_rows(
        snapshots.diff_feature_snapshots(
            snapshots.build_cutoff_snapshots(ledger_df, date(2025, 2, 1))
        ),
        [
            ("same", "same", []),
            ("changed", "changed", ["avg_amount"]),
            ("added", "added", []),
        ],
    )
    unchanged_df = snapshots.diff_feature_snapshots(
        snapshots.build_cutoff_snapshots(ledger_df, date(2030, 1, 1))
    )
    assert to_tuples(unchanged_df.select("change_kind")) == [("same",)] * 3


def test_constant_amounts_have_zero_volatility(spark):
    ledger_df = create_df(
        spark, "ledger", [txn(amount="-0.10")] * 101 + [txn(customer="B")]
    )
    assert sorted(to_tuples(spending.amount_volatility(ledger_df))) == [
        ("A", 0.0, 0.0, None),
        ("B", None, None, None),
    ]


def test_risk_band_thresholds_tolerate_floating_point_error(spark):
    rows = [
        (0.5 - 1e-12, 1 + 1e-12, 29),
        (1.0, 0.0, 30),
        (1.01, 0.99, None),
        (None, None, 0),
    ]
    schema = "debit_to_credit_ratio double, income_stability_ratio double, days_since_last_credit int"
    assert_same_rows(
        exploration.with_risk_bands(create_literal_df(spark, rows, schema)).select(
            *exploration.BANDS
        ),
        [
            ("moderate", "stable", 1),
            ("moderate", "none", 0),
            ("high", "declining", 0),
            ("unknown", "unknown", 1),
        ],
    )


def test_scaling_handles_constant_and_all_null_columns(spark):
    rows = [(1.0, 0.1, None), (None, 0.1, None), (3.0, None, None)]
    df = create_literal_df(spark, rows, "varied double, constant double, void double")
    standard = preprocessing.fit_standard_scaling(df, df.columns)
    min_max = preprocessing.fit_range_scaling(df, df.columns)
    assert_same_rows(
        preprocessing.apply_scaling(df, standard), [(-1, 0, 0), (0, 0, 0), (1, 0, 0)]
    )
    assert_same_rows(
        preprocessing.apply_scaling(df, min_max),
        [(0, 0, None), (None, 0, None), (1, None, None)],
    )
