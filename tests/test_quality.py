"""Tests for the data quality audit and ingestion alerts. All invalid values are synthetic."""

from datetime import date, datetime

from tallyrisk.operators import integrity, monitoring, quality
from tallyrisk.plans.audit import REPORT, audit
from tallyrisk.plans.training_set import TRAINING_SET, prepare_audited
from tallyrisk.policy import AuditPolicy
from tallyrisk.queries import quality_sql, repair_sql
from tallyrisk.schemas import TRANSACTION_COLUMNS
from tests.support import (
    assert_same_rows,
    append_table_file,
    create_df,
    random_ledger,
    run_sql,
    to_tuples,
    txn,
)

POLICY = AuditPolicy(now=datetime(2025, 6, 1))
DAY = "2025-03-04T09:30:00"

INVALID_TRANSACTIONS = f"""{",".join(TRANSACTION_COLUMNS)}
T1,A,{DAY},-5,debit,"TWO
LINES, ""QUOTED"" \\"
T2,A,{DAY},-5,debit,N/A
T2,A,{DAY},-5,debit,
T2,A,{DAY},-5.0,debit,
T3,A,yesterday,lots,debit,SHOP
T4,A,{DAY},1000000.01,Credit,SHOP
T5,A,2026-06-01T00:00:01,-0.00,debit,SHOP
T6,A,1999-12-31T23:59:59,-1,credit,SHOP
T7,STRANGER,{DAY},0.004,debit,SHOP
"""
INVALID_LABELS = "customer_id,defaulted_within_90d\nA,1\nA,1.0\nA,yes\nIDLE,NA\n"


def raw(
    amount="-1",
    when=DAY,
    kind="debit",
    transaction_id="T1",
    customer="A",
    text="SHOP",
    day=1,
):
    return (transaction_id, customer, when, amount, kind, text, date(2025, 3, day))


def test_audit_detects_every_issue_type_in_csv_files(spark, either_join, tmp_path):
    ledger_path = tmp_path / "transactions.csv"
    labels_path = tmp_path / "labels.csv"
    ledger_path.write_text(INVALID_TRANSACTIONS)
    labels_path.write_text(INVALID_LABELS)

    store = audit(
        spark, str(ledger_path), str(labels_path), str(tmp_path / "audit"), POLICY
    )

    expected_counts = dict.fromkeys(range(1, 19), 1) | {2: 3, 4: 2, 6: 2, 8: 2}
    assert to_tuples(store.read(REPORT).select("rule_no", "issue_count")) == list(
        expected_counts.items()
    )
    assert to_tuples(store.read(REPORT).select("rule_no", "threshold").dropna()) == [
        (11, 1e6)
    ]
    assert store.read("repeated_transactions").count() == 3
    assert (
        store.read("label_violations").filter("defaulted_within_90d = 'yes'").count()
        == 1
    )
    assert_same_rows(
        store.read("unmatched_customers"),
        [("STRANGER", "transactions"), ("IDLE", "labels")],
    )
    assert_same_rows(
        store.read("missing_cells"),
        [
            ("transactions", "description", 3, 1 / 3),
            ("labels", "defaulted_within_90d", 1, 0.25),
        ],
    )


def test_audit_report_is_empty_for_valid_typed_tables(spark, tmp_path):
    ledger_path = append_table_file(
        tmp_path, "ledger", [txn("T1"), txn("T2", when="2025-01-01T10:00:00.25")]
    )
    labels_path = append_table_file(tmp_path, "customer_labels", [("A", 0)])
    assert (
        audit(spark, ledger_path, labels_path, str(tmp_path / "audit"), POLICY)
        .read(REPORT)
        .isEmpty()
    )


def test_boundary_and_missing_values_are_not_rule_violations(spark):
    rows = [
        raw("-1000000"),
        raw("-0.004"),
        raw(when="2026-06-01T00:00:00"),
        raw(when="2000-01-01T00:00:00"),
        raw("N/A", when=None),
    ]
    assert quality.find_rule_violations(
        create_df(spark, "ledger_raw", rows), POLICY
    ).isEmpty()


def test_prepare_audited_reconciles_row_counts(spark, tmp_path):
    rows = [
        raw("-1"),
        raw("-1.0", day=2),
        raw("-2"),
        raw("7", kind="credit", customer="UNLABELLED", when="2025-03-14T09:30:00"),
        raw("0", when="2199-01-01T00:00:00"),
        raw(transaction_id="null"),
    ]
    input_paths = append_table_file(tmp_path, "ledger_raw", rows), append_table_file(
        tmp_path, "customer_labels", [("A", 1)]
    )
    store = prepare_audited(spark, *input_paths, str(tmp_path / "out"), POLICY)
    expected_counts = {
        "input_rows": 6,
        "quarantined_rows": 2,
        "repeated_rows": 1,
        "kept_rows": 3,
    }
    assert store.notes == expected_counts
    assert_same_rows(
        store.read("quarantine").select("reason"),
        [("zero_amount,future_date",), ("missing_transaction_id",)],
    )
    training_df = store.read(TRAINING_SET).select(
        "customer_id", "total_debit", "days_since_last_credit"
    )
    assert to_tuples(training_df) == [("A", -3.0, 11)]


def test_duplicate_detection_and_deduplication_match_sql(spark, either_join, tmp_path):
    rows = random_ledger(300) + [txn("T7")] * 150
    append_table_file(tmp_path, "ledger", rows)
    ledger_df = create_df(spark, "ledger", rows)
    expected_duplicates = run_sql(tmp_path, quality_sql.DUPLICATE_TRANSACTION_ROWS)
    assert_same_rows(
        integrity.duplicate_transaction_rows(ledger_df), expected_duplicates
    )
    assert_same_rows(
        integrity.dedupe_ledger(ledger_df), run_sql(tmp_path, repair_sql.DEDUPE_LEDGER)
    )


def test_customer_id_matching_is_exact_and_null_safe(spark):
    ledger_df = create_df(
        spark,
        "ledger",
        [txn(customer=customer_id) for customer_id in (None, None, "A", "a", "A ")],
    )
    labels_df = create_df(spark, "customer_labels", [("A", None), ("B", 1)])
    labels_with_null_id_df = create_df(spark, "customer_labels", [("A", 0), (None, 0)])
    assert_same_rows(
        integrity.customers_missing_labels(ledger_df, labels_df), zip([None, "a", "A "])
    )
    assert_same_rows(
        integrity.customers_missing_labels(ledger_df, labels_with_null_id_df),
        zip(["a", "A "]),
    )
    assert_same_rows(
        integrity.customers_without_transactions(ledger_df, labels_df), [("B",)]
    )


def test_missing_values_alert_only_above_20_percent_in_critical_columns(spark):
    rows = [
        raw("NA", None, text=""),
        raw("", text=""),
        raw(text=""),
        raw("lots"),
        raw(),
    ]
    alerts_df = monitoring.missing_value_alerts(create_df(spark, "ledger_raw", rows))
    assert to_tuples(
        alerts_df.filter("alert").select("column_name", "missing_count")
    ) == [("amount", 2)]


def test_volume_alerts_handle_empty_days_and_zero_baseline(spark):
    daily_counts = {1: 4, 2: 4, 3: 6, 6: 1}
    rows = [
        txn(when=f"2025-01-0{day}")
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    daily_volume_df = monitoring.detect_volume_anomalies(
        create_df(spark, "ledger", [*rows, txn(when=None)]), days=2
    )
    assert [row[1:] for row in sorted(to_tuples(daily_volume_df))] == [
        (4, None, False),
        (4, None, False),
        (6, 4.0, False),
        (0, 5.0, True),
        (0, 3.0, True),
        (1, 0.0, True),
    ]


def test_id_variants_map_to_labelled_or_most_frequent_spelling(spark, either_join):
    customer_ids = ["A", "a ", "a ", "b", "b", "B", "alone", None]
    ledger_df = create_df(
        spark, "ledger", [txn(customer=customer_id) for customer_id in customer_ids]
    )
    labels_df = create_df(spark, "customer_labels", [("A", 1), ("alone", 0), (None, 0)])
    assert_same_rows(
        integrity.customer_id_variants(ledger_df, labels_df),
        [
            ("A", 1, 1, "A", 2),
            ("a ", 2, 0, "A", 2),
            ("b", 2, 0, "b", 2),
            ("B", 1, 0, "b", 2),
        ],
    )


def test_delivery_date_range_allows_landing_date_and_previous_seven_days(spark):
    rows = [
        txn(when="2025-01-10T23:59:59", landed="2025-01-10"),
        txn(when="2025-01-03T00:00:00", landed="2025-01-10"),
        txn(when="2025-01-12T00:00:00", landed="2025-01-11"),
        txn(when="2025-01-03T23:59:59", landed="2025-01-11"),
        txn(when=None, landed="2025-01-12"),
    ]
    ranges_df = monitoring.compute_delivery_date_ranges(
        create_df(spark, "ledger", rows)
    )
    actual = [
        row[1:] for row in sorted(to_tuples(ranges_df.drop("earliest", "latest")))
    ]
    assert actual == [(2, 0, 0, False), (2, 1, 1, True), (0, 0, 0, False)]
