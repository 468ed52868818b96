"""Tests for missing-value imputation."""

import pytest

from tallyrisk.operators import ranks, repair
from tallyrisk.plans import audit
from tallyrisk.queries import repair_sql
from tallyrisk.schemas import TRANSACTION_COLUMNS
from tests.support import (
    assert_same_rows,
    at,
    append_table_file,
    create_df,
    random_ledger,
    run_sql,
    to_tuples,
    txn,
)


def estimates(spark, rows, strategy):
    imputed_df = repair.impute_times(create_df(spark, "ledger", rows), strategy)
    return imputed_df.select("transaction_id", "imputed_timestamp", "method")


def test_imputes_timestamps_from_neighbours_in_id_order(spark, either_ranking):
    rows = [
        txn("T9", when="2025-01-01T00:00:00"),
        txn("T0009", when="2025-01-01T00:00:20"),
        txn("T900000000000", when="2025-01-01T00:00:05"),
        *(txn(txn_id, when=None) for txn_id in ("T1", "T9", "T10", "M7")),
        *(txn(txn_id, when=None) for txn_id in ("T" + "9" * 18, "T" + "1" * 19)),
        txn("T5", "alone", None),
    ]
    assert_same_rows(
        estimates(spark, rows, "neighbours"),
        [
            ("T1", at("2024-12-31T23:59:50"), "before"),
            ("T9", at("2024-12-31T23:59:55"), "before"),
            ("T10", at("2025-01-01T00:00:02"), "between"),
            ("T" + "9" * 18, at("2025-01-01T00:00:15"), "after"),
            ("T" + "1" * 19, None, "dropped"),
            ("M7", None, "dropped"),
            ("T5", None, "dropped"),
        ],
    )


@pytest.mark.parametrize("bits", [0, 3, 16])
def test_repair_is_independent_of_slice_size(spark, tmp_path, monkeypatch, bits):
    monkeypatch.setattr(ranks, "MAX_WINDOW_ROWS", 2**bits)
    rows = random_ledger(600, seed=bits)
    append_table_file(tmp_path, "ledger", rows)
    repaired_df = repair.repair_ledger(create_df(spark, "ledger", rows))
    assert_same_rows(repaired_df, run_sql(tmp_path, repair_sql.REPAIR_LEDGER))


def test_median_imputation_uses_customer_then_ledger_median_or_drops_row(
    spark, either_join, either_ranking
):
    undated_rows = [txn("T1", "A", None), txn("T2", "B", None)]
    dated_rows = [
        txn(when="1969-12-31T23:59:58"),
        txn(when="1969-12-31T23:59:59"),
        txn(customer="C", when="2025-01-01T00:00:00"),
        txn(when="2030-01-01T00:00:00", amount=None),
    ]
    assert_same_rows(
        estimates(spark, undated_rows + dated_rows, "median"),
        [
            ("T1", at("1969-12-31T23:59:58"), "customer"),
            ("T2", at("1969-12-31T23:59:59"), "ledger"),
        ],
    )
    assert_same_rows(
        estimates(spark, undated_rows, "median"),
        [("T1", None, "dropped"), ("T2", None, "dropped")],
    )


def test_fills_null_types_and_descriptions_without_overwriting_values(spark):
    rows = [
        txn("T1", amount=5, kind=None, text="RENT"),
        txn("T2", amount=0, kind=None, text="Atm-Fee"),
        txn("T3", amount=0, kind=None, text="RENT PAYMENT"),
        txn("T4", amount=0, kind=None, text=None),
        txn("T5", amount=-5, kind=None, text=None),
        txn("T6", kind="transfer", text=None),
        txn("T7", kind="", text=""),
    ]
    repaired_df = repair.repair_ledger(create_df(spark, "ledger", rows))
    assert [row[4:] for row in sorted(to_tuples(repaired_df))] == [
        ("credit", "RENT", False, True, False),
        ("debit", "Atm-Fee", False, True, False),
        (None, "RENT PAYMENT", False, False, False),
        (None, "UNKNOWN TRANSACTION", False, False, True),
        ("debit", "DEBIT TRANSACTION", False, True, True),
        ("transfer", "TRANSFER TRANSACTION", False, False, True),
        ("", "", False, False, False),
    ]


@pytest.mark.parametrize(
    ("strategy", "text"), [("unknown", "UNKNOWN TRANSACTION"), ("keep", None)]
)
def test_fill_descriptions_supports_unknown_and_keep_strategies(spark, strategy, text):
    filled_df = repair.fill_descriptions(
        create_df(spark, "ledger", [txn(text=None)]), strategy
    )
    assert to_tuples(filled_df.select("description", "description_missing")) == [
        (text, True)
    ]


def test_repair_job_reports_row_counts_and_is_idempotent(spark, tmp_path):
    ledger_path = append_table_file(tmp_path, "ledger", random_ledger(300))
    store = audit.repair(spark, ledger_path, str(tmp_path / "out"), times="median")
    first_pass_df = store.read(audit.REPAIRED)
    assert (
        store.notes["kept_rows"]
        == first_pass_df.count()
        == 300 - store.notes["dropped_rows"]
    )
    assert (
        store.notes["times_filled"] == first_pass_df.filter("time_filled").count() > 0
    )
    second_pass_df = repair.repair_ledger(first_pass_df)
    assert_same_rows(
        second_pass_df.select(*TRANSACTION_COLUMNS),
        first_pass_df.select(*TRANSACTION_COLUMNS),
    )
