"""Test CSV ingestion and file exports. The malformed files are synthetic test data."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from tallyrisk.plans import datasets, file_audit, refresh
from tallyrisk.plans.training_set import PREVIEW, TRAINING_SET, explore, prepare
from tallyrisk.policy import AuditPolicy
from tallyrisk.queries import features, scoring
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN, TRANSACTION_COLUMNS
from tallyrisk.session import default_settings
from tallyrisk.sources import tables
from tallyrisk.sources.csv_files import read_csv_files
from tallyrisk.sources.exports import write_export
from tallyrisk.sources.store import TableStore
from tests.support import assert_same_rows, at, data_dir, to_tuples
from tests.test_features import SAMPLE_TRAINING_SET, SAMPLE_TRANSACTIONS

HEADER = ",".join(TRANSACTION_COLUMNS)
RAGGED_ROW = "T2,C1,2025-02-02T10:00:00,-50,debit,ACME LTD, RENT"
SAMPLE_LABELS = f"{CUSTOMER_ID_COLUMN},{LABEL_COLUMN}\n" + "".join(
    f"{r[0]},{r[-1]}\n" for r in SAMPLE_TRAINING_SET
)


def write(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("text", ["SHOP", '"two\nlines, ""quoted"""'])
def test_ragged_records_are_quarantined_with_raw_text(spark, tmp_path, text):
    valid_row = f"T1,C1,2025-02-01T10:00:00,-5,debit,{text}"
    ledger_path = write(
        tmp_path / "ledger.csv", f"{HEADER}\r\n{RAGGED_ROW}\r\n{valid_row}\r\n\r\nT3,C1"
    )
    store = prepare(
        spark,
        ledger_path,
        write(tmp_path / "l.csv", SAMPLE_LABELS),
        str(tmp_path / "out"),
    )
    assert store.notes["ragged_transactions"] == 2
    quarantine_df = store.read("ragged_transactions").select("reason", "record")
    assert_same_rows(quarantine_df, [("ragged", RAGGED_ROW), ("ragged", "T3,C1")])
    assert to_tuples(store.read(TRAINING_SET).select("txn_count", "total_debit")) == [
        (1, -5)
    ]


def test_timestamp_parsing_requires_full_date(spark, tmp_path):
    timestamps = [
        "2031",
        "2031-05",
        "2025-02-01",
        "2025-02-01 10:00",
        "2025-02-01T10:00:00.5",
        "10:00",
    ]
    records = "".join(f"T{n},A,{ts},1,credit,x\n" for n, ts in enumerate(timestamps))
    ledger_df = tables.read_ledger(
        spark, write(tmp_path / "ledger.csv", f"{HEADER}\n{records}")
    )
    parsed = [row[2] for row in sorted(to_tuples(ledger_df))]
    assert parsed == [None, None, *map(at, timestamps[2:5]), None]


def test_all_jobs_compute_identical_features_from_same_file(spark, tmp_path):
    records = "T1,A,2025-02-01T10:00:00,0.004,credit,SALARY\nT2,A,2025-02-03T10:00:00,-1,debit,x"
    ledger_path = write(tmp_path / "ledger.csv", f"{HEADER}\n{records}")
    labels_path = write(tmp_path / "labels.csv", SAMPLE_LABELS)
    prepared_df = prepare(spark, ledger_path, labels_path, str(tmp_path / "a")).read(
        TRAINING_SET
    )
    assert prepared_df.first().flag_consistent_salary == 1
    refreshed_df = refresh.initialise(
        spark, ledger_path, labels_path, str(tmp_path / "b")
    ).read(TRAINING_SET)
    assert_same_rows(refreshed_df, prepared_df)
    snapshots_df = datasets.backfill(spark, ledger_path, str(tmp_path / "c")).read(
        datasets.SNAPSHOTS
    )
    assert_same_rows(snapshots_df.drop("month_start"), prepared_df.drop(LABEL_COLUMN))


def test_single_line_and_multiline_csv_files_are_read_in_splits(spark, tmp_path):
    records = "".join(f'{n},"a, ""b""",5" nail\n' for n in range(200))
    write(tmp_path / "in" / "plain [1].csv", f"﻿n,text,note\n{records}")
    write(tmp_path / "in" / "breaks.csv", f'text,n,note\n{records}"x\ny",7,\n')
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result = read_csv_files(spark, str(tmp_path / "in"), ["n", "text"])
    split_counts_df = (
        result.records.select("file", "place.split").distinct().groupBy("file").count()
    )
    assert [count for _, count in sorted(to_tuples(split_counts_df))] == [5, 5]
    rows = to_tuples(result.records.orderBy("file", "place").select("n", "text"))
    assert rows[200:] == [("7", "x\ny"), *((str(n), 'a, "b"') for n in range(200))]
    assert all(file.endswith(".parquet") for file in result.records.inputFiles())


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_split_read_of_multiline_csv_matches_unsplit_read(spark, tmp_path, line_end):
    fields = [
        "x",
        "",
        '""',
        '"a, ""b"""',
        '5" by 6"',
        '"x\ny"',
        '"\n"',
        '"\n\n1,2,3\n""q"",\n"',
    ]
    fields += ['"x\r\ny\rz"', '",\n,"', " é ", "#", "one,too many"]
    rng = random.Random(0)
    records = [f"{n},{rng.choice(fields)},{rng.choice(fields)}" for n in range(300)]
    records[100:100] = ["", "short", '#,"' + "longer than a split\n" * 200 + '",end']
    path = write(tmp_path / "in.csv", line_end.join(["﻿n,text,note", *records]))
    unsplit = read_csv_files(spark, path, ["n", "text", "note"])
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        split = read_csv_files(spark, path, ["n", "text", "note"])
    assert split.records.select("place.split").distinct().count() > 5
    actual, expected = (
        to_tuples(result.records.orderBy("place").drop("place"))
        for result in (split, unsplit)
    )
    assert actual == expected and len(actual) > 200
    assert_same_rows(split.ragged, unsplit.ragged)


def test_csv_round_trip_preserves_generated_ledger(spark, tmp_path):
    ledger_df = tables.read_table(spark, data_dir("sf0.01"), "ledger_raw").drop(
        "landed_on"
    )
    write_export(ledger_df, str(tmp_path), "ledger.csv", "csv")
    reloaded_df = tables.read_raw_ledger(spark, str(tmp_path / "ledger.csv"))
    assert_same_rows(reloaded_df, ledger_df.replace("", None))


def test_audit_produces_previews_profile_issues_and_summaries(spark, tmp_path):
    input_dir = tmp_path / "transactions.csv"
    write(input_dir / "a.csv", f"{SAMPLE_TRANSACTIONS}{RAGGED_ROW}\n")
    write(input_dir / "b.csv", "transaction_id;amount\nT1;5\n")
    write(input_dir / "c.csv", f'{HEADER}\nT9,C1,,1,credit,"cut sh')
    labels_path = write(tmp_path / "labels.csv", SAMPLE_LABELS)
    policy = AuditPolicy(datetime(2025, 6, 1))
    store = file_audit.audit_files(
        spark, str(input_dir), labels_path, str(tmp_path / "out"), policy
    )

    metrics = {
        tuple(row[:3]): row.value
        for row in file_audit.read_audit_metrics(store).collect()
    }
    expected = {
        ("transactions", "input", "files"): 1,
        ("transactions", "input", "unloadable_files"): 2,
        ("transactions", "input", "records"): 10,
        ("transactions", "input", "ragged_records"): 1,
        ("transactions", "profile", "amount.q50"): 440.005,
        ("transactions", "profile", "customer_id.top_count"): 3,
        ("transactions", "summary", "net_amount"): 11484.02,
        ("transactions", "summary", "span_days"): 3,
        ("labels", "summary", "default_rate"): 0.4,
    }
    assert len(metrics) == 80 and {
        key: metrics[key] for key in expected
    } == pytest.approx(expected)
    assert not any(value for key, value in metrics.items() if key[1] == "issues")
    preview_df = store.read("preview_transactions").select("transaction_id")
    assert to_tuples(preview_df) == [("T00001",), ("T00002",), ("T00003",)]
    assert store.read("preview_labels").count() == 3


def test_exploration_previews_the_training_set(spark, tmp_path):
    ledger_path = write(tmp_path / "ledger.csv", SAMPLE_TRANSACTIONS)
    store = prepare(
        spark,
        ledger_path,
        write(tmp_path / "l.csv", SAMPLE_LABELS),
        str(tmp_path / "out"),
    )
    exploration_store = explore(spark, store.root, str(tmp_path / "explored"))
    assert_same_rows(exploration_store.read(PREVIEW), SAMPLE_TRAINING_SET)


@pytest.mark.parametrize(
    ("query", "name", "file_format"),
    [
        (features.training_set, "training_set", "csv"),
        (features.feature_backfill, "snapshots", "parquet"),
        (scoring.batch_scores, "scores", "json"),
    ],
)
def test_direct_read_returns_only_latest_export(
    spark, tmp_path, query, name, file_format
):
    write(tmp_path / "keep.txt", "mine")
    previous_count = query(spark, data_dir("sf0.01"), str(tmp_path)).count()
    latest_count = query(spark, data_dir("sf0.001"), str(tmp_path)).count()

    def count_rows(path) -> int:
        return spark.read.load(str(path), file_format, header=True).count()

    assert count_rows(tmp_path / name) == latest_count < previous_count
    assert (tmp_path / "keep.txt").read_text() == "mine"
    (replaced_dir,) = (tmp_path / "_replaced").glob(f"{name}-*")
    assert count_rows(replaced_dir) == previous_count
    assert str(replaced_dir) in TableStore(spark, str(tmp_path)).unused_folders()
