"""Tests for upserts, incremental refreshes, dataset versioning and resumable pipeline runs."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tallyrisk.plans import audit, datasets, full_run, refresh, upserts
from tallyrisk.plans.training_set import TRAINING_SET
from tallyrisk.policy import AuditPolicy
from tallyrisk.queries import AUDIT_TIME, features_sql, maintenance, maintenance_sql
from tallyrisk.queries.profiling_sql import EXPLORATION_REPORT
from tallyrisk.queries.quality_sql import QUALITY_REPORT
from tallyrisk.queries.scoring_sql import BATCH_SCORES
from tallyrisk.schemas import FEATURES
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.tables import table_paths
from tallyrisk.sources.versions import VersionRegistry
from tests.support import (
    assert_same_rows,
    data_dir,
    append_table_file,
    write_all_tables,
    label_update,
    random_ledger,
    count_rows_read,
    count_rows_shuffled,
    run_sql,
    stop_at_commit,
    to_tuples,
    txn,
    update,
)


def test_merge_handles_replays_out_of_order_updates_and_interruption(
    spark, either_join, tmp_path
):
    rows = [
        txn("T1"),
        txn("T1", when=None),
        txn("T2", when="2024-06-01"),
        txn(None),
        txn(None),
    ]
    updates = [
        update(2, txn("T1", "B", "2025-02-01", 20)),
        update(1, txn("T1", "B", "2025-03-01", 10)),
        update(3, txn("T3", amount=None)),
        update(3, txn("T3", amount=None)),
        update(4, txn(None)),
    ]
    ledger_path = append_table_file(tmp_path, "ledger", rows)
    output_dir = str(tmp_path / "out")
    updates_path = append_table_file(tmp_path, "ledger_updates", updates)

    def run_merge(path):
        merged_df = upserts.merge_ledger(spark, ledger_path, path, output_dir)
        return merged_df.select("transaction_id", "amount", "merge_action")

    with stop_at_commit(2):
        run_merge(updates_path)
    interrupted_df = upserts.LedgerTable(TableStore(spark, output_dir)).read()
    assert_same_rows(
        interrupted_df.select(*interrupted_df.columns[:6]), [row[:6] for row in rows]
    )

    unchanged_rows = [("T2", -1, "kept"), (None, -1, "kept"), (None, -1, "kept")]
    assert_same_rows(
        run_merge(updates_path),
        [("T1", 20, "updated"), ("T3", None, "inserted"), *unchanged_rows],
    )
    assert_same_rows(
        run_merge(updates_path),
        [("T1", 20, "updated"), ("T3", None, "updated"), *unchanged_rows],
    )
    stale_path = append_table_file(tmp_path / "late", "ledger_updates", updates[1:2])
    assert_same_rows(
        run_merge(stale_path),
        [("T1", 20, "kept"), ("T3", None, "kept"), *unchanged_rows],
    )

    store = TableStore(spark, output_dir)
    assert to_tuples(store.read("rejected_updates").select("update_id")) == [(4,)]
    unchanged_files = set(interrupted_df.inputFiles()) & set(
        store.read("ledger").inputFiles()
    )
    assert ["2024-06-01" in file for file in unchanged_files] == [True]


def test_stale_label_update_does_not_overwrite_newer_label(spark, tmp_path):
    existing_labels = [
        ("A", 0),
        ("B", 1),
        ("B", 7),
        ("C", 0),
        ("C", 1),
        ("D", 1),
        ("E", 0),
        ("E", 1),
    ]
    updates = [(5, "A", 1), (6, "A", 9), (7, "B", 1), (8, "C", 0), (9, None, 1)]
    labels_path = append_table_file(tmp_path, "customer_labels", existing_labels)
    output_dir = str(tmp_path / "out")
    updates_path = append_table_file(
        tmp_path, "label_updates", [label_update(*row) for row in updates * 2]
    )
    stale_path = append_table_file(
        tmp_path / "late", "label_updates", [label_update(4, "A", 0)]
    )
    for batch_path in (updates_path, updates_path, stale_path):
        assert_same_rows(
            upserts.merge_labels(spark, labels_path, batch_path, output_dir),
            [
                ("A", 1, 0, "changed"),
                ("B", 1, 1, "confirmed"),
                ("C", 0, None, "inserted"),
                ("D", 1, 1, "kept"),
            ],
        )
    assert TableStore(spark, output_dir).read("rejected_label_updates").count() == 2


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    latest_txn = txn("LAST", "vanishes", "2031-01-01", 5, "credit", "CASINO")
    tables = {
        "ledger": [*random_ledger(300), latest_txn],
        "customer_labels": [("C1", 0), ("C2", 1)],
    }
    input_dir = write_all_tables(tmp_path, tables)
    output_dir = str(tmp_path / "out")
    updates = [update(n, row) for n, row in enumerate(random_ledger(90, seed=5))]
    batches = [
        (
            [*updates[60:], update(99, txn("LAST", "C1", None))],
            [label_update(2, "C1", 1)],
        ),
        (updates[:40], [label_update(1, "C1", 0), label_update(3, "C3", 1)]),
        (updates[30:70], []),
    ]
    refresh.initialise(
        spark, *table_paths(input_dir, "ledger", "customer_labels"), output_dir
    )
    for ledger_updates, label_updates in batches:
        paths = (
            append_table_file(tmp_path, "ledger_updates", ledger_updates),
            append_table_file(tmp_path, "label_updates", label_updates),
        )
        if not label_updates:
            with stop_at_commit(1):
                refresh.refresh(spark, *paths, output_dir)
        store = refresh.refresh(spark, *paths, output_dir, compact_every=2)
        expected = run_sql(input_dir, maintenance_sql.REFRESH_TRAINING_SET)
        assert_same_rows(store.read(TRAINING_SET), expected)
    assert store.read("applied_ledger_updates").count() == 91


def test_refresh_reads_only_data_affected_by_updates(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(days=n % 360) for n in range(7200)]
    rows = [
        txn(f"{'T' if n % 50 else 'MAN-'}{n}", f"C{n % 7}", str(d))
        for n, d in enumerate(days)
    ]
    input_dir = write_all_tables(tmp_path, {"ledger": rows})
    output_dir = str(tmp_path / "out")
    refresh.initialise(
        spark, *table_paths(input_dir, "ledger", "customer_labels"), output_dir
    )
    batch = [
        update(1, txn("MAN-50", when="2024-02-20")),
        update(2, txn("T359", when="2024-12-25")),
    ]
    paths = append_table_file(tmp_path, "ledger_updates", batch), append_table_file(
        tmp_path, "label_updates", []
    )

    assert (
        0
        < count_rows_read(spark, lambda: refresh.refresh(spark, *paths, output_dir))
        < len(rows) * 0.6
    )
    expected = run_sql(input_dir, maintenance_sql.REFRESH_TRAINING_SET)
    assert_same_rows(TableStore(spark, output_dir).read(TRAINING_SET), expected)
    assert count_rows_read(
        spark, lambda: refresh.refresh(spark, *paths, output_dir)
    ) <= 2 * len(batch)


def write_sparse_updates(directory: Path, num_rows: int) -> str:
    """Write input tables with updates to one in 200 transactions, covering every ledger month."""
    rows = [
        txn(f"T{n}", f"C{n % 200}", f"2024-0{n % 3 + 1}-15") for n in range(num_rows)
    ]
    updates = [
        update(n, txn(f"T{n}", "C0", "2024-02-20", 5))
        for n in range(0, num_rows + 1, 200)
    ]
    return write_all_tables(directory, {"ledger": rows, "ledger_updates": updates})


@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
def test_refresh_above_broadcast_threshold_does_not_shuffle_ledger(
    spark, either_join, tmp_path
):
    input_dir = write_sparse_updates(tmp_path, 20_000)
    output_dir = str(tmp_path / "out")
    refresh.initialise(
        spark, *table_paths(input_dir, "ledger", "customer_labels"), output_dir
    )
    paths = table_paths(input_dir, "ledger_updates", "label_updates")
    assert (
        count_rows_shuffled(spark, lambda: refresh.refresh(spark, *paths, output_dir))
        < 15_000
    )
    expected = run_sql(input_dir, maintenance_sql.REFRESH_TRAINING_SET)
    assert_same_rows(TableStore(spark, output_dir).read(TRAINING_SET), expected)


def test_history_reconstructs_ledger_as_of_any_update(spark, either_ranking, tmp_path):
    rows = [txn("T1", amount=1), txn("T1", amount=1), txn(None, amount=2)]
    changes_by_id = {
        7: ("T1", 70),
        5: ("T1", 50),
        9: ("T1", 50),
        6: ("T2", 60),
        8: (None, 80),
    }
    updates = [
        update(n, txn(key, amount=amount)) for n, (key, amount) in changes_by_id.items()
    ]
    input_dir = write_all_tables(
        tmp_path, {"ledger": rows, "ledger_updates": updates * 2}
    )
    output_dir = str(tmp_path / "out")
    maintenance.ledger_history(spark, input_dir, output_dir)
    history_df = maintenance.ledger_history(spark, input_dir, output_dir)
    assert_same_rows(
        history_df.filter("transaction_id = 'T1'").select(
            "version_no", "from_update", "to_update"
        ),
        [(0, None, 5), (0, None, 5), (1, 5, 7), (2, 7, 9), (3, 9, None)],
    )
    for update_id, expected in {4: [1, 1, 2], 5: [2, 50], 8: [2, 60, 70]}.items():
        snapshot_df = upserts.ledger_as_of(spark, output_dir, update_id)
        assert sorted(row.amount for row in snapshot_df.collect()) == expected


@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
def test_large_merge_shuffles_ledger_only_on_write(spark, either_join, tmp_path):
    input_dir = write_sparse_updates(tmp_path, 20_000)
    merged_rows = []

    def run_merge():
        merged_rows.extend(
            to_tuples(maintenance.merge_ledger_updates(spark, input_dir))
        )

    assert count_rows_shuffled(spark, run_merge) < 2.5 * 20_000
    assert_same_rows(
        merged_rows, run_sql(input_dir, maintenance_sql.MERGE_LEDGER_UPDATES)
    )


def test_interrupted_quarterly_publish_resumes_without_changing_existing_versions(
    spark, tmp_path
):
    input_dir = data_dir("sf0.001")
    root = str(tmp_path / "training_set")
    with stop_at_commit(4):
        maintenance.publish_training_versions(spark, input_dir, str(tmp_path))
    initial_versions = to_tuples(datasets.list_dataset_versions(spark, root))
    assert [row[0] for row in initial_versions] == ["v1.0"]

    versions_df = maintenance.publish_training_versions(spark, input_dir, str(tmp_path))
    expected = run_sql(input_dir, maintenance_sql.QUARTERLY_VERSION_FIGURES)
    assert_same_rows(versions_df.drop("created_at"), expected)
    assert initial_versions[0] in to_tuples(versions_df)
    assert (
        tuple(VersionRegistry(spark, root).open().notes["feature_schema"]) == FEATURES
    )
    assert_same_rows(
        datasets.read_version(spark, root),
        run_sql(input_dir, features_sql.TRAINING_SET),
    )


def test_newer_version_remains_readable_after_rollback(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    maintenance.rollback_training_set(spark, input_dir, str(tmp_path))
    newer_df = datasets.read_version(spark, str(tmp_path / "training_set"), "v1.1")
    assert_same_rows(newer_df, run_sql(input_dir, features_sql.TRAINING_SET))


def test_full_run_reports_and_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    input_dir = data_dir("sf0.001")
    run_args = (
        spark,
        full_run.Inputs.in_folder(input_dir),
        str(tmp_path),
        AuditPolicy(AUDIT_TIME),
    )
    with pytest.raises(full_run.StageFailedError, match="stage score failed"):
        full_run.run_all(*run_args, "v0.0")

    monkeypatch.setattr(
        audit, "audit", lambda *_: pytest.fail("a finished stage ran again")
    )
    stages = full_run.run_all(*run_args, "v1.0").collect()
    reference_queries = (
        QUALITY_REPORT,
        features_sql.TRAINING_SET,
        EXPLORATION_REPORT,
        BATCH_SCORES,
    )
    assert [row.stage for row in stages] == ["audit", "prepare", "explore", "score"]
    assert [row.output_rows for row in stages] == [
        len(run_sql(input_dir, sql)) for sql in reference_queries
    ]
    assert all(Path(row.output_path).is_dir() for row in stages)
    assert full_run.run_all(*run_args, "v1.0").collect() == stages

    attempts = TableStore(spark, str(tmp_path)).notes["attempts"]
    assert [attempt["succeeded"] for attempt in attempts] == [
        True,
        True,
        True,
        False,
        True,
    ]
    with pytest.raises(ValueError, match="was started with inputs"):
        full_run.run_all(
            spark, full_run.Inputs.in_folder("elsewhere"), *run_args[2:], "v1.0"
        )


def test_full_run_reruns_only_stages_with_changed_parameters(spark, tmp_path):
    run_args = spark, full_run.Inputs.in_folder(data_dir("sf0.001")), str(tmp_path)
    full_run.run_all(*run_args, AuditPolicy(AUDIT_TIME), "v1.0")
    full_run.run_all(*run_args, None, "v1.1")
    full_run.run_all(*run_args, AuditPolicy(datetime(2020, 1, 1)), "v1.1")

    attempts = TableStore(spark, str(tmp_path)).notes["attempts"]
    assert [attempt["stage"] for attempt in attempts[4:]] == ["score", "audit"]
    assert TableStore(spark, str(tmp_path / "score")).notes["model_version"] == "v1.1"
    assert (
        TableStore(spark, str(tmp_path / "audit")).notes["now"] == "2020-01-01T00:00:00"
    )
