"""Tests for the table store, version registry and shared workspace."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path

import pytest

from tallyrisk.session import default_settings
from tallyrisk.sources import tables, workspace
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.versions import VersionRegistry
from tests.support import assert_same_rows, append_table_file, to_tuples


def test_writes_become_visible_atomically_on_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("a", spark.range(1))
    store.commit(step=1)
    store.replace("a", spark.range(2))
    store.append("b", spark.range(3))

    reader = TableStore(spark, str(tmp_path))
    assert (reader.read("a").count(), "b" in reader, reader.notes) == (
        1,
        False,
        {"step": 1},
    )
    store.commit(step=2)
    assert reader.read("a").count() == 1
    latest = TableStore(spark, str(tmp_path))
    assert (latest.read("a").count(), latest.read("b").count()) == (2, 3)
    assert latest.unused_folders() == reader.folders("a")


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit(by="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(by="second")
    assert TableStore(spark, str(tmp_path)).notes == {"by": "first"}


def test_store_opens_at_latest_commit(spark, tmp_path):
    for commit_number in range(1, 20):
        TableStore(spark, str(tmp_path)).commit(number=commit_number)
        latest = TableStore(spark, str(tmp_path))
        assert (latest.commits, latest.notes) == (
            commit_number,
            {"number": commit_number},
        )


def test_pinned_settings_cannot_change(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.pin(words=("a", "b"))
    store.commit()
    TableStore(spark, str(tmp_path)).pin(words=("a", "b"))
    with pytest.raises(ValueError, match="words"):
        TableStore(spark, str(tmp_path)).pin(words=("a",))


def test_replace_preserves_unmanaged_files_in_output_dir(spark, tmp_path):
    unmanaged_file = tmp_path / "a" / "keep.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("mine")
    store = TableStore(spark, str(tmp_path))
    store.replace("a", spark.range(2))
    assert store.read("a").count() == 2 and unmanaged_file.read_text() == "mine"


def test_append_allows_new_columns_and_rejects_missing_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.range(1))
    store.append("t", spark.range(1, 2).selectExpr("id", "'x' AS note"))
    assert_same_rows(store.read("t"), [(0, None), (1, "x")])
    with pytest.raises(ValueError, match="note"):
        store.append("t", spark.range(1))
    with pytest.raises(LookupError):
        store.read("other")


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyrisk.sources.store.MERGE_FOLDERS", 3)
    for i in range(10):
        store = TableStore(spark, str(tmp_path))
        store.append(
            "t", spark.range(i, i + 1).selectExpr("id", "id % 2 AS odd"), "odd"
        )
        store.commit()
    assert len(store.folders("t")) == 2
    assert_same_rows(store.read("t"), [(i, i % 2) for i in range(10)])


def test_rewrite_partitions_preserves_files_in_unaffected_partitions(spark, tmp_path):
    days = [date(2025, 1, 1), date(25, 1, 2), date(2025, 1, 3), None]
    df = tables.create_literal_df(spark, enumerate(days), "n int, day date")
    store = TableStore(spark, str(tmp_path))
    store.replace("t", df, partition_by="day")
    original_files = set(store.read("t").inputFiles())

    def transform(affected_df):
        return affected_df.filter("n <> 2").selectExpr("n + 10 AS n", "day")

    store.rewrite_partitions("t", df.filter("n > 0"), transform)
    assert_same_rows(store.read("t"), [(0, days[0]), (11, days[1]), (13, None)])
    (unchanged_file,) = original_files & set(store.read("t").inputFiles())
    assert "day=2025-01-01" in unchanged_file


def test_versions_are_immutable_and_listed_only_when_published(spark, tmp_path):
    registry = VersionRegistry(spark, str(tmp_path))
    registry.draft().replace("rows", spark.range(99))
    assert VersionRegistry(spark, str(tmp_path)).names == []
    for row_count in (1, 2):
        draft = registry.draft()
        draft.replace("rows", spark.range(row_count))
        registry.publish(draft)
    registry.roll_back("v1.0")

    reader = VersionRegistry(spark, str(tmp_path))
    assert (reader.names, reader.current) == (["v1.0", "v1.1"], "v1.0")
    assert [reader.open(name).read("rows").count() for name in (None, "v1.1")] == [1, 2]
    with pytest.raises(FileExistsError):
        reader.draft("v1.1")
    with pytest.raises(LookupError):
        reader.roll_back("v9.9")
    with pytest.raises(ValueError):
        reader.draft("../elsewhere")


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    df = workspace.materialise(spark.range(3))
    assert str(checkpoint_dir) in workspace.new_run_dir(spark, "job")
    assert any(checkpoint_dir.glob("*/rdd-*")) and df.count() == 3


def test_default_settings_respect_user_config_and_persist_until_last_context_exits(
    spark,
):
    default_key = "tallyrisk.test.setting"
    user_key = "spark.sql.shuffle.partitions"
    first_context, second_context = (
        default_settings(spark, {default_key: "on", user_key: "99"}) for _ in range(2)
    )
    with ExitStack() as stack:
        stack.enter_context(first_context)
        with second_context:
            stack.close()
            assert (spark.conf.get(default_key), spark.conf.get(user_key)) == (
                "on",
                "8",
            )
    assert (spark.conf.get(default_key, None), spark.conf.get(user_key)) == (None, "8")


def test_cluster_does_not_fall_back_to_local_temp_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace._create_temp_dir("yarn")


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    labels_path = tmp_path / "labels.csv"
    labels_path.write_text(
        "note,defaulted_within_90d,customer_id\nx,1.0,A \ny,0.5,B\nz,yes,N/A\n"
    )
    assert to_tuples(tables.read_labels(spark, str(labels_path))) == [
        ("A ", 1),
        ("B", None),
        (None, None),
    ]
    with pytest.raises(ValueError, match="transaction_id"):
        tables.read_ledger(spark, str(labels_path))


def test_parquet_input_with_missing_columns_is_rejected(spark, tmp_path):
    labels_path = append_table_file(tmp_path, "customer_labels", [("A", 1)])
    for read in (tables.read_ledger, tables.read_raw_ledger, tables.read_requests):
        with pytest.raises(ValueError, match="lacks the columns"):
            read(spark, labels_path)
