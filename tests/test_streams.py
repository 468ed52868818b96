"""Test that streaming results are independent of ordering, batching, redelivery and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyrisk.operators.scoring import ModelError
from tallyrisk.plans.upserts import LedgerTable
from tallyrisk.policy import AuditPolicy
from tallyrisk.queries import streams, streams_sql
from tallyrisk.queries.quality_sql import ROW_RULE_VIOLATIONS
from tallyrisk.queries.scoring_sql import VALIDATE_REQUESTS
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.tables import stream_parquet
from tallyrisk.streaming import features, ingest, scoring, service
from tallyrisk.streaming.jobs import STREAMS, StreamSettings
from tests.support import (
    assert_same_rows,
    at,
    call,
    data_dir,
    append_table_file,
    write_all_tables,
    create_df,
    label_update,
    random_ledger,
    run_sql,
    stop_at_commit,
    to_tuples,
    update,
)

# Query name -> (tables that arrive incrementally, static tables loaded up front).
INPUTS = {
    "stream_scores": (["score_requests"], ["model_versions"]),
    "stream_customer_features": (["ledger"], []),
    "stream_file_ingest": (["landed_files"], []),
    "stream_ledger_upserts": (["ledger_updates"], ["ledger"]),
    "stream_quality_counts": (["ledger_raw"], []),
    "stream_service_health": (["request_log"], []),
    "stream_prediction_outcomes": (["request_log", "label_updates"], []),
}
REDELIVERED_TABLES = {
    "score_requests",
    "ledger_updates",
    "request_log",
    "label_updates",
}


def read_generated_rows(table: str) -> list[tuple]:
    rows = to_tuples(run_sql(data_dir("sf0.001"), f"FROM {table}"))
    random.Random(0).shuffle(rows)
    return rows


def remove_last_checkpoint_commit(output_dir: str) -> None:
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    last_commit = max((Path(output_dir) / "_progress" / "commits").glob("[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("name", INPUTS)
def test_out_of_order_input_across_restarts_matches_batch_sql(spark, tmp_path, name):
    streaming_tables, static_tables = INPUTS[name]
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    for table in static_tables:
        append_table_file(input_dir, table, read_generated_rows(table))
    for run in range(3):
        for table in streaming_tables:
            rows = read_generated_rows(table)
            append_table_file(
                input_dir,
                table,
                rows[run::3] + (rows[:20] if table in REDELIVERED_TABLES else []),
            )
        if run == 2:
            remove_last_checkpoint_commit(output_dir)
        result_df = getattr(streams, name)(spark, str(input_dir), output_dir)
    assert_same_rows(result_df, run_sql(input_dir, getattr(streams_sql, name.upper())))


def test_uncommitted_batch_is_not_visible_and_is_replayed_on_restart(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path)
    with stop_at_commit(1, StreamingQueryException):
        streams.stream_quality_counts(spark, input_dir, output_dir)
    assert ingest.QUARANTINE_TABLE not in TableStore(spark, output_dir)
    streams.stream_quality_counts(spark, input_dir, output_dir)
    quarantine_df = TableStore(spark, output_dir).read(ingest.QUARANTINE_TABLE)
    assert_same_rows(quarantine_df, run_sql(input_dir, ROW_RULE_VIOLATIONS))


def test_running_stream_updates_features_across_compactions(spark, tmp_path):
    rows = sorted(random_ledger(400), key=lambda row: str(row[2]))
    output_dir = str(tmp_path / "out")
    ledger_stream = stream_parquet(
        spark, append_table_file(tmp_path, "ledger", rows[100:200]), "ledger", 1
    )
    query = features.start_features(
        ledger_stream, output_dir, "100 milliseconds", compact_every=1
    )
    try:
        for batch in (rows[200:210], rows[:100], rows[210:]):
            append_table_file(tmp_path, "ledger", batch)
            query.processAllAvailable()
            expected = run_sql(tmp_path, streams_sql.STREAM_CUSTOMER_FEATURES)
            assert_same_rows(features.read_features(spark, output_dir), expected)
    finally:
        query.stop()
    assert len(TableStore(spark, output_dir).folders(features.ACTIVITY_TABLE)) == 1


def test_missing_checkpoint_fails_instead_of_skipping_input(spark, tmp_path):
    input_dir = write_all_tables(tmp_path, {"request_log": [call(1)]})
    output_dir = tmp_path / "out"
    streams.stream_service_health(spark, input_dir, str(output_dir))
    (output_dir / "_progress").rename(tmp_path / "mislaid")
    append_table_file(tmp_path, "request_log", [call(2)])
    with pytest.raises(StreamingQueryException, match="was started with stream"):
        streams.stream_service_health(spark, input_dir, str(output_dir))


def test_late_updates_do_not_overwrite_newer_compacted_updates(spark, tmp_path):
    ledger_rows = random_ledger(100)
    output_dir = str(tmp_path / "out")
    updates = [update(n, row) for n, row in enumerate(random_ledger(100, seed=1))]
    append_table_file(tmp_path, "ledger", ledger_rows)
    for batch in (updates[60:], updates[30:70], updates[:40]):
        path = append_table_file(tmp_path, "ledger_updates", batch)
    updates_stream = stream_parquet(spark, path, "ledger_updates", files_per_batch=1)
    query = ingest.start_upserts(
        create_df(spark, "ledger", ledger_rows),
        updates_stream,
        output_dir,
        compact_every=2,
    )
    query.awaitTermination()
    table = LedgerTable(TableStore(spark, output_dir))
    assert table.pending_batches == 1
    expected = run_sql(tmp_path, streams_sql.STREAM_LEDGER_UPSERTS)
    assert_same_rows(table.read().drop("txn_date"), expected)


def test_outcome_horizon_bounds_are_inclusive(spark, tmp_path):
    label_times = [
        "2025-03-03T09:59:59",
        "2025-03-03T10:00",
        "2025-06-01T10:00",
        "2025-06-01T10:00:01",
    ]
    labels = [
        label_update(n, "A", n % 2, timestamp)
        for n, timestamp in enumerate(label_times)
    ]
    tables = {
        "request_log": [call(1), call(2, status=500), call(3, customer=None)],
        "label_updates": [*labels, label_update(8, None, 1), label_update(9, "A", 2)],
    }
    outcomes_df = streams.stream_prediction_outcomes(
        spark, write_all_tables(tmp_path, tables)
    )
    assert_same_rows(
        outcomes_df, [(1, 1, "A", "v1", 1, 1, True), (1, 2, "A", "v1", 1, 0, False)]
    )


@pytest.mark.parametrize("job", ["scores", "health", "outcomes"])
def test_watermark_evicts_state_without_dropping_on_time_rows(spark, tmp_path, job):
    body = '{"txn_count": 1, "total_debit": 2, "total_credit": 3, "avg_amount": 4}'
    append_table_file(tmp_path, "model_versions", read_generated_rows("model_versions"))
    years = [2021, 2022, 2022, 2023, 2024]
    for year in years:
        append_table_file(
            tmp_path, "score_requests", [(year, at(f"{year}-03-01"), "v1.0", body)]
        )
        append_table_file(tmp_path, "request_log", [call(year, f"{year}-03-01")])
        append_table_file(
            tmp_path, "label_updates", [label_update(year, "A", 1, f"{year}-05-30")]
        )
    output_dir = str(tmp_path / "out")
    settings = StreamSettings(
        spark,
        str(tmp_path),
        output_dir,
        "v1.0",
        AuditPolicy(),
        None,
        1,
        "7 days",
        salts=1,
    )
    query = STREAMS[job](settings)
    query.awaitTermination()

    state_operators = query.lastProgress.stateOperators
    assert {
        op.numRowsRemoved for op in state_operators if "dedupe" in op.operatorName
    } == {1}
    assert all(op.numRowsRemoved for op in state_operators if "Join" in op.operatorName)
    read_output, reference_sql = {
        "scores": (scoring.read_scores, streams_sql.STREAM_SCORES),
        "health": (service.read_health, streams_sql.STREAM_SERVICE_HEALTH),
        "outcomes": (service.read_outcomes, streams_sql.STREAM_PREDICTION_OUTCOMES),
    }[job]
    assert_same_rows(read_output(spark, output_dir), run_sql(tmp_path, reference_sql))


def test_invalid_requests_are_quarantined_and_invalid_model_fails_at_startup(
    spark, tmp_path
):
    input_dir = data_dir("sf0.001")
    with pytest.raises(ModelError):
        streams.stream_scores(spark, input_dir, str(tmp_path), version="v2.0")
    streams.stream_scores(spark, input_dir, str(tmp_path))
    rejected_sql = (
        f"SELECT request_id, reason FROM ({VALIDATE_REQUESTS}) WHERE NOT valid"
    )
    rejected_df = scoring.read_rejections(spark, str(tmp_path)).drop("received_at")
    assert_same_rows(rejected_df, run_sql(input_dir, rejected_sql))


def test_ingest_counts_match_output_table_row_counts(spark, tmp_path):
    ingest_counts = streams.stream_file_ingest(
        spark, data_dir("sf0.01"), str(tmp_path)
    ).toPandas()
    store = TableStore(spark, str(tmp_path))
    row_counts = {name: store.read(name).count() for name in store.describe()["tables"]}
    assert (
        ingest_counts.loaded_records.sum()
        == row_counts["transactions"] + row_counts["labels"]
    )
    assert ingest_counts.quarantined_records.sum() == row_counts["rejected_records"] > 0
    assert ingest_counts.rejected_files.sum() == row_counts["rejected_files"] > 0
