"""Streaming ingestion of landed files, raw transactions and ledger updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyrisk.operators import landed, quality
from tallyrisk.operators.frames import spread
from tallyrisk.plans import ingest
from tallyrisk.plans.upserts import LedgerTable
from tallyrisk.policy import AuditPolicy
from tallyrisk.session import run_concurrently
from tallyrisk.sources.store import TableStore
from tallyrisk.streaming.runner import add_to_totals, commit_batches

COUNTS_TABLE = "counts"
QUARANTINE_TABLE = "quarantine"


def start_file_ingest(
    files: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Load each landed file into `transactions` or `labels`, and update the daily `counts`."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        records = ingest.stage_records(
            ingest.parse_loadable_files(spread(batch_df, "file_id"))
        )
        counts = landed.count_daily_loads(records)
        run_concurrently(
            store.spark,
            [
                lambda: ingest.append_records(store, records, landed.EXPECTED_COLUMNS),
                lambda: add_to_totals(
                    store, COUNTS_TABLE, counts, ["dataset", "landed_on"]
                ),
            ],
        )

    return commit_batches(files, output, process_batch, interval)


def start_quality_checks(
    raw_ledger: DataFrame, output: str, policy: AuditPolicy, interval: str | None = None
) -> StreamingQuery:
    """Track rule violations per delivery in `counts`, and append failing rows to `quarantine`."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        counts = quality.count_rule_violations(batch_df, policy)
        run_concurrently(
            store.spark,
            [
                lambda: store.append(
                    QUARANTINE_TABLE, quality.find_rule_violations(batch_df, policy)
                ),
                lambda: add_to_totals(
                    store, COUNTS_TABLE, counts, ["landed_on", "rule_name"]
                ),
            ],
        )

    return commit_batches(raw_ledger, output, process_batch, interval)


def start_upserts(
    ledger: DataFrame,
    updates: DataFrame,
    output: str,
    interval: str | None = None,
    compact_every: int = 32,
) -> StreamingQuery:
    """Upsert a stream into the `LedgerTable` at `output`, creating it from `ledger` if needed."""
    table = LedgerTable(TableStore(ledger.sparkSession, output))
    if not table.exists:
        table.create(ledger)
        table.store.commit()

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        target_table = LedgerTable(store)
        target_table.upsert(batch_df)
        if target_table.pending_batches >= compact_every:
            target_table.compact()

    return commit_batches(updates, output, process_batch, interval)
