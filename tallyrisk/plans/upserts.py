"""Upserts into the stored ledger and label tables."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.functions.dates import day_of
from tallyrisk.operators import history, upserts
from tallyrisk.operators.joins import lookup_join, sparse_join
from tallyrisk.operators.labels import get_consistent_labels, is_valid_label
from tallyrisk.schemas import LABEL_COLUMN, TRANSACTION_COLUMNS
from tallyrisk.sources import tables
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.workspace import materialise

LABELS = "labels"
HISTORY = "history"

# Predicate pushdown limits: the maximum IN list size, and the maximum id ranges used beyond it.
MAX_LISTED_IDS = 1000
MAX_ID_RANGES = 16


class LedgerTable:
    """A date-partitioned, merge-on-read ledger table with upserts keyed by transaction id.

    `upsert` only appends to a pending table that `read` merges with the ledger, so its cost scales
    with the updates. `compact` applies that table, rewriting only the affected partitions.
    Every updated row keeps its `update_id`, so duplicate or late updates are safe to apply.
    """

    ROWS, PENDING, REJECTED = "ledger", "pending_updates", "rejected_updates"

    def __init__(
        self, store: TableStore, partition_of: Callable[[Column], Column] = day_of
    ) -> None:
        self.store = store
        self._date = partition_of(F.col("txn_timestamp")).alias("txn_date")

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self.ROWS in self.store

    @property
    def pending_batches(self) -> int:
        """The number of upsert batches awaiting compaction."""
        return (
            len(self.store.folders(self.PENDING)) if self.PENDING in self.store else 0
        )

    def create(self, ledger: DataFrame, indexed: bool = False) -> None:
        """Write the ledger as is, including duplicates and null ids.

        If `indexed`, files are sorted by id and get Bloom filters, which benefits large ledgers.
        """
        null_update_id = F.lit(None).cast("bigint").alias("update_id")
        df = ledger.select(*TRANSACTION_COLUMNS, null_update_id, self._date)
        self.store.replace(
            self.ROWS, df, "txn_date", "transaction_id" if indexed else None
        )

    def upsert(self, updates: DataFrame) -> None:
        """Upsert the updates that have a transaction id, and quarantine the rest."""
        has_id = F.col("transaction_id").isNotNull()
        self.store.append_all(
            {
                self.PENDING: updates.filter(has_id).select(
                    *TRANSACTION_COLUMNS, "update_id", self._date
                ),
                self.REJECTED: filter_new_updates(
                    self.store, self.REJECTED, updates.filter(~has_id)
                ),
            }
        )

    def read(
        self, filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows, applying `filter_rows` before the join with pending updates."""
        stored = self.store.read(self.ROWS)
        if not self.pending_batches:
            return filter_rows(stored)
        pending = self.store.read(self.PENDING)
        unchanged = upserts.get_unchanged_rows(filter_rows(stored), pending)
        return unchanged.unionByName(
            filter_rows(upserts.get_latest_corrections(stored, pending))
        )

    def versions_of(self, updates: DataFrame) -> DataFrame:
        """Return stored and pending rows, current or not, matching an update's transaction id."""
        df = self.store.read(self.ROWS)
        if self.pending_batches:
            df = df.unionByName(self.store.read(self.PENDING))
        ids = materialise(updates.select("transaction_id").dropna().distinct())
        return sparse_join(
            df.filter(_build_id_pushdown_filter(ids)),
            ids,
            "transaction_id",
            "left_semi",
        )

    def compact(self, affected_rows: DataFrame | None = None) -> None:
        """Merge pending updates into the ledger.

        Pass their `versions_of` result as `affected_rows` to avoid recomputing it.
        """
        if not self.pending_batches:
            return
        pending = self.store.read(self.PENDING)

        def apply_pending_updates(df: DataFrame) -> DataFrame:
            unchanged = upserts.get_unchanged_rows(df, pending)
            return unchanged.unionByName(upserts.get_latest_corrections(df, pending))

        affected_rows = (
            self.versions_of(pending) if affected_rows is None else affected_rows
        )
        affected_partitions = affected_rows.select("txn_date").union(
            pending.select("txn_date")
        )
        self.store.rewrite_partitions(
            self.ROWS, affected_partitions, apply_pending_updates
        )
        self.store.clear(self.PENDING)


def _build_id_pushdown_filter(ids: DataFrame) -> Column:
    """Build a predicate that matches all given ids and lets a Parquet scan skip most others.

    Ids of one format, such as T0042 or MAN-7, sort close together, so ids are bucketed by first
    character and each bucket gets its own range.
    """
    column = F.col("transaction_id")
    id_rows = ids.take(MAX_LISTED_IDS + 1)
    if len(id_rows) <= MAX_LISTED_IDS:
        return column.isin([row.transaction_id for row in id_rows])
    prefix_bucket = F.pmod(F.ascii(column), F.lit(MAX_ID_RANGES))
    ranges = ids.groupBy(prefix_bucket).agg(F.min(column), F.max(column)).collect()
    return reduce(or_, (column.between(min_id, max_id) for _, min_id, max_id in ranges))


def filter_new_updates(store: TableStore, table: str, updates: DataFrame) -> DataFrame:
    """Return the distinct updates whose `update_id` is not yet in the table."""
    if table not in store:
        return updates.distinct()
    return updates.distinct().join(store.read(table), "update_id", "left_anti")


def merge_ledger(
    spark: SparkSession, ledger: str, updates: str, output: str
) -> DataFrame:
    """Merge updates into the ledger stored at `output`, initialising it from `ledger` if needed.

    Returns the merged rows, each with this merge's `merge_action`: updated, inserted or kept.
    """
    table = LedgerTable(TableStore(spark, output))
    if not table.exists:
        table.create(tables.read_ledger(spark, ledger, table.store.set_aside))
        table.store.commit()
    table.compact()
    updates_df = tables.read_parquet(spark, updates, "ledger_updates")
    matched_rows = materialise(
        table.versions_of(updates_df).select("transaction_id", "txn_date")
    )
    table.upsert(updates_df)
    table.compact(matched_rows)
    table.store.commit()

    matched_ids = matched_rows.select(
        "transaction_id", F.lit("updated").alias("merge_action")
    ).distinct()
    actions = (
        updates_df.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(F.max("update_id").alias("update_id"))
        .join(matched_ids, "transaction_id", "left")
        .selectExpr("update_id", "coalesce(merge_action, 'inserted') AS merge_action")
    )
    merged = table.read()
    unchanged = merged.filter("update_id IS NULL")
    upserted = lookup_join(
        merged.filter("update_id IS NOT NULL"), actions, "update_id", "left"
    )
    return unchanged.unionByName(upserted, allowMissingColumns=True).selectExpr(
        *TRANSACTION_COLUMNS, "coalesce(merge_action, 'kept') AS merge_action"
    )


def record_history(
    spark: SparkSession, ledger: str, updates: str, output: str
) -> TableStore:
    """Store every version of every transaction with its validity period (SCD Type 2)."""
    store = TableStore(spark, output)
    updates_df = tables.read_parquet(spark, updates, "ledger_updates")
    ledger_df = tables.read_parquet(
        spark, ledger, "ledger", [*TRANSACTION_COLUMNS, "landed_on"]
    )
    store.replace(HISTORY, history.ledger_history(ledger_df, updates_df))
    store.commit()
    return store


def ledger_as_of(spark: SparkSession, output: str, update_id: int) -> DataFrame:
    """Read the ledger snapshot as of `update_id` (inclusive) from a stored history."""
    return history.ledger_as_of(TableStore(spark, output).read(HISTORY), update_id)


def create_labels(store: TableStore, labels: DataFrame) -> None:
    """Initialise the labels table from the source labels, with one current label per customer."""
    tracking_columns = {
        "previous_label": F.col(LABEL_COLUMN),
        "update_id": F.lit(None).cast("bigint"),
    }
    store.replace(LABELS, get_consistent_labels(labels).withColumns(tracking_columns))


def upsert_labels(store: TableStore, updates: DataFrame) -> None:
    """Upsert valid label updates, and quarantine the rest in `rejected_label_updates`."""
    store.replace(LABELS, upserts.merge_labels(store.read(LABELS), updates))
    rejected_table = "rejected_label_updates"
    store.append(
        rejected_table,
        filter_new_updates(store, rejected_table, updates.filter(~is_valid_label())),
    )


def merge_labels(
    spark: SparkSession, labels: str, updates: str, output: str
) -> DataFrame:
    """Merge updates into the labels stored at `output`, initialising them from `labels` if needed."""
    store = TableStore(spark, output)
    if LABELS not in store:
        create_labels(store, tables.read_labels(spark, labels, store.set_aside))
        store.commit()
    upsert_labels(store, tables.read_parquet(spark, updates, "label_updates"))
    store.commit()
    return upserts.with_merge_action(store.read(LABELS))
