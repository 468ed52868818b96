"""Queries for keeping stored tables and training sets up to date, versioned and reproducible."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators import snapshots
from tallyrisk.plans import datasets, refresh, upserts
from tallyrisk.plans.full_run import Inputs, run_all
from tallyrisk.plans.training_set import TRAINING_SET
from tallyrisk.policy import AuditPolicy
from tallyrisk.queries import AUDIT_TIME, EARLIER_VERSION_CUTOFF, SERVING_VERSION
from tallyrisk.sources.tables import read_table, read_tables, table_paths
from tallyrisk.sources.versions import VersionRegistry
from tallyrisk.sources.workspace import new_run_dir


def full_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit, prepare, explore and score in one resumable run, and list each stage's output."""
    inputs = Inputs.in_folder(data_dir)
    output = output or new_run_dir(spark, "run")
    return run_all(spark, inputs, output, AuditPolicy(AUDIT_TIME), SERVING_VERSION)


def merge_ledger_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected transactions into the stored ledger."""
    input_paths = table_paths(data_dir, "ledger", "ledger_updates")
    return upserts.merge_ledger(
        spark, *input_paths, output or new_run_dir(spark, "ledger")
    )


def ledger_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every version of each transaction with its validity period (SCD Type 2)."""
    input_paths = table_paths(data_dir, "ledger", "ledger_updates")
    store = upserts.record_history(
        spark, *input_paths, output or new_run_dir(spark, "history")
    )
    return store.read(upserts.HISTORY)


def merge_label_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert late-arriving and corrected labels into a table with one label per customer."""
    input_paths = table_paths(data_dir, "customer_labels", "label_updates")
    return upserts.merge_labels(
        spark, *input_paths, output or new_run_dir(spark, "labels")
    )


def refresh_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the training set if it does not exist, then apply pending updates."""
    output = output or new_run_dir(spark, "refresh")
    refresh.initialise(
        spark, *table_paths(data_dir, "ledger", "customer_labels"), output
    )
    update_paths = table_paths(data_dir, "ledger_updates", "label_updates")
    return refresh.refresh(spark, *update_paths, output).read(TRAINING_SET)


def publish_training_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a training set for each quarter of deliveries, and list the versions."""
    input_paths = table_paths(data_dir, "ledger", "customer_labels")
    return datasets.publish_quarters(
        spark, *input_paths, output or new_run_dir(spark, "versions")
    )


def rollback_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landed_before: date = EARLIER_VERSION_CUTOFF,
) -> DataFrame:
    """Publish an earlier and a current training set, roll back, and read the restored version."""
    root = f"{output or new_run_dir(spark, 'rollback')}/{datasets.TRAINING_SET}"
    ledger, labels = read_tables(spark, data_dir, "ledger", "customer_labels")
    cutoff_snapshots = snapshots.build_cutoff_snapshots(ledger, landed_before)
    metadata = {
        snapshots.OLD: {"landed_before": landed_before.isoformat()},
        snapshots.NEW: {},
    }
    earlier_version, _ = datasets.publish_snapshots(
        cutoff_snapshots, labels, root, metadata
    )
    VersionRegistry(spark, root).roll_back(earlier_version)
    return datasets.read_version(spark, root)


def training_version_changes(
    spark: SparkSession, data_dir: str, landed_before: date = EARLIER_VERSION_CUTOFF
) -> DataFrame:
    """Report which customers and features differ between the earlier and current training sets."""
    ledger = read_table(spark, data_dir, "ledger")
    return snapshots.diff_feature_snapshots(
        snapshots.build_cutoff_snapshots(ledger, landed_before)
    )
