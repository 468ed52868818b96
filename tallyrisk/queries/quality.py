"""Queries for auditing transactions and labels and monitoring data quality per delivery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators import integrity, monitoring, quality
from tallyrisk.plans.audit import REPORT, audit
from tallyrisk.plans.file_audit import read_audit_metrics, audit_landed_files
from tallyrisk.policy import AuditPolicy
from tallyrisk.queries import AUDIT_TIME
from tallyrisk.sources.tables import read_table, read_tables, table_path, table_paths
from tallyrisk.sources.workspace import new_run_dir


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = AUDIT_TIME,
) -> DataFrame:
    """Audit raw transactions and labels, and count the detected issues by type."""
    input_paths = table_paths(data_dir, "ledger_raw", "customer_labels")
    store = audit(
        spark, *input_paths, output or new_run_dir(spark, "audit"), AuditPolicy(now)
    )
    return store.read(REPORT).drop("threshold")


def audit_csv_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    now: datetime = AUDIT_TIME,
) -> DataFrame:
    """Audit the landed CSV files, and return counts, quality issues, profile and summaries."""
    files_path = table_path(data_dir, "landed_files")
    output = output or new_run_dir(spark, "audit")
    return read_audit_metrics(
        audit_landed_files(spark, files_path, output, AuditPolicy(now))
    )


def parse_raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw rows into typed transactions, flagging values that fail to parse."""
    return quality.parse_raw_ledger(read_table(spark, data_dir, "ledger_raw"))


def row_rule_violations(
    spark: SparkSession, data_dir: str, now: datetime = AUDIT_TIME
) -> DataFrame:
    """Return one row per raw transaction and violated format, range or sign rule."""
    return quality.find_rule_violations(
        read_table(spark, data_dir, "ledger_raw"), AuditPolicy(now)
    )


def label_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid, duplicate or conflicting label rows."""
    return integrity.label_violations(read_table(spark, data_dir, "customer_labels"))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the raw transactions and labels."""
    return quality.count_nulls(
        *read_tables(spark, data_dir, "ledger_raw", "customer_labels")
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate ledger rows and duplicate transaction IDs, excluding first occurrences."""
    ledger = read_table(spark, data_dir, "ledger").drop("landed_on")
    duplicates = integrity.duplicate_key_rows(ledger, "transaction_id")
    return integrity.duplicate_counts(duplicates, "transaction_id")


def duplicate_transaction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows sharing a transaction ID, classified as exact duplicates or reused IDs."""
    return integrity.duplicate_transaction_rows(read_table(spark, data_dir, "ledger"))


def customers_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with transactions but no label row."""
    input_dfs = read_tables(spark, data_dir, "ledger", "customer_labels")
    return integrity.customers_missing_labels(*input_dfs)


def customers_without_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a label row but no transactions."""
    input_dfs = read_tables(spark, data_dir, "ledger", "customer_labels")
    return integrity.customers_without_transactions(*input_dfs)


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer IDs that differ only in case or spaces, with the likely canonical ID."""
    input_dfs = read_tables(spark, data_dir, "ledger", "customer_labels")
    return integrity.customer_id_variants(*input_dfs)


def delivery_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's transaction time range, flagging future-dated and late rows."""
    return monitoring.compute_delivery_date_ranges(parse_raw_ledger(spark, data_dir))


def missing_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value rates per delivery, with alerts for critical columns."""
    return monitoring.missing_value_alerts(read_table(spark, data_dir, "ledger_raw"))


def repair_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intact, repairable and unusable rows per delivery."""
    return monitoring.count_rows_by_repair_status(read_table(spark, data_dir, "ledger"))


def volume_anomalies(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute daily transaction volume, flagging anomalies against a trailing window."""
    return monitoring.detect_volume_anomalies(
        read_table(spark, data_dir, "ledger"), days
    )
