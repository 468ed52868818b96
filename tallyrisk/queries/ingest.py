"""Queries for validating and ingesting landed CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators.frames import spread
from tallyrisk.operators.landed import build_schema_alerts
from tallyrisk.plans.ingest import compute_column_completeness, evolve, ingest
from tallyrisk.sources.tables import read_table, table_path
from tallyrisk.sources.workspace import new_run_dir


def file_schema_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each file's columns and records differ from the expected schema."""
    return build_schema_alerts(
        spread(read_table(spark, data_dir, "landed_files"), "file_id")
    )


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load transaction files into a typed table partitioned by date."""
    files_path = table_path(data_dir, "landed_files")
    output = output or new_run_dir(spark, "ingest")
    return (
        ingest(spark, files_path, "transactions", output)
        .read("transactions")
        .drop("txn_date")
    )


def ingest_label_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load label files into a typed table of valid labels."""
    files_path = table_path(data_dir, "landed_files")
    output = output or new_run_dir(spark, "ingest")
    return ingest(spark, files_path, "labels", output).read("labels")


def evolve_ledger_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load files into one table with schema evolution, and report column completeness."""
    files_path = table_path(data_dir, "landed_files")
    output = output or new_run_dir(spark, "evolve")
    return compute_column_completeness(evolve(spark, files_path, output))
