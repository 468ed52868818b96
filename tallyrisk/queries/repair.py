"""Data repair queries: drop incomplete rows, impute missing values and deduplicate."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators import integrity, labels, repair
from tallyrisk.plans import audit
from tallyrisk.sources.tables import read_table, table_paths
from tallyrisk.sources.workspace import new_run_dir


def repair_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop unusable rows, impute timestamps, types and descriptions, and write the ledger."""
    output = output or new_run_dir(spark, "repair")
    return audit.repair(spark, *table_paths(data_dir, "ledger"), output).read(
        audit.REPAIRED
    )


def drop_null_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop label rows with a null customer ID or target."""
    return labels.drop_null_labels(read_table(spark, data_dir, "customer_labels"))


def drop_unusable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop transactions with a null transaction ID, customer ID or amount."""
    return repair.drop_unusable(read_table(spark, data_dir, "ledger"))


def impute_description(
    spark: SparkSession, data_dir: str, strategy: str = "by_type"
) -> DataFrame:
    """Flag missing descriptions and, depending on `strategy`, fill them with a placeholder."""
    return repair.fill_descriptions(read_table(spark, data_dir, "ledger"), strategy)


def impute_time_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing timestamps from the customer's adjacent transactions in ID order."""
    return repair.impute_times(read_table(spark, data_dir, "ledger"), "neighbours")


def impute_time_from_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing timestamps with the customer's median, falling back to the global median."""
    return repair.impute_times(read_table(spark, data_dir, "ledger"), "median")


def infer_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing transaction types from the amount's sign and the description."""
    return repair.infer_types(read_table(spark, data_dir, "ledger"))


def dedupe_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ledger by transaction ID, keeping the earliest delivered row."""
    return integrity.dedupe_ledger(read_table(spark, data_dir, "ledger"))
