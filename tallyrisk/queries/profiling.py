"""Queries for profiling input data and analysing how features relate to default."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators import exploration, profiling, sketches
from tallyrisk.operators.features import customer_features
from tallyrisk.operators.labels import attach_labels, get_labelled_customers
from tallyrisk.plans.training_set import EXPLORATION, explore, prepare
from tallyrisk.schemas import TRANSACTION_COLUMNS
from tallyrisk.sources.tables import read_table, read_tables, table_paths
from tallyrisk.sources.workspace import new_run_dir


def preview_ledger(spark: SparkSession, data_dir: str, rows: int = 3) -> DataFrame:
    """Return the first rows of the ledger in delivery order."""
    ledger = read_table(spark, data_dir, "ledger")
    return profiling.preview(ledger, ["landed_on", *TRANSACTION_COLUMNS], rows)


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, completeness and statistics of each ledger and label column."""
    ledger, labels = read_tables(spark, data_dir, "ledger", "customer_labels")
    return profiling.profile_tables(
        {"ledger": ledger.drop("landed_on"), "customer_labels": labels}
    )


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise counts, totals, date range, amounts and transactions per customer in one row."""
    return profiling.ledger_summary(read_table(spark, data_dir, "ledger"))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label count, default count and default rate in one row."""
    return profiling.label_summary(read_table(spark, data_dir, "customer_labels"))


def exploration_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the training set, then compare income and rent payer share by default status."""
    output = output or new_run_dir(spark, "explore")
    input_paths = table_paths(data_dir, "ledger", "customer_labels")
    prepared_store = prepare(spark, *input_paths, f"{output}/prepare")
    return explore(spark, prepared_store.root, f"{output}/explore").read(EXPLORATION)


def rent_rate_bootstrap(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Compute rent payer share by default status, with a 95% bootstrap confidence interval."""
    ledger, labels = read_tables(spark, data_dir, "ledger", "customer_labels")
    training_set = attach_labels(customer_features(ledger), labels)
    rates = exploration.bootstrap_flag_rate(
        training_set, "flag_rent_mortgage", seed=seed
    )
    return rates.withColumnRenamed("flag_rate", "rent_rate")


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Pearson correlation with the default label."""
    return exploration.target_correlation(_build_labelled_features(spark, data_dir))


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed default rate for each flag value and risk band."""
    return exploration.default_rate_by_segment(
        _build_labelled_features(spark, data_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of credit and debit amounts."""
    return sketches.estimate_amount_quantiles(read_table(spark, data_dir, "ledger"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transactions, customers and descriptions by delivery month and to date."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, "ledger"))


def _build_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger, labels = read_tables(spark, data_dir, "ledger", "customer_labels")
    return get_labelled_customers(customer_features(ledger), labels)
