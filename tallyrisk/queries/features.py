"""Queries for the training set and additional per-customer features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators import (
    commitments,
    exploration,
    features,
    preprocessing,
    spending,
)
from tallyrisk.operators.labels import attach_labels
from tallyrisk.plans import datasets
from tallyrisk.plans.training_set import (
    TRAINING_SET,
    export,
    inspect_export,
    prepare,
    prepare_audited,
)
from tallyrisk.policy import AuditPolicy
from tallyrisk.queries import AUDIT_TIME, EARLIER_VERSION_CUTOFF
from tallyrisk.schemas import CUSTOMER_ID_COLUMN
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.tables import read_table, read_tables, table_paths
from tallyrisk.sources.workspace import materialise, new_run_dir


def training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export eleven default-risk features per customer with the label, and read them back."""
    input_paths = table_paths(data_dir, "ledger", "customer_labels")
    return prepare(spark, *input_paths, output or new_run_dir(spark, "prepare")).read(
        TRAINING_SET
    )


def inspect_training_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landed_before: date = EARLIER_VERSION_CUTOFF,
) -> DataFrame:
    """Export an earlier and then the current training set, and inspect it as an external reader."""
    ledger, labels = read_tables(spark, data_dir, "ledger", "customer_labels")
    store = TableStore(spark, output or new_run_dir(spark, "prepare"))
    for snapshot in (ledger.filter(ledger.landed_on < landed_before), ledger):
        store.commit(
            **export(store, attach_labels(features.customer_features(snapshot), labels))
        )
    return inspect_export(spark, store.root)


def audited_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a training set from the raw ledger, excluding invalid and duplicate rows."""
    input_paths = table_paths(data_dir, "ledger_raw", "customer_labels")
    output = output or new_run_dir(spark, "audited")
    return prepare_audited(spark, *input_paths, output, AuditPolicy(AUDIT_TIME)).read(
        TRAINING_SET
    )


def feature_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each customer's features as of every month end."""
    output = output or new_run_dir(spark, "backfill")
    store = datasets.backfill(spark, *table_paths(data_dir, "ledger"), output)
    return store.read(datasets.SNAPSHOTS)


def income_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent and typical monthly income, and the months with a salary."""
    return features.income_profile(read_table(spark, data_dir, "ledger"))


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving model's nine input features for every customer."""
    return features.scoring_features(read_table(spark, data_dir, "ledger"))


def transactions_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's transaction count relative to account age."""
    return features.transactions_per_month(read_table(spark, data_dir, "ledger"))


def amount_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of each customer's amounts, debits and credits."""
    return spending.amount_volatility(read_table(spark, data_dir, "ledger"))


def commitment_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute housing and subscription payments as shares of each customer's income."""
    return spending.commitment_burden(read_table(spark, data_dir, "ledger"))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each customer's recurring monthly payments by payee, and flag lapsed ones."""
    return commitments.recurring_payments(read_table(spark, data_dir, "ledger"))


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each customer's risk factors, such as housing costs combined with declining income."""
    return commitments.risk_factors(read_table(spark, data_dir, "ledger"))


def risky_spend_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each customer's spending months include gambling or crypto purchases."""
    return spending.risky_spend_consistency(read_table(spark, data_dir, "ledger"))


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflows, outflows and the running balance per customer and month."""
    return spending.monthly_cash_flow(read_table(spark, data_dir, "ledger"))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a risk band for spending, income stability and recent income."""
    return exploration.with_risk_bands(_build_features(spark, data_dir)).select(
        CUSTOMER_ID_COLUMN, *exploration.BANDS
    )


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null features with the median and add missing-value indicators."""
    return preprocessing.impute_features(materialise(_build_features(spark, data_dir)))


def cap_outliers(
    spark: SparkSession, data_dir: str, quantile: float = 0.99
) -> DataFrame:
    """Apply quantile capping and log scaling to the two long-tailed features."""
    return preprocessing.cap_outliers(
        materialise(_build_features(spark, data_dir)), quantile
    )


def normalise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale every numeric feature to [0, 1]."""
    features_df = materialise(_build_features(spark, data_dir))
    return preprocessing.apply_scaling(
        features_df, preprocessing.fit_range_scaling(features_df)
    )


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.customer_features(read_table(spark, data_dir, "ledger"))
