"""Production monitoring queries for the scoring service and its models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators import drift, evaluation, service, sketches, snapshots
from tallyrisk.operators.features import scoring_features
from tallyrisk.operators.requests import get_valid_requests
from tallyrisk.queries import EARLIER_VERSION_CUTOFF
from tallyrisk.sources.tables import read_table, read_tables


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's outcome, with the prediction and probability for successful calls."""
    request_log_df = read_table(spark, data_dir, "request_log")
    return service.deduplicate_calls(
        request_log_df, "outcome", "prediction", "probability"
    )


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed calls by error type."""
    return service.count_errors_by_type(read_table(spark, data_dir, "request_log"))


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput, success rate and latency for each caller or load test."""
    return service.build_load_test_report(read_table(spark, data_dir, "request_log"))


def service_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly latency percentiles, error rate and availability, with alert flags."""
    return service.build_service_alerts(read_table(spark, data_dir, "request_log"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall latency percentiles."""
    return sketches.estimate_latency_percentiles(
        read_table(spark, data_dir, "request_log")
    )


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model version's logged predictions against actual defaults."""
    inputs = read_tables(spark, data_dir, "request_log", "customer_labels")
    return evaluation.evaluate_logged_models(*inputs)


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approval and default rates for each model version and decision threshold."""
    inputs = read_tables(spark, data_dir, "request_log", "customer_labels")
    return evaluation.decision_thresholds(
        evaluation.get_latest_predictions(*inputs), ["model_version"]
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's daily score distribution with its first-week baseline."""
    return drift.prediction_drift(read_table(spark, data_dir, "request_log"))


def concept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the weekly default rate in each score bin to detect concept drift."""
    return drift.concept_drift(
        *read_tables(spark, data_dir, "request_log", "customer_labels")
    )


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift between request features and the ledger's customer features."""
    requests_df, ledger_df = read_tables(spark, data_dir, "score_requests", "ledger")
    return drift.request_drift(
        get_valid_requests(requests_df, ["received_at"]), scoring_features(ledger_df)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, landed_before: date = EARLIER_VERSION_CUTOFF
) -> DataFrame:
    """Measure each feature's drift between an earlier training set and the current one."""
    snapshots_df = snapshots.build_cutoff_snapshots(
        read_table(spark, data_dir, "ledger"), landed_before
    )
    return drift.feature_drift(snapshots_df, is_base=F.col("period") == snapshots.OLD)
