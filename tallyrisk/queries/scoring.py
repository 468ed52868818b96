"""Queries that validate requests and score requests and customers with stored models."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.operators import requests, scoring
from tallyrisk.operators.features import scoring_features
from tallyrisk.plans import scoring as jobs
from tallyrisk.queries import SERVING_VERSION
from tallyrisk.sources.tables import read_table, read_tables, table_path
from tallyrisk.sources.workspace import new_run_dir


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its nine parsed fields or the rejection reason."""
    return requests.validate_requests(read_table(spark, data_dir, "score_requests"))


def batch_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = SERVING_VERSION,
) -> DataFrame:
    """Score valid requests with the given model version and write the results as JSON Lines."""
    requests_path = table_path(data_dir, "score_requests")
    model = _model(spark, data_dir, version)
    store = jobs.score_requests(
        spark, requests_path, model, output or new_run_dir(spark, "score")
    )
    return store.read(jobs.SCORES)


def score_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = SERVING_VERSION,
) -> DataFrame:
    """Score every customer using features computed from the ledger."""
    ledger_path = table_path(data_dir, "ledger")
    model = _model(spark, data_dir, version)
    store = jobs.score_customers(
        spark, ledger_path, model, output or new_run_dir(spark, "score")
    )
    return store.read(jobs.SCORES).drop("model_version")


def score_reasons(
    spark: SparkSession, data_dir: str, version: str = SERVING_VERSION
) -> DataFrame:
    """Return the top three risk-increasing features for each customer predicted to default."""
    model = _model(spark, data_dir, version)
    return scoring.explain_scores(
        scoring_features(read_table(spark, data_dir, "ledger")), model
    )


def routed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the model version it was routed to."""
    requests_df, catalogue_df = read_tables(
        spark, data_dir, "score_requests", "model_versions"
    )
    return scoring.score_routed_requests(
        requests.validate_requests(requests_df, ["model_version"]), catalogue_df
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay valid requests against all servable models and count differing predictions."""
    requests_df, catalogue_df = read_tables(
        spark, data_dir, "score_requests", "model_versions"
    )
    return scoring.compare_models(
        requests.get_valid_requests(requests_df),
        scoring.load_servable_models(catalogue_df),
    )


def _model(spark: SparkSession, data_dir: str, version: str) -> scoring.LogisticModel:
    return jobs.load_catalogue_model(
        spark, table_path(data_dir, "model_versions"), version
    )
