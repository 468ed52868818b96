"""Batch scoring jobs for queued requests or the whole customer base."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.features import scoring_features
from tallyrisk.operators.requests import decode_requests, validate_requests
from tallyrisk.operators.scoring import LogisticModel, load_serving_model
from tallyrisk.schemas import CUSTOMER_ID_COLUMN
from tallyrisk.session import run_concurrently
from tallyrisk.sources import tables
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.workspace import materialise

SCORES = "scores"
REJECTED = "rejected"

_LINE_KEY_COLUMNS = ("folder", "file_name", "line_no")


class Scorer(Protocol):
    """A model that takes the nine request fields: stored coefficients, MLlib or an artifact."""

    version: str

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `probability` and `prediction` columns."""


def load_catalogue_model(
    spark: SparkSession, models: str, version: str
) -> LogisticModel:
    """Load the given serving model version from a table of coefficients."""
    return load_serving_model(
        tables.read_parquet(spark, models, "model_versions"), version
    )


def score_requests(
    spark: SparkSession, requests: str, model: Scorer, output: str
) -> TableStore:
    """Write scores for valid requests as JSON Lines, and invalid ones to `rejected` with a reason.

    Requests from a table are deduplicated by id. JSON Lines requests are scored line by line, and
    each result includes its source file and line number.
    """
    store = TableStore(spark, output)
    requests_df = tables.read_requests(spark, requests)
    source_columns = _LINE_KEY_COLUMNS if "line_no" in requests_df.columns else ()
    validate = decode_requests if source_columns else validate_requests
    keys = [*source_columns, "request_id"]
    score_columns = ["probability", "prediction"]
    scored = model.score(validate(requests_df, keep=[*source_columns, "body"]))
    results = materialise(
        scored.selectExpr(*keys, *score_columns, "reason", "if(valid, NULL, body) body")
    )
    scores = results.filter("reason IS NULL").select(*keys, *score_columns)
    rejected = results.filter("reason IS NOT NULL").select(*keys, "reason", "body")
    run_concurrently(
        spark,
        [
            lambda: store.export(SCORES, scores, "json"),
            lambda: store.export(REJECTED, rejected, "json"),
        ],
    )
    store.commit(model_version=model.version)
    return store


def score_customers(
    spark: SparkSession, ledger: str, model: Scorer, output: str
) -> TableStore:
    """Write each customer's score and the model version. Customers with no amounts score null."""
    store = TableStore(spark, output)
    scored = model.score(
        scoring_features(tables.read_ledger(spark, ledger, store.set_aside))
    )
    version = F.lit(model.version).alias("model_version")
    store.export(
        SCORES,
        scored.select(CUSTOMER_ID_COLUMN, "probability", "prediction", version),
        "parquet",
    )
    store.commit(model_version=model.version)
    return store
