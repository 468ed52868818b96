"""Score a stream of incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrisk.operators.requests import decode_requests
from tallyrisk.plans.scoring import Scorer
from tallyrisk.streaming.runner import append_to_files, once_each

_RESPONSES_TABLE = "answers"
_RESPONSE_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, probability double, prediction int, "
    "reason string, outcome string"
)


def start_scoring(
    requests: DataFrame,
    model: Scorer,
    output: str,
    interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Deduplicate and score requests, partitioning responses by `outcome` (scored or rejected)."""
    unique_requests = once_each(requests, "request_id", "received_at", max_lateness)
    responses = model.score(
        decode_requests(unique_requests, keep=["received_at"])
    ).select(
        "request_id",
        "received_at",
        "probability",
        "prediction",
        "reason",
        F.when(F.col("valid"), "scored").otherwise("rejected").alias("outcome"),
    )
    return append_to_files(
        responses, output, _RESPONSES_TABLE, interval, partition_by=["outcome"]
    )


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """Return the requests scored so far."""
    return _read_responses(spark, output, "scored").drop("reason")


def read_rejections(spark: SparkSession, output: str) -> DataFrame:
    """Return the requests rejected so far, with their rejection reasons."""
    return _read_responses(spark, output, "rejected").drop("probability", "prediction")


def _read_responses(spark: SparkSession, output: str, outcome: str) -> DataFrame:
    responses = spark.read.schema(_RESPONSE_SCHEMA).parquet(
        f"{output}/{_RESPONSES_TABLE}"
    )
    return responses.filter(F.col("outcome") == outcome).drop("outcome")
