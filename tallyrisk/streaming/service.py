"""Streaming jobs that monitor the scoring service's health and prediction outcomes."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrisk.functions.dates import shift_days
from tallyrisk.operators.labels import is_valid_label
from tallyrisk.operators.service import compute_sliding_window_health, with_outcome
from tallyrisk.policy import ServiceLevels
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN
from tallyrisk.sources.store import TableStore
from tallyrisk.streaming.runner import (
    append_to_files,
    commit_batches,
    once_each,
    get_state_partition_count,
)

WINDOWS_TABLE = "windows"

_OUTCOMES_TABLE = "outcomes"
_OUTCOME_COLUMNS = {
    "call_id": "bigint",
    "update_id": "bigint",
    CUSTOMER_ID_COLUMN: "string",
    "model_version": "string",
    "prediction": "int",
    LABEL_COLUMN: "int",
    "correct": "boolean",
}


def start_health_monitoring(
    request_log: DataFrame,
    output: str,
    interval: str | None = None,
    max_lateness: str | None = None,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    service_levels: ServiceLevels = ServiceLevels(),
) -> StreamingQuery:
    """Upsert sliding-window counts of errors and slow calls into the `windows` table."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        store.pin(length=window_duration, step=slide_duration)
        if WINDOWS_TABLE in store:
            # A window's call count only increases, so the row with the most calls is the latest.
            latest_row = F.max_by(F.struct(*batch_df.columns), "calls").alias("newest")
            combined_df = store.read(WINDOWS_TABLE).unionByName(batch_df)
            batch_df = (
                combined_df.groupBy("window_start").agg(latest_row).select("newest.*")
            )
        store.replace(WINDOWS_TABLE, batch_df)

    calls = request_log.select("call_id", "started_at", "status", "latency_ms")
    calls = once_each(calls, "call_id", "started_at", max_lateness).select(
        *calls.columns
    )
    windows = compute_sliding_window_health(
        calls, window_duration, slide_duration, service_levels
    )
    return commit_batches(windows, output, process_batch, interval, mode="update")


def read_health(spark: SparkSession, output: str) -> DataFrame:
    """Return health metrics for every window with at least one call so far."""
    return TableStore(spark, output).read(WINDOWS_TABLE)


def start_outcome_matching(
    request_log: DataFrame,
    label_updates: DataFrame,
    output: str,
    interval: str | None = None,
    max_lateness: str | None = None,
    horizon_days: int = 90,
    salts: int | None = None,
) -> StreamingQuery:
    """Join each successful call to the customer's labels issued within the next `horizon_days`.

    Either side may arrive first. To reduce skew, calls are salted into `salts` buckets and the much
    smaller label stream is replicated to each. The default, a third of the state partition count,
    balances a customer with a third of all calls. `salts` cannot change after the first run.
    """
    store = TableStore(request_log.sparkSession, output)
    salts = (
        salts
        or store.notes.get("salts")
        or math.ceil(get_state_partition_count(store.spark) / 3)
    )
    store.pin(salts=salts, horizon_days=horizon_days)
    store.commit()
    calls = (
        with_outcome(request_log)
        .filter((F.col("outcome") == "ok") & F.col(CUSTOMER_ID_COLUMN).isNotNull())
        .select(
            "call_id", CUSTOMER_ID_COLUMN, "started_at", "model_version", "prediction"
        )
        .transform(once_each, "call_id", "started_at", max_lateness)
        .withColumn("salt", F.pmod(F.hash("call_id"), salts))
    )
    labels = (
        label_updates.filter(is_valid_label())
        .transform(once_each, "update_id", "issued_at", max_lateness)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    started_at = F.col("started_at")
    start_utc = F.col("started_at_utc")
    # This time bound lets Spark evict calls from join state. The extra day covers DST changes.
    time_bound = F.col("issued_at_utc").between(
        start_utc, shift_days(start_utc, horizon_days + 1)
    )
    outcomes = (
        calls.join(labels, [CUSTOMER_ID_COLUMN, "salt"])
        .filter(time_bound)
        .filter(
            F.col("issued_at").between(started_at, shift_days(started_at, horizon_days))
        )
        .withColumn("correct", F.col("prediction") == F.col(LABEL_COLUMN))
        .select(*_OUTCOME_COLUMNS)
    )
    return append_to_files(outcomes, output, _OUTCOMES_TABLE, interval)


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return the prediction-label pairs matched so far."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTCOME_COLUMNS.items()
    )
    return spark.read.schema(schema).parquet(f"{output}/{_OUTCOMES_TABLE}")
