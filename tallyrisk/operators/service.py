"""Metrics from the scoring service's call log: outcomes, errors, throughput, latency and alerts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.dates import MICROS_PER_SECOND, epoch_micros, hour_start
from tallyrisk.functions.json_text import extract_json_members
from tallyrisk.functions.numbers import fill_default, safe_divide, sample_stddev
from tallyrisk.operators.frames import alias_columns, as_scalar_subquery, with_computed
from tallyrisk.operators.ranks import quantile, with_running_totals
from tallyrisk.policy import ServiceLevels
from tallyrisk.sources.workspace import materialise

_RESPONSE_FIELDS = ("prediction", "probability")

# Labels used in the error breakdown for each type of invalid response body.
_BODY_ERRORS = {
    "invalid_json": "Invalid JSON response",
    "missing_prediction": "Response missing prediction field",
    "bad_type": "Invalid prediction type",
    "bad_value": "Invalid prediction value",
}


def with_outcome(log_df: DataFrame) -> DataFrame:
    """Add each call's `outcome` and, for "ok" calls, the returned `prediction` and `probability`.

    A call succeeds with status 200 and a JSON object whose prediction is the number 0 or 1. The
    probability is null unless it is a number in [0, 1].
    """
    status = F.col("status")
    prediction_field = F.col("json.prediction")
    prediction, probability = (
        F.when(F.col(f"json.{name}.is_number"), F.col(f"json.{name}.value"))
        for name in _RESPONSE_FIELDS
    )
    is_success = prediction.isin(0, 1)
    outcome = (
        F.when(status.isNull(), "no_response")
        .when(status != 200, "http_error")
        .when(F.isnull("json"), "invalid_json")
        .when(prediction_field.isNull(), "missing_prediction")
        .when(~prediction_field["is_number"], "bad_type")
        .when(is_success, "ok")
        .otherwise("bad_value")
    )
    parsed_body = F.when(
        status == 200, extract_json_members(F.col("body"), _RESPONSE_FIELDS)
    )
    return with_computed(log_df, "json", parsed_body).select(
        *log_df.columns,
        outcome.alias("outcome"),
        F.when(is_success, prediction.try_cast("int")).alias("prediction"),
        F.when(is_success & probability.between(0, 1), probability).alias(
            "probability"
        ),
    )


def deduplicate_calls(log_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate calls, returning `call_id` and the requested `with_outcome` columns.

    Response bodies are parsed only if a requested column is not already in the log.
    """
    existing_columns = [name for name in columns if name in log_df.columns]
    if len(existing_columns) == len(columns):
        return log_df.select("call_id", *columns).distinct()
    required_columns = dict.fromkeys(["call_id", "status", "body", *existing_columns])
    return with_outcome(log_df.select(*required_columns).distinct()).select(
        "call_id", *columns
    )


def count_errors_by_type(log_df: DataFrame) -> DataFrame:
    """Count failed calls by error type, with each type's share of all failures."""
    outcome = F.col("outcome")
    error_type = F.when(
        outcome == "no_response",
        fill_default(F.substring_index("error", ":", 1), "Request error"),
    ).when(
        outcome == "http_error",
        F.concat(F.lit("HTTP "), F.col("status").cast("string")),
    )
    for name, label in _BODY_ERRORS.items():
        error_type = error_type.when(outcome == name, label)
    error_counts_df = materialise(
        deduplicate_calls(log_df, "outcome", "status", "error")
        .filter(outcome != "ok")
        .groupBy(error_type.alias("error_kind"))
        .agg(F.count("*").alias("calls"))
    )
    total_failures = as_scalar_subquery(
        error_counts_df.agg(F.sum("calls").alias("calls"))
    )
    return error_counts_df.withColumn("share", F.col("calls") / total_failures["calls"])


def build_load_test_report(log_df: DataFrame) -> DataFrame:
    """Report call counts, success rate, throughput and successful-call latency per caller."""
    is_success = F.col("outcome") == "ok"
    latency = F.col("ok_ms")
    calls_df = (
        deduplicate_calls(log_df, "caller", "started_at", "latency_ms", "outcome")
        .withColumn("ok_ms", F.when(is_success, F.col("latency_ms")))
        .withColumn("start", epoch_micros(F.col("started_at")))
    )
    # Use a decimal: a double lacks the precision for fractional microseconds in an epoch timestamp.
    end_micros = F.expr(
        "start + coalesce(try_cast(latency_ms * 1000 AS decimal(36, 6)), 0)"
    )
    duration_micros = F.greatest(
        (F.max(end_micros) - F.min("start")).cast("double"), F.max("latency_ms") * 1000
    )
    duration_seconds = duration_micros / MICROS_PER_SECOND
    call_count = F.count("*")
    success_count = F.count_if(is_success)
    metrics = {
        "total_requests": call_count,
        "successful_requests": success_count,
        "failed_requests": call_count - success_count,
        "success_rate": success_count * 100 / call_count,
        "duration_seconds": duration_seconds,
        "requests_per_second": fill_default(safe_divide(call_count, duration_seconds)),
        "successful_rps": fill_default(safe_divide(success_count, duration_seconds)),
        "avg_ms": fill_default(F.avg(latency)),
        "min_ms": fill_default(F.min(latency)),
        "max_ms": fill_default(F.max(latency)),
    }
    stddev_metric = {"stddev_ms": sample_stddev(latency)}
    report_df = _aggregate_with_percentiles(
        calls_df, "caller", latency, metrics | stddev_metric, {"median_ms": 0.5}
    )
    return report_df.select(
        "caller", *metrics, fill_default("median_ms").alias("median_ms"), *stddev_metric
    )


def build_service_alerts(
    log_df: DataFrame, service_levels: ServiceLevels = ServiceLevels()
) -> DataFrame:
    """Compute hourly errors, availability and exact latency percentiles, and flag SLO breaches."""
    calls_df = deduplicate_calls(
        log_df, "started_at", "status", "latency_ms", "inference_ms"
    )
    calls_df = calls_df.withColumn("hour_start", hour_start(F.col("started_at")))
    status, call_count = F.col("status"), F.count("*")
    client_errors = F.count_if(status.between(400, 499))
    server_errors = F.count_if(status >= 500)
    unanswered = F.count_if(status.isNull())
    metrics = {
        "calls": call_count,
        "client_errors": client_errors,
        "server_errors": server_errors,
        "unanswered": unanswered,
        "error_rate": (client_errors + server_errors + unanswered) / call_count,
        "availability": (call_count - server_errors - unanswered) / call_count,
    }
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    inference_metric = {"mean_inference_ms": F.avg("inference_ms")}
    hourly_df = _aggregate_with_percentiles(
        calls_df,
        "hour_start",
        F.col("latency_ms"),
        metrics | inference_metric,
        percentiles,
    )
    alerts = alias_columns(
        latency_alert=fill_default(F.col("p95_ms") > service_levels.latency_ms, False),
        error_alert=F.col("error_rate") > service_levels.error_rate,
        availability_alert=F.col("availability") < service_levels.availability,
    )
    return hourly_df.select(
        "hour_start", *metrics, *percentiles, *inference_metric, *alerts
    )


def _aggregate_with_percentiles(
    calls_df: DataFrame,
    key: str,
    latency: Column,
    metrics: Mapping[str, Column],
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Compute the given aggregate metrics and exact latency percentiles per key.

    Grouping sets produce each key's metrics and latency value counts in one pass, so only the
    aggregated rows need to be ranked.
    """
    is_total = F.grouping("value") == 1
    aggregated_df = (
        calls_df.withColumn("value", latency)
        .groupingSets([[key], [key, "value"]], key, "value")
        .agg(
            F.when(is_total, F.struct(*alias_columns(**metrics))).alias("totals"),
            F.when(is_total, 0).otherwise(F.count(latency)).alias("timed"),
        )
    )
    ranked_df = with_running_totals(aggregated_df, [key], ["value"], "timed")
    quantiles = {
        name: quantile("value", probability)
        for name, probability in percentiles.items()
    }
    passthrough_metrics = {name: F.max(f"totals.{name}") for name in metrics}
    return ranked_df.groupBy(key).agg(
        *alias_columns(**passthrough_metrics, **quantiles)
    )


def compute_sliding_window_health(
    deduplicated_df: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    service_levels: ServiceLevels = ServiceLevels(),
) -> DataFrame:
    """Count calls, errors and slow calls per sliding window of a deduplicated batch or stream."""
    status = F.col("status")
    call_count = F.col("calls")
    return (
        deduplicated_df.groupBy(
            F.window("started_at", window_duration, slide_duration)["start"].alias(
                "window_start"
            )
        )
        .agg(
            *alias_columns(
                calls=F.count("*"),
                errors=F.count_if(status.isNull() | (status >= 400)),
                slow_calls=F.count_if(F.col("latency_ms") > service_levels.latency_ms),
            )
        )
        .withColumn(
            "error_alert", F.col("errors") / call_count > service_levels.error_rate
        )
        .withColumn(
            "latency_alert",
            F.col("slow_calls") / call_count > service_levels.slow_share,
        )
    )
