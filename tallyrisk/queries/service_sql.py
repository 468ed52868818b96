"""DuckDB SQL for the service monitoring and drift queries."""

from tallyrisk.queries import shared_sql as shared
from tallyrisk.queries.features_sql import SCORING_FEATURES
from tallyrisk.queries.shared_sql import (
    CONSISTENT_LABELS,
    CALLS,
    features,
    unpivot_features,
)

_PSI = """sum((greatest(c, 0.0001) - greatest(b, 0.0001))
    * ln(greatest(c, 0.0001) / greatest(b, 0.0001)))"""
_SCORE_BIN = "least(9, floor(10 * probability))::INT"

VALIDATE_RESPONSES = f"SELECT call_id, outcome, prediction, probability FROM {CALLS}"

ERROR_BREAKDOWN = f"""
    SELECT CASE outcome
            WHEN 'no_response' THEN split_part(coalesce(error, 'Request error'), ':', 1)
            WHEN 'http_error' THEN 'HTTP ' || status
            WHEN 'invalid_json' THEN 'Invalid JSON response'
            WHEN 'missing_prediction' THEN 'Response missing prediction field'
            WHEN 'bad_type' THEN 'Invalid prediction type'
            ELSE 'Invalid prediction value' END AS error_kind,
        count(*) AS calls, count(*) / sum(count(*)) OVER () AS share
    FROM {CALLS} WHERE outcome <> 'ok' GROUP BY error_kind"""

LOAD_TEST_REPORT = f"""
    SELECT caller, count(*) AS total_requests,
        count(*) FILTER (outcome = 'ok') AS successful_requests,
        total_requests - successful_requests AS failed_requests,
        100 * successful_requests / total_requests AS success_rate,
        max(offset_us / 1e6 + coalesce(latency_ms, 0) / 1e3) AS duration_seconds,
        if(duration_seconds > 0, total_requests / duration_seconds, 0) AS requests_per_second,
        if(duration_seconds > 0, successful_requests / duration_seconds, 0) AS successful_rps,
        coalesce(avg(ok_ms), 0) AS avg_ms, coalesce(min(ok_ms), 0) AS min_ms,
        coalesce(max(ok_ms), 0) AS max_ms, coalesce(median(ok_ms), 0) AS median_ms,
        stddev_samp(ok_ms) AS stddev_ms
    FROM (SELECT *, CASE WHEN outcome = 'ok' THEN latency_ms END AS ok_ms,
              epoch_us(started_at) - min(epoch_us(started_at)) OVER (PARTITION BY caller)
                  AS offset_us
          FROM {CALLS})
    GROUP BY caller"""

SERVICE_ALERTS = """
    SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS calls,
        count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
        count(*) FILTER (status >= 500) AS server_errors,
        count(*) FILTER (status IS NULL) AS unanswered,
        (client_errors + server_errors + unanswered) / calls AS error_rate,
        (calls - server_errors - unanswered) / calls AS availability,
        quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
        quantile_cont(latency_ms, 0.99) AS p99_ms, avg(inference_ms) AS mean_inference_ms,
        (p95_ms > 100) IS TRUE AS latency_alert, error_rate > 0.01 AS error_alert,
        availability < 0.995 AS availability_alert
    FROM (SELECT DISTINCT * FROM request_log) GROUP BY hour_start"""

_LATEST_PREDICTIONS = f"""(
    SELECT model_version, probability, prediction, defaulted_within_90d AS actual
    FROM {CALLS} JOIN {CONSISTENT_LABELS} USING (customer_id)
    WHERE model_version IS NOT NULL AND probability IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_version, customer_id
        ORDER BY started_at DESC, call_id DESC) = 1)"""

DECISION_THRESHOLDS = f"""
    SELECT model_version, threshold, count(*) AS customers,
        avg((probability < threshold)::INT) AS approval_rate,
        avg(actual) FILTER (probability < threshold) AS approved_default_rate,
        avg(actual) FILTER (probability >= threshold) AS precision_rate,
        avg((probability >= threshold)::INT) FILTER (actual = 1) AS recall_rate
    FROM (SELECT *, unnest(range(1, 20)) / 20 AS threshold FROM {_LATEST_PREDICTIONS}) GROUP BY ALL"""

EVALUATE_MODELS = f"""
    WITH kept AS {_LATEST_PREDICTIONS},
    duels AS (
        SELECT model_version, avg((sign(bad.probability - good.probability) + 1) / 2) AS won
        FROM kept bad JOIN kept good USING (model_version)
        WHERE bad.actual = 1 AND good.actual = 0 GROUP BY model_version)
    SELECT model_version, count(*) AS customers,
        count(*) FILTER (prediction = 1 AND actual = 1) AS true_positives,
        count(*) FILTER (prediction = 1 AND actual = 0) AS false_positives,
        count(*) FILTER (prediction = 0 AND actual = 0) AS true_negatives,
        count(*) FILTER (prediction = 0 AND actual = 1) AS false_negatives,
        avg(actual) FILTER (prediction = 1) AS precision_rate,
        avg(prediction) FILTER (actual = 1) AS recall_rate,
        max(won) AS roc_auc, avg((probability - actual) ** 2) AS brier_score
    FROM kept LEFT JOIN duels USING (model_version) GROUP BY model_version"""

PREDICTION_DRIFT = f"""
    WITH answers AS (
        SELECT model_version, started_at::DATE AS call_date, probability, {_SCORE_BIN} AS score_bin,
            call_date < min(call_date) OVER (PARTITION BY model_version) + 7 AS early
        FROM {CALLS} WHERE model_version IS NOT NULL AND probability IS NOT NULL),
    bins AS (
        SELECT model_version, call_date, count(*) AS calls, avg(probability) AS mean_probability,
            unnest(range(10)) AS bin
        FROM answers GROUP BY model_version, call_date),
    shares AS (
        SELECT *,
            (SELECT avg((score_bin = bin)::INT) FROM answers a
             WHERE a.model_version = bins.model_version AND early) AS b,
            (SELECT avg((score_bin = bin)::INT) FROM answers a
             WHERE a.model_version = bins.model_version AND a.call_date = bins.call_date) AS c
        FROM bins)
    SELECT model_version, call_date, calls, mean_probability, {_PSI} AS psi
    FROM shares GROUP BY ALL"""

CONCEPT_DRIFT = f"""
    SELECT *, arg_min(default_rate, week_start) OVER (PARTITION BY score_bin) AS first_default_rate
    FROM (SELECT date_trunc('week', started_at)::DATE AS week_start, {_SCORE_BIN} AS score_bin,
              count(*) AS calls, avg(probability) AS mean_probability,
              avg(defaulted_within_90d) AS default_rate
          FROM {CALLS} JOIN {CONSISTENT_LABELS} USING (customer_id)
          WHERE probability IS NOT NULL GROUP BY ALL)"""

_UNPIVOT_FIELDS = (
    "UNPIVOT (value FOR field IN (txn_count, total_debit, total_credit, avg_amount))"
)
REQUEST_DRIFT = f"""
    WITH sent AS (
        SELECT date_trunc('week', received_at)::DATE AS week_start, field, round(value, 6) AS x
        FROM {shared.VALID_REQUESTS} {_UNPIVOT_FIELDS}),
    pooled AS (
        SELECT *, 1 AS asked FROM sent
        UNION ALL SELECT week_start, field, round(value, 6), 0
        FROM (FROM ({SCORING_FEATURES}) {_UNPIVOT_FIELDS})
        JOIN (SELECT DISTINCT week_start, field FROM sent) USING (field)),
    gaps AS (
        SELECT *, sum(asked) OVER upto / sum(asked) OVER whole
            - sum(1 - asked) OVER upto / nullif(sum(1 - asked) OVER whole, 0) AS gap
        FROM pooled WINDOW whole AS (PARTITION BY week_start, field),
            upto AS (PARTITION BY week_start, field ORDER BY x))
    SELECT week_start, field, sum(asked)::BIGINT AS requests, max(abs(gap)) AS ks_distance
    FROM gaps GROUP BY ALL"""

FEATURE_DRIFT = f"""
    WITH pooled AS (
        SELECT feature, round(value, 6) AS x, 1 AS earlier
        FROM {unpivot_features(features(shared.EARLIER_LEDGER))}
        UNION ALL SELECT feature, round(value, 6), 0 FROM {unpivot_features(features())}),
    deciles AS (
        SELECT feature, [xs[ceil(k * len(xs) / 10)::INT] FOR k IN range(1, 10)] AS cuts
        FROM (SELECT feature, list(x ORDER BY x) AS xs FROM pooled
              WHERE earlier = 1 AND x IS NOT NULL GROUP BY feature)),
    bins AS (
        SELECT feature, sum(earlier) AS base, sum(1 - earlier) AS later,
            CASE WHEN x IS NOT NULL THEN coalesce(len([1 FOR cut IN cuts IF cut < x]), 0) END AS bin
        FROM pooled LEFT JOIN deciles USING (feature) GROUP BY feature, bin),
    shares AS (
        SELECT feature, (sum(base) OVER whole)::BIGINT AS base_customers,
            (sum(later) OVER whole)::BIGINT AS current_customers,
            base / base_customers AS b, later / current_customers AS c
        FROM bins WINDOW whole AS (PARTITION BY feature))
    SELECT feature, base_customers, current_customers,
        CASE WHEN base_customers > 0 THEN {_PSI} END AS psi
    FROM shares GROUP BY feature, base_customers, current_customers"""
