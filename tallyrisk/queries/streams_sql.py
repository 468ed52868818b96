"""DuckDB queries for the expected output of each stream after all input is processed."""

from tallyrisk.queries import shared_sql as shared

STREAM_SCORES = f"""
    SELECT request_id, received_at, probability, prediction
    FROM {shared.scored(shared.VALID_REQUESTS)}"""

STREAM_CUSTOMER_FEATURES = f"SELECT * FROM {shared.features()}"

STREAM_FILE_INGEST = f"""
    SELECT dataset, landed_at::DATE AS landed_on, count(*) AS files,
        count(*) FILTER (NOT loadable) AS rejected_files,
        sum(if(loadable, ragged_records + mistyped_records, 0))::BIGINT AS quarantined_records,
        sum(if(loadable, records, 0))::BIGINT - quarantined_records AS loaded_records
    FROM {shared.FILE_COUNTS} GROUP BY dataset, landed_on"""

STREAM_LEDGER_UPSERTS = f"SELECT * FROM {shared.MERGED_LEDGER}"

STREAM_QUALITY_COUNTS = f"""
    SELECT landed_on, rule_name, count(*) AS row_count, count(*) FILTER (broken) AS violations
    FROM {shared.RULE_RESULTS} GROUP BY landed_on, rule_name"""

STREAM_SERVICE_HEALTH = """
    SELECT time_bucket(INTERVAL 15 MINUTE, started_at) - steps * INTERVAL 15 MINUTE AS window_start,
        count(*) AS calls, count(*) FILTER (status IS NULL OR status >= 400) AS errors,
        count(*) FILTER (latency_ms > 100) AS slow_calls,
        100 * errors > calls AS error_alert, 20 * slow_calls > calls AS latency_alert
    FROM (SELECT *, unnest(range(4)) AS steps FROM (SELECT DISTINCT * FROM request_log))
    GROUP BY window_start"""

STREAM_PREDICTION_OUTCOMES = f"""
    SELECT DISTINCT call_id, update_id, customer_id, model_version, prediction,
        defaulted_within_90d, prediction = defaulted_within_90d AS correct
    FROM {shared.CALLS} JOIN label_updates USING (customer_id)
    WHERE outcome = 'ok' AND defaulted_within_90d IN (0, 1)
        AND issued_at BETWEEN started_at AND started_at + INTERVAL 90 DAY"""
