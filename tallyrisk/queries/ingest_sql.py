"""DuckDB SQL for the ingest queries."""

from tallyrisk.queries.shared_sql import (
    FILE_COUNTS,
    FILES,
    LATEST_FILES,
    RECORDS,
    TRANSACTION,
    null_if_missing,
)

FILE_SCHEMA_ALERTS = f"""
    SELECT file_id,
        list_sort([x FOR x IN expected IF NOT list_contains(header, x)]) AS missing_columns,
        list_sort(list_distinct([x FOR x IN header IF NOT list_contains(expected, x)]))
            AS extra_columns,
        loadable, records, ragged_records, mistyped_records,
        NOT loadable OR len(header) > len(expected)
            OR ragged_records + mistyped_records > 0 AS alert
    FROM {FILE_COUNTS}"""

INGEST_TRANSACTION_FILES = f"""
    SELECT file_id, record_no, {TRANSACTION} FROM {RECORDS}
    WHERE dataset = 'transactions' AND file_id IN {LATEST_FILES} AND NOT ragged AND NOT mistyped"""

INGEST_LABEL_FILES = f"""
    SELECT file_id, record_no, customer_id, outcome::INT AS defaulted_within_90d FROM {RECORDS}
    WHERE dataset = 'labels' AND file_id IN {LATEST_FILES} AND NOT ragged
        AND customer_id IS NOT NULL AND outcome IN (0, 1)"""

EVOLVE_LEDGER_SCHEMA = f"""
    WITH taken AS (FROM {RECORDS} WHERE dataset = 'transactions' AND loadable AND NOT ragged),
    headers AS (
        SELECT column_name, min(landed_at) AS first_landed_at, count(*) AS files
        FROM (SELECT landed_at, unnest(header) AS column_name FROM {FILES}
              WHERE dataset = 'transactions' AND loadable)
        GROUP BY column_name),
    fills AS (
        SELECT column_name, count({null_if_missing("cell")}) AS filled
        FROM (SELECT unnest(header) AS column_name, unnest(cells) AS cell FROM taken)
        GROUP BY column_name)
    SELECT column_name,
        NOT list_contains(string_split('{TRANSACTION}', ', '), column_name) AS is_new,
        first_landed_at, files, coalesce(filled, 0) AS filled_rows,
        (SELECT count(*) FROM taken) - filled_rows AS empty_rows
    FROM headers LEFT JOIN fills USING (column_name)"""
