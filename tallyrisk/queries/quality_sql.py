"""DuckDB SQL for the data quality queries."""

from tallyrisk.queries import profiling_sql
from tallyrisk.queries import shared_sql as shared
from tallyrisk.queries.shared_sql import TRANSACTION, null_if_missing

_NULL_NORMALISED_COLUMNS = ", ".join(
    f"{null_if_missing(name)} AS {name}" for name in TRANSACTION.split(", ")
)
_CELLS = f"(SELECT {_NULL_NORMALISED_COLUMNS}, landed_on FROM ledger_raw)"
_UNPIVOTED_CELLS = (
    f"(FROM {_CELLS} UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({TRANSACTION})))"
)


def _duplicate_count_sql(relation: str, columns: str) -> str:
    distinct_count = (
        f"(SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {relation}))"
    )
    return f"(SELECT count(*) - {distinct_count} FROM {relation})"


def _unmatched_customers_sql(left: str, right: str) -> str:
    return f"SELECT customer_id FROM {left} EXCEPT SELECT customer_id FROM {right}"


def _violation_count_sql(rule: str) -> str:
    return f"(SELECT count(*) FROM checks WHERE {rule})"


NULL_COUNTS = f"""
    SELECT file, column_name, count(*) - count(cell) AS missing_count,
        missing_count / count(*) AS missing_rate
    FROM (SELECT 'transactions' AS file, column_name, cell FROM {_UNPIVOTED_CELLS}
          UNION ALL SELECT 'labels', 'customer_id', customer_id FROM customer_labels
          UNION ALL SELECT 'labels', 'defaulted_within_90d', defaulted_within_90d::TEXT
              FROM customer_labels)
    GROUP BY file, column_name HAVING missing_count > 0"""

QUALITY_REPORT = f"""
    WITH cells AS {_CELLS}, checks AS {shared.RULE_CHECKS}, gaps AS ({NULL_COUNTS})
    SELECT rule_no, file, issue, issue_count::BIGINT AS issue_count FROM (VALUES
        (1, 'labels', 'Missing values',
            (SELECT sum(missing_count) FROM gaps WHERE file = 'labels')),
        (2, 'transactions', 'Missing values',
            (SELECT sum(missing_count) FROM gaps WHERE file = 'transactions')),
        (3, 'labels', 'Duplicate rows', {_duplicate_count_sql("customer_labels", "*")}),
        (4, 'labels', 'Duplicate customer_ids', {_duplicate_count_sql("customer_labels", "customer_id")}),
        (5, 'transactions', 'Duplicate rows', {_duplicate_count_sql("cells", TRANSACTION)}),
        (6, 'transactions', 'Duplicate transaction_ids',
            {_duplicate_count_sql("cells", "transaction_id")}),
        (7, 'transactions', 'Invalid timestamp format', {_violation_count_sql("invalid_timestamp")}),
        (8, 'labels', 'Invalid defaulted_within_90d values',
            (SELECT count(*) FROM customer_labels
             WHERE ({shared.number("defaulted_within_90d::TEXT")} IN (0, 1)) IS NOT TRUE)),
        (9, 'transactions', 'Invalid transaction types', {_violation_count_sql("invalid_type")}),
        (10, 'transactions', 'Amounts that are not numbers', {_violation_count_sql("non_numeric_amount")}),
        (11, 'transactions', 'Extremely large amounts', {_violation_count_sql("extreme_amount")}),
        (12, 'transactions', 'Zero amount transactions', {_violation_count_sql("zero_amount")}),
        (13, 'transactions', 'Future date transactions', {_violation_count_sql("future_date")}),
        (14, 'transactions', 'Very old date transactions', {_violation_count_sql("old_date")}),
        (15, 'transactions', 'Credit transactions with negative amounts',
            {_violation_count_sql("negative_credit")}),
        (16, 'transactions', 'Debit transactions with positive amounts',
            {_violation_count_sql("positive_debit")}),
        (17, 'transactions', 'Customer IDs missing in labels',
            (SELECT count(*) FROM ({_unmatched_customers_sql("cells", "customer_labels")}))),
        (18, 'labels', 'Customer IDs with no transactions',
            (SELECT count(*) FROM ({_unmatched_customers_sql("customer_labels", "cells")})))
    ) AS issues (rule_no, file, issue, issue_count)
    WHERE issue_count > 0"""

_AUDITED_RECORDS = (
    f"FROM {shared.RECORDS} WHERE file_id IN {shared.LATEST_FILES} AND NOT ragged"
)
_LABEL_CELL = null_if_missing(shared.cell("defaulted_within_90d"))


def _unpivot_metrics_sql(query: str, id_columns: str = "", skipped: str = "") -> str:
    """Return SQL that unpivots a query's metric columns into (`figure`, `value`) rows."""
    metric_columns = (
        f"* EXCLUDE ({id_columns or skipped})" if id_columns or skipped else "*"
    )
    metrics_sql = (
        f"SELECT COLUMNS({metric_columns})::DOUBLE, {id_columns} FROM ({query})"
    )
    unpivot_columns = f"COLUMNS({metric_columns if id_columns else '*'})"
    return f"(FROM ({metrics_sql}) UNPIVOT INCLUDE NULLS (value FOR figure IN ({unpivot_columns})))"


_FILE_ISSUES = f"""
    WITH ledger_raw AS (
        SELECT {", ".join(f"{shared.cell(name)} AS {name}" for name in TRANSACTION.split(", "))},
            NULL AS landed_on
        FROM audited WHERE dataset = 'transactions'),
    customer_labels AS (
        SELECT customer_id, {_LABEL_CELL} AS defaulted_within_90d
        FROM audited WHERE dataset = 'labels')
    FROM ({QUALITY_REPORT})"""

AUDIT_CSV_FILES = f"""
    WITH audited AS MATERIALIZED ({_AUDITED_RECORDS}),
    ledger AS (SELECT {TRANSACTION} FROM audited WHERE dataset = 'transactions'),
    customer_labels AS (
        SELECT customer_id, outcome AS defaulted_within_90d FROM audited WHERE dataset = 'labels'),
    inputs AS (
        SELECT dataset, count(*) FILTER (taken) AS files,
            count(*) FILTER (NOT loadable) AS unloadable_files,
            coalesce(sum(records - ragged_records) FILTER (taken), 0) AS records,
            coalesce(sum(ragged_records) FILTER (taken), 0) AS ragged_records
        FROM (VALUES ('transactions'), ('labels')) AS datasets (dataset)
        LEFT JOIN (SELECT *, file_id IN {shared.LATEST_FILES} AS taken FROM {shared.FILE_COUNTS})
            USING (dataset)
        GROUP BY dataset)
    SELECT dataset, 'input' AS section, figure AS item, value
    FROM {_unpivot_metrics_sql("FROM inputs", "dataset")}
    UNION ALL SELECT if(rule_no IN (1, 3, 4, 8, 18), 'labels', 'transactions'), 'issues',
        'rule_' || rule_no, coalesce(issue_count, 0)
    FROM range(1, 19) AS rules (rule_no) LEFT JOIN ({_FILE_ISSUES}) USING (rule_no)
    UNION ALL SELECT if(table_name = 'ledger', 'transactions', 'labels'), 'profile',
        column_name || '.' || figure, value
    FROM {_unpivot_metrics_sql(profiling_sql.INPUT_PROFILE, "table_name, column_name, data_type, top_value")}
    WHERE figure = 'non_null' OR figure NOT IN ('column_no', 'row_count')
        AND (figure LIKE '%count') <> (column_name IN ('amount', 'defaulted_within_90d'))
    UNION ALL SELECT 'transactions', 'summary', *
    FROM {_unpivot_metrics_sql(profiling_sql.LEDGER_SUMMARY, skipped="earliest, latest")}
    UNION ALL SELECT 'labels', 'summary', * FROM {_unpivot_metrics_sql(profiling_sql.LABEL_SUMMARY)}"""

PARSE_RAW_LEDGER = f"""
    SELECT {null_if_missing("transaction_id")} AS transaction_id, {null_if_missing("customer_id")} AS customer_id,
        booked_at AS txn_timestamp, money AS amount, {null_if_missing("txn_type")} AS txn_type,
        {null_if_missing("description")} AS description, landed_on,
        invalid_timestamp AS bad_timestamp, non_numeric_amount AS bad_amount
    FROM {shared.RULE_CHECKS}"""

ROW_RULE_VIOLATIONS = f"""
    SELECT rule_name, {TRANSACTION}, landed_on FROM {shared.RULE_RESULTS} WHERE broken"""

LABEL_RULE_VIOLATIONS = """
    SELECT *, (defaulted_within_90d IN (0, 1)) IS NOT TRUE AS invalid_label,
        count(*) OVER customer AS id_rows,
        list_has_all(list(defaulted_within_90d) OVER customer, [0, 1]) AS conflicting
    FROM customer_labels WINDOW customer AS (PARTITION BY customer_id)
    QUALIFY invalid_label OR id_rows > 1"""

DUPLICATE_TRANSACTION_ROWS = f"""
    SELECT *, count(*) OVER same_id AS id_rows,
        count(DISTINCT ({TRANSACTION})) OVER same_id AS id_variants
    FROM ledger WINDOW same_id AS (PARTITION BY transaction_id) QUALIFY id_rows > 1"""

CUSTOMERS_MISSING_LABELS = _unmatched_customers_sql("ledger", "customer_labels")

CUSTOMERS_WITHOUT_TRANSACTIONS = _unmatched_customers_sql("customer_labels", "ledger")

MISSING_VALUE_ALERTS = f"""
    SELECT landed_on, column_name, count(*) AS row_count, row_count - count(cell) AS missing_count,
        missing_count / row_count AS missing_rate,
        column_name NOT IN ('txn_type', 'description') AND 5 * missing_count > row_count AS alert
    FROM {_UNPIVOTED_CELLS} GROUP BY landed_on, column_name"""

REPAIR_MONITOR = """
    SELECT landed_on, count(*) AS row_count, count(*) FILTER (NOT usable) AS unusable,
        count(*) FILTER (usable AND txn_timestamp IS NULL) AS needs_time,
        count(*) FILTER (usable AND txn_type IS NULL) AS needs_type,
        count(*) FILTER (usable AND description IS NULL) AS needs_description,
        count(*) FILTER (usable AND NOT whole) AS needs_repair,
        count(*) FILTER (usable AND whole) AS intact, intact / row_count AS intact_rate
    FROM (SELECT *, transaction_id NOT NULL AND customer_id NOT NULL AND amount NOT NULL AS usable,
              txn_timestamp NOT NULL AND txn_type NOT NULL AND description NOT NULL AS whole
          FROM ledger)
    GROUP BY landed_on"""

VOLUME_ANOMALIES = """
    WITH calendar AS (
        SELECT unnest(generate_series(min(txn_timestamp)::DATE, max(txn_timestamp)::DATE,
            INTERVAL 1 DAY))::DATE AS txn_date FROM ledger),
    daily AS (
        SELECT txn_date, count(txn_timestamp) AS txn_rows
        FROM calendar LEFT JOIN ledger ON txn_timestamp::DATE = txn_date GROUP BY txn_date),
    weeks AS (
        SELECT *, CASE WHEN count(*) OVER past = 7 THEN sum(txn_rows) OVER past END AS past_rows
        FROM daily WINDOW past AS (ORDER BY txn_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
    SELECT txn_date, txn_rows, past_rows / 7 AS baseline,
        (2 * abs(7 * txn_rows - past_rows) > past_rows) IS TRUE AS alert
    FROM weeks"""

CUSTOMER_ID_VARIANTS = """
    SELECT customer_id, coalesce(booked, 0) AS txn_rows, coalesce(labelled, 0) AS label_rows,
        first(customer_id) OVER (alike ORDER BY label_rows = 0, txn_rows DESC, customer_id)
            AS likely_id,
        count(*) OVER alike AS spellings
    FROM (SELECT customer_id, count(*) AS booked FROM ledger GROUP BY ALL)
    FULL JOIN (SELECT customer_id, count(*) AS labelled FROM customer_labels GROUP BY ALL)
        USING (customer_id)
    WHERE customer_id IS NOT NULL
    WINDOW alike AS (PARTITION BY lower(trim(customer_id, ' '))) QUALIFY spellings > 1"""

DELIVERY_DATE_RANGES = f"""
    SELECT landed_on, count(booked_at) AS dated_rows,
        min(booked_at) AS earliest, max(booked_at) AS latest,
        count(*) FILTER (booked_at::DATE > landed_on) AS postdated,
        count(*) FILTER (booked_at::DATE < landed_on - 7) AS late,
        20 * (postdated + late) > dated_rows AS alert
    FROM {shared.PARSED_CELLS} GROUP BY landed_on"""

DUPLICATE_COUNTS = f"""
    SELECT {_duplicate_count_sql("ledger", TRANSACTION)} AS repeated_rows,
        {_duplicate_count_sql("ledger", "transaction_id")} AS repeated_ids"""
