"""DuckDB SQL for the profiling queries."""

from tallyrisk.queries import shared_sql as shared
from tallyrisk.queries.features_sql import RISK_BANDS, TRAINING_SET

PREVIEW_LEDGER = (
    f"SELECT * FROM ledger ORDER BY landed_on, {shared.TRANSACTION} LIMIT 3"
)


def _column_profile_sql(table: str, number: int, column: str, data_type: str) -> str:
    top_value_clause = f"""FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1"""
    categorical_stats = f"""count(DISTINCT {column}) AS distinct_count,
        (SELECT {column}::TEXT {top_value_clause}) AS top_value,
        (SELECT count(*) {top_value_clause}) AS top_count"""
    value = f"{column}::DOUBLE"
    numeric_stats = f"""avg({column}) AS mean_value, stddev_samp({value}) AS std_value,
        min({value}) AS min_value, quantile_cont({value}, 0.25) AS q25, median({value}) AS q50,
        quantile_cont({value}, 0.75) AS q75, max({value}) AS max_value"""
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {number} AS column_no,
            '{data_type}' AS data_type, count(*) AS row_count, count({column}) AS non_null,
            {categorical_stats if data_type in ("string", "timestamp_ntz") else numeric_stats}
        FROM {table}"""


INPUT_PROFILE = " UNION ALL BY NAME ".join(
    [
        _column_profile_sql("ledger", 4, "amount", "decimal(18,2)"),
        _column_profile_sql("ledger", 1, "transaction_id", "string"),
        _column_profile_sql("ledger", 2, "customer_id", "string"),
        _column_profile_sql("ledger", 3, "txn_timestamp", "timestamp_ntz"),
        _column_profile_sql("ledger", 5, "txn_type", "string"),
        _column_profile_sql("ledger", 6, "description", "string"),
        _column_profile_sql("customer_labels", 1, "customer_id", "string"),
        _column_profile_sql("customer_labels", 2, "defaulted_within_90d", "int"),
    ]
)

LEDGER_SUMMARY = """
    WITH sizes AS (SELECT count(*) AS n FROM ledger WHERE customer_id NOT NULL GROUP BY customer_id)
    SELECT count(*) AS total_transactions,
        count(*) FILTER (txn_type = 'credit') AS credit_transactions,
        count(*) FILTER (txn_type = 'debit') AS debit_transactions,
        coalesce(sum(amount) FILTER (txn_type = 'credit'), 0)::DOUBLE AS total_credit_amount,
        coalesce(sum(amount) FILTER (txn_type = 'debit'), 0)::DOUBLE AS total_debit_amount,
        coalesce(sum(amount), 0)::DOUBLE AS net_amount,
        min(txn_timestamp) AS earliest, max(txn_timestamp) AS latest,
        date_sub('day', earliest, latest) AS span_days,
        min(amount)::DOUBLE AS min_amount, max(amount)::DOUBLE AS max_amount,
        avg(amount) AS mean_amount, median(amount::DOUBLE) AS median_amount,
        stddev_samp(amount) AS std_amount,
        (SELECT min(n) FROM sizes) AS min_per_customer,
        (SELECT max(n) FROM sizes) AS max_per_customer,
        (SELECT avg(n) FROM sizes) AS mean_per_customer,
        (SELECT median(n) FROM sizes) AS median_per_customer
    FROM ledger"""

LABEL_SUMMARY = """
    SELECT count(*) AS total_customers,
        coalesce(sum(defaulted_within_90d), 0)::BIGINT AS with_default,
        count(*) FILTER (defaulted_within_90d = 0) AS without_default,
        avg(defaulted_within_90d) AS default_rate
    FROM customer_labels"""

EXPLORATION_REPORT = f"""
    SELECT defaulted_within_90d, count(*) AS row_count, credit_q1, credit_median, credit_q3,
        min(total_credit) FILTER (inside) AS whisker_low,
        max(total_credit) FILTER (inside) AS whisker_high,
        count(*) FILTER (NOT inside) AS outliers, avg(flag_rent_mortgage) AS rent_rate
    FROM (SELECT *, quantile_cont(total_credit, 0.25) OVER alike AS credit_q1,
              median(total_credit) OVER alike AS credit_median,
              quantile_cont(total_credit, 0.75) OVER alike AS credit_q3,
              1.5 * (credit_q3 - credit_q1) AS reach,
              total_credit BETWEEN credit_q1 - reach AND credit_q3 + reach AS inside
          FROM ({TRAINING_SET}) WHERE defaulted_within_90d IS NOT NULL
          WINDOW alike AS (PARTITION BY defaulted_within_90d))
    GROUP BY ALL"""

TARGET_CORRELATION = f"""
    SELECT feature, count(value) AS pairs,
        nullif(corr(value, defaulted_within_90d), 'NaN'::DOUBLE) AS correlation
    FROM {shared.unpivot_features(shared.LABELLED_FEATURES)} GROUP BY feature"""

DEFAULT_RATE_BY_SEGMENT = f"""
    WITH labelled AS (
        SELECT defaulted_within_90d AS defaulted, COLUMNS('^flag_|_band$|^has_')::TEXT
        FROM {shared.LABELLED_FEATURES} JOIN ({RISK_BANDS}) USING (customer_id))
    SELECT dimension, segment, count(*) AS customers, sum(defaulted)::BIGINT AS defaults,
        avg(defaulted) AS default_rate,
        avg(defaulted) / (SELECT nullif(avg(defaulted), 0) FROM labelled) AS lift
    FROM (UNPIVOT labelled ON * EXCLUDE (defaulted) INTO NAME dimension VALUE segment)
    GROUP BY dimension, segment"""
