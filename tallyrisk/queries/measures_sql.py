"""DuckDB SQL for the drill-down queries."""

from tallyrisk.queries.shared_sql import HAS_RISKY_KEYWORD, SALARY

LEDGER_BOUNDS = """
    SELECT min(txn_timestamp) AS ledger_start, max(txn_timestamp) AS as_of,
        as_of - INTERVAL 30 DAY AS recent_from
    FROM ledger"""

FILTER_BY_SIGN = "SELECT * FROM ledger WHERE amount > 0"

FILTER_RECENT_CREDITS = f"""
    {FILTER_BY_SIGN} AND txn_timestamp >= (SELECT recent_from FROM ({LEDGER_BOUNDS}))"""

FILTER_BY_KEYWORDS = f"SELECT * FROM ledger WHERE {HAS_RISKY_KEYWORD}"

MONTHLY_SALARY = f"""
    SELECT customer_id, date_trunc('month', txn_timestamp)::DATE AS month_start,
        bool_or({SALARY})::INT AS has_salary
    FROM ledger WHERE amount > 0 AND customer_id NOT NULL AND txn_timestamp NOT NULL GROUP BY ALL"""

ACTIVITY_SPAN = """
    SELECT customer_id, min(txn_timestamp) AS first_at, max(txn_timestamp) AS last_at,
        date_sub('day', first_at, last_at) + 1 AS days_active,
        CASE WHEN days_active < 30 THEN 1 ELSE days_active / 30 END AS months_active
    FROM ledger WHERE customer_id IS NOT NULL GROUP BY customer_id"""
