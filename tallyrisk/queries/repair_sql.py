"""DuckDB SQL for the data repair queries."""

from tallyrisk.queries.shared_sql import TRANSACTION, contains_keyword

_USABLE_TRANSACTIONS = """(
    SELECT *, try_cast(regexp_extract(transaction_id, '^T([0-9]{1,18})$', 1) AS BIGINT) AS id_no
    FROM ledger WHERE transaction_id NOT NULL AND customer_id NOT NULL AND amount NOT NULL)"""

_NEIGHBOUR_ESTIMATES = f"""(
    WITH usable AS {_USABLE_TRANSACTIONS},
    anchors AS (FROM usable WHERE txn_timestamp IS NOT NULL AND id_no IS NOT NULL),
    numbered AS (SELECT customer_id, id_no, min(txn_timestamp) AS booked FROM anchors GROUP BY ALL),
    gaps AS (
        SELECT customer_id, to_seconds(date_sub('second', min(txn_timestamp), max(txn_timestamp))
            // greatest(count(*) - 1, 1)) AS gap
        FROM anchors GROUP BY customer_id),
    undated AS (
        SELECT u.*, a.booked AS earlier, b.booked AS later, gap
        FROM (FROM usable WHERE txn_timestamp IS NULL) u
        ASOF LEFT JOIN numbered a ON a.customer_id = u.customer_id AND a.id_no < u.id_no
        ASOF LEFT JOIN numbered b ON b.customer_id = u.customer_id AND b.id_no > u.id_no
        LEFT JOIN gaps g ON g.customer_id = u.customer_id)
    SELECT *,
        coalesce(date_trunc('second', make_timestamp((epoch_us(earlier) + epoch_us(later)) // 2)),
            earlier + gap, later - gap) AS imputed_timestamp,
        CASE WHEN earlier IS NULL AND later IS NULL THEN 'dropped' WHEN later IS NULL THEN 'after'
            WHEN earlier IS NULL THEN 'before' ELSE 'between' END AS method
    FROM undated)"""

_TYPE_FROM_SIGN = "CASE WHEN amount > 0 THEN 'credit' WHEN amount < 0 THEN 'debit' END"
_HAS_CREDIT_KEYWORD = contains_keyword("payroll|payment|deposit|credit|bonus")
_HAS_DEBIT_KEYWORD = contains_keyword("rent|purchase|debit|fee|withdrawal")
_TYPE_FROM_TEXT = f"""CASE WHEN {_HAS_CREDIT_KEYWORD} > {_HAS_DEBIT_KEYWORD} THEN 'credit'
    WHEN {_HAS_DEBIT_KEYWORD} > {_HAS_CREDIT_KEYWORD} THEN 'debit' END"""

REPAIR_LEDGER = f"""
    SELECT transaction_id, customer_id, booked_at AS txn_timestamp, amount, kind AS txn_type,
        coalesce(description, upper(coalesce(kind, 'unknown')) || ' TRANSACTION') AS description,
        source.txn_timestamp IS NULL AS time_filled,
        source.txn_type IS NULL AND kind IS NOT NULL AS type_filled,
        source.description IS NULL AS description_filled
    FROM (SELECT *, coalesce(txn_type, {_TYPE_FROM_SIGN}, {_TYPE_FROM_TEXT}) AS kind
          FROM (SELECT {TRANSACTION}, txn_timestamp AS booked_at FROM {_USABLE_TRANSACTIONS}
                UNION ALL SELECT {TRANSACTION}, imputed_timestamp FROM {_NEIGHBOUR_ESTIMATES})
         ) AS source
    WHERE booked_at IS NOT NULL"""

DROP_NULL_LABELS = """
    SELECT * FROM customer_labels WHERE customer_id NOT NULL AND defaulted_within_90d NOT NULL"""

DROP_UNUSABLE_TRANSACTIONS = f"SELECT * EXCLUDE (id_no) FROM {_USABLE_TRANSACTIONS}"

IMPUTE_DESCRIPTION = """
    SELECT * REPLACE (
            coalesce(description, upper(coalesce(txn_type, 'unknown')) || ' TRANSACTION')
                AS description),
        description IS NULL AS description_missing
    FROM ledger"""

IMPUTE_TIME_FROM_NEIGHBOURS = f"""
    SELECT transaction_id, customer_id, amount, imputed_timestamp, method
    FROM {_NEIGHBOUR_ESTIMATES}"""

IMPUTE_TIME_FROM_MEDIAN = f"""
    SELECT transaction_id, customer_id, amount,
        make_timestamp(floor(coalesce(own, overall) / 1e6)::BIGINT * 1000000) AS imputed_timestamp,
        CASE WHEN own NOT NULL THEN 'customer' WHEN overall NOT NULL THEN 'ledger'
            ELSE 'dropped' END AS method
    FROM (SELECT *, median(epoch_us(txn_timestamp)) OVER (PARTITION BY customer_id) AS own,
              median(epoch_us(txn_timestamp)) OVER () AS overall
          FROM {_USABLE_TRANSACTIONS})
    WHERE txn_timestamp IS NULL"""

INFER_TRANSACTION_TYPES = f"""
    SELECT transaction_id, customer_id, amount, {_TYPE_FROM_SIGN} AS type_from_sign,
        {_TYPE_FROM_TEXT} AS type_from_text, coalesce(type_from_sign, type_from_text) AS inferred_type
    FROM ledger WHERE txn_type IS NULL"""

DEDUPE_LEDGER = """
    SELECT *, count(*) OVER (PARTITION BY transaction_id) - 1 AS rows_removed
    FROM ledger WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY landed_on, txn_timestamp, customer_id, amount, txn_type, description) = 1"""
