"""DuckDB SQL fragments shared by multiple queries.

The SQL favours readability over scalability and is independent of the Spark implementation.
"""

FEATURE_NAMES = """txn_count, total_debit, total_credit, avg_amount, debit_to_credit_ratio,
    days_since_last_credit, income_stability_ratio, flag_consistent_salary, flag_risky_spend,
    flag_rent_mortgage, flag_subscription"""
TRANSACTION = (
    "transaction_id, customer_id, txn_timestamp, amount, txn_type, description"
)
REQUEST_COLUMNS = """txn_count, total_debit, total_credit, avg_amount,
    kw_rent, kw_netflix, kw_tesco, kw_payroll, kw_bonus"""
REQUEST_NAMES = [name.strip() for name in REQUEST_COLUMNS.split(",")]


def words(expr: str = "description") -> str:
    """Return SQL that tokenises `expr` into a list of lowercase words."""
    return f"regexp_extract_all(lower(coalesce({expr}, '')), '[a-z]+')"


def contains_keyword(keywords: str) -> str:
    """Return a SQL predicate matching whole keywords, e.g. "rent|mortgage", in the description."""
    normalised_text = "regexp_replace(' ' || lower(coalesce(description, '')) || ' ', '[^a-z]+', ' ', 'g')"
    return f"regexp_matches({normalised_text}, ' ({keywords}) ')"


def null_if_missing(expr: str) -> str:
    """Return SQL that converts missing-value markers in `expr` to null."""
    null_markers = "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'"
    return f"CASE WHEN {expr} NOT IN ({null_markers}) THEN {expr} END"


def number(expr: str) -> str:
    """Return SQL that parses `expr` as a finite double, yielding null if it is invalid."""
    parsed = f"try_cast(trim({expr}) AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}) THEN {parsed} END"


def timestamp(expr: str) -> str:
    """Return SQL that parses `expr` as a timestamp, yielding null unless it round-trips exactly."""
    parsed = f"try_strptime({expr}, '%Y-%m-%dT%H:%M:%S')"
    round_trips = f"strftime({parsed}, '%Y-%m-%dT%H:%M:%S') = {expr}"
    return f"CASE WHEN {round_trips} AND year({parsed}) > 0 THEN {parsed} END"


SALARY = contains_keyword("payroll|salary|dividend|dwp|payout|bonus")
HAS_RISKY_KEYWORD = contains_keyword("bet|casino|crypto|gambling")
HAS_HOUSING_KEYWORD = contains_keyword("rent|mortgage|housing|council")
HAS_SUBSCRIPTION_KEYWORD = contains_keyword("netflix|amazon prime|hulu")


def customer_measures(ledger: str = "ledger") -> str:
    """Return SQL that computes each customer's features and intermediate aggregates."""
    return f"""(
    WITH booked AS (SELECT * FROM {ledger}),
    span AS (SELECT min(txn_timestamp) AS opened, max(txn_timestamp) AS closed FROM booked),
    totals AS (
        SELECT customer_id, count(transaction_id) AS txn_count,
            coalesce(sum(amount) FILTER (amount < 0), 0)::DOUBLE AS total_debit,
            coalesce(sum(amount) FILTER (amount > 0), 0)::DOUBLE AS total_credit,
            sum(amount)::DOUBLE / count(amount) AS avg_amount,
            coalesce(date_sub('day', max(txn_timestamp) FILTER (amount > 0), max(closed)),
                date_sub('day', max(opened), max(closed)) + 1) AS days_since_last_credit,
            coalesce(sum(amount) FILTER (amount > 0 AND txn_timestamp >= closed - INTERVAL 30 DAY),
                0)::DOUBLE AS credit_last_30d,
            date_sub('day', min(txn_timestamp), max(txn_timestamp)) + 1 AS days_active,
            count(DISTINCT date_trunc('month', txn_timestamp)) FILTER (amount > 0) AS credit_months,
            count(DISTINCT date_trunc('month', txn_timestamp))
                FILTER (amount > 0 AND {SALARY}) AS salary_months,
            (count(transaction_id) FILTER ({HAS_RISKY_KEYWORD}) > 0)::INT AS flag_risky_spend,
            (count(transaction_id) FILTER ({HAS_HOUSING_KEYWORD}) > 0)::INT AS flag_rent_mortgage,
            (count(transaction_id) FILTER ({HAS_SUBSCRIPTION_KEYWORD}) > 0)::INT AS flag_subscription
        FROM (SELECT *, (SELECT opened FROM span) opened, (SELECT closed FROM span) closed
              FROM booked)
        WHERE customer_id IS NOT NULL GROUP BY customer_id)
    SELECT *,
        CASE WHEN days_active < 30 THEN 1 ELSE days_active / 30 END AS months_active,
        abs(total_debit) / nullif(total_credit, 0) AS debit_to_credit_ratio,
        credit_last_30d * months_active / nullif(total_credit, 0) AS income_stability_ratio,
        (credit_months > 0 AND 10 * salary_months >= 9 * credit_months)::INT
            AS flag_consistent_salary
    FROM totals)"""


def features(ledger: str = "ledger") -> str:
    """Return SQL that selects the eleven features for each customer in `ledger`."""
    return f"(SELECT customer_id, {FEATURE_NAMES} FROM {customer_measures(ledger)})"


def unpivot_features(relation: str) -> str:
    """Return SQL that unpivots the eleven feature columns into (`feature`, `value`) rows."""
    casts = ", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURE_NAMES.split(","))
    return f"""(FROM (SELECT * REPLACE ({casts}) FROM {relation})
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_NAMES})))"""


EARLIER_LEDGER = "(FROM ledger WHERE landed_on < DATE '2025-01-01')"

CONSISTENT_LABELS = """(
    SELECT customer_id, min(defaulted_within_90d) AS defaulted_within_90d FROM customer_labels
    WHERE customer_id IS NOT NULL AND defaulted_within_90d IN (0, 1)
    GROUP BY customer_id HAVING count(DISTINCT defaulted_within_90d) = 1)"""

LABELLED_FEATURES = f"(FROM {features()} JOIN {CONSISTENT_LABELS} USING (customer_id))"

PARSED_CELLS = f"""(
    SELECT *, {timestamp("txn_timestamp")} AS booked_at, {number("amount")} AS money
    FROM ledger_raw)"""

RULE_CHECKS = f"""(
    SELECT *,
        {null_if_missing("txn_timestamp")} IS NOT NULL AND booked_at IS NULL AS invalid_timestamp,
        coalesce(txn_type, '') NOT IN ('credit', 'debit') AS invalid_type,
        {null_if_missing("amount")} IS NOT NULL AND money IS NULL AS non_numeric_amount,
        (abs(money) > 1000000) IS TRUE AS extreme_amount,
        (money = 0) IS TRUE AS zero_amount,
        (booked_at > TIMESTAMP '2025-06-01' + INTERVAL 365 DAY) IS TRUE AS future_date,
        (booked_at < TIMESTAMP '2000-01-01') IS TRUE AS old_date,
        (txn_type = 'credit' AND money < 0) IS TRUE AS negative_credit,
        (txn_type = 'debit' AND money > 0) IS TRUE AS positive_debit
    FROM {PARSED_CELLS})"""
RULE_NAMES = """invalid_timestamp, invalid_type, non_numeric_amount, extreme_amount, zero_amount,
    future_date, old_date, negative_credit, positive_debit"""
RULE_RESULTS = f"(FROM {RULE_CHECKS} UNPIVOT (broken FOR rule_name IN ({RULE_NAMES})))"

_JSON_OBJECT = """CASE WHEN json_valid(body) THEN
    CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"""


def _request_field_sql(name: str) -> str:
    text = f"(doc->>'{name}')"
    parsed = f"""CASE json_type(doc, '{name}') WHEN 'BOOLEAN' THEN ({text} = 'true')::DOUBLE
        ELSE {number(text)} END"""
    if not name.startswith("kw_"):
        return f"{parsed} AS {name}"
    return f"""CASE WHEN NOT json_exists(doc, '{name}') THEN 0
        WHEN {parsed} % 1 = 0 THEN try_cast({parsed} AS INT) END AS {name}"""


_FIELD_ERROR_CASES = " ".join(
    f"WHEN {name} IS NULL THEN if(json_exists(doc, '{name}'), 'invalid', 'missing') || ':{name}'"
    for name in REQUEST_NAMES
)
CHECKED_REQUESTS = f"""(
    SELECT *, CASE WHEN doc IS NULL THEN 'bad_json' {_FIELD_ERROR_CASES} END AS reason
    FROM (SELECT *, {", ".join(map(_request_field_sql, REQUEST_NAMES))}
          FROM (SELECT DISTINCT *, {_JSON_OBJECT} AS doc FROM score_requests)))"""
VALID_REQUESTS = (
    f"(SELECT * EXCLUDE (model_version) FROM {CHECKED_REQUESTS} WHERE reason IS NULL)"
)

_WEIGHTED_SUM = " + ".join(
    f"weights[{i}] * {name}" for i, name in enumerate(REQUEST_NAMES, start=1)
)
PROBABILITY = f"1 / (1 + exp(-(intercept + {_WEIGHTED_SUM})))"


def scored(relation: str) -> str:
    """Return SQL that scores `relation` with model v1.0, using its nine request fields."""
    model_clause = "FROM model_versions WHERE model_version = 'v1.0'"
    return f"""(
    SELECT *, {PROBABILITY} AS probability, (probability >= 0.5)::INT AS prediction
    FROM (SELECT *, (SELECT intercept {model_clause}) AS intercept, (SELECT weights {model_clause}) AS weights
          FROM {relation}))"""


_IN_NUMERIC_TYPES = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
CALLS = f"""(
    SELECT *,
        CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN NOT json_exists(doc, 'prediction') THEN 'missing_prediction'
            WHEN NOT json_type(doc, 'prediction') {_IN_NUMERIC_TYPES} THEN 'bad_type'
            WHEN answer NOT IN (0, 1) THEN 'bad_value' ELSE 'ok' END AS outcome,
        CASE WHEN outcome = 'ok' THEN answer::INT END AS prediction,
        CASE WHEN outcome = 'ok' AND json_type(doc, 'probability') {_IN_NUMERIC_TYPES}
            AND chance BETWEEN 0 AND 1 THEN chance END AS probability
    FROM (SELECT DISTINCT *, {_JSON_OBJECT} AS doc,
              try_cast(doc->>'prediction' AS DOUBLE) AS answer,
              try_cast(doc->>'probability' AS DOUBLE) AS chance
          FROM request_log))"""

_CSV_CELL = r'("([^"]|"")*"|[^",\n]*)'
FILES = rf"""(
    WITH texts AS (
        SELECT *, regexp_replace(content, '^' || chr(65279), '') AS unmarked,
            CASE WHEN regexp_full_match(unmarked, '{_CSV_CELL}((,|\r?\n){_CSV_CELL})*')
                THEN unmarked ELSE '' END AS text,
            CASE dataset WHEN 'transactions' THEN string_split('{TRANSACTION}', ', ')
                WHEN 'labels' THEN ['customer_id', 'defaulted_within_90d'] ELSE [] END AS expected
        FROM landed_files),
    split AS (
        SELECT *, [regexp_replace(line, '\r?\n$', '')
                   FOR line IN regexp_extract_all(text, '([^"\n]|"[^"]*")+\n?')] AS lines
        FROM texts),
    parsed AS (
        SELECT *, [[if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
                    FOR cell IN regexp_extract_all(line || ',', '{_CSV_CELL},', 1)]
                   FOR line IN lines IF line <> ''] AS all_records
        FROM split)
    SELECT file_id, file_name, dataset, landed_at, expected,
        coalesce(all_records[1], []) AS header, all_records[2:] AS body,
        len(expected) > 0 AND list_has_all(header, expected)
            AND list_unique(header) = len(header) AS loadable
    FROM parsed)"""


def cell(name: str) -> str:
    """Return SQL that looks up a raw CSV field by header name in a `RECORDS` row."""
    return f"cells[list_position(header, '{name}')]"


RECORDS = f"""(
    SELECT *, len(cells) <> len(header) AS ragged,
        {null_if_missing(cell("transaction_id"))} AS transaction_id,
        {null_if_missing(cell("customer_id"))} AS customer_id,
        {timestamp(cell("txn_timestamp"))} AS txn_timestamp,
        {number(cell("amount"))} AS amount,
        {null_if_missing(cell("txn_type"))} AS txn_type,
        {null_if_missing(cell("description"))} AS description,
        {number(cell("defaulted_within_90d"))} AS outcome,
        loadable AND NOT ragged AND CASE dataset
            WHEN 'labels' THEN outcome IS NULL AND {null_if_missing(cell("defaulted_within_90d"))} NOT NULL
            ELSE txn_timestamp IS NULL AND {null_if_missing(cell("txn_timestamp"))} IS NOT NULL
                OR amount IS NULL AND {null_if_missing(cell("amount"))} IS NOT NULL END AS mistyped
    FROM (SELECT * EXCLUDE (body), unnest(body) AS cells, generate_subscripts(body, 1) AS record_no
          FROM {FILES}))"""

LATEST_FILES = f"""(
    SELECT file_id FROM {FILES} WHERE loadable QUALIFY row_number() OVER (
        PARTITION BY dataset, file_name ORDER BY landed_at DESC, file_id DESC) = 1)"""

FILE_COUNTS = f"""(
    SELECT * EXCLUDE (ragged_rows, mistyped_rows), len(body) AS records,
        coalesce(ragged_rows, 0) AS ragged_records, coalesce(mistyped_rows, 0) AS mistyped_records
    FROM {FILES} LEFT JOIN (
        SELECT file_id, count(*) FILTER (ragged) AS ragged_rows,
            count(*) FILTER (mistyped) AS mistyped_rows
        FROM {RECORDS} GROUP BY file_id) USING (file_id))"""

MERGED_LEDGER = f"""(
    WITH winners AS (
        FROM ledger_updates WHERE transaction_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY update_id DESC) = 1)
    SELECT {TRANSACTION}, update_id FROM winners
    UNION ALL SELECT {TRANSACTION}, NULL FROM ledger ANTI JOIN winners USING (transaction_id))"""
