"""DuckDB SQL for the keyword queries."""

from tallyrisk.queries.shared_sql import CONSISTENT_LABELS, words

_CLEAN = f"coalesce(array_to_string({words()}, ' '), '')"
_RULES = f"""(
    SELECT category, array_to_string({words("keyword")}, ' ') AS phrase, credits_only
    FROM keyword_rules WHERE phrase <> '')"""
_MATCHES = f"""(
    SELECT DISTINCT row_no, transaction_id, customer_id, txn_timestamp, amount, category, phrase
    FROM (SELECT *, row_number() OVER () AS row_no, ' ' || {_CLEAN} || ' ' AS text FROM ledger)
    JOIN {_RULES} ON contains(text, ' ' || phrase || ' ') AND (NOT credits_only OR amount > 0))"""
_ROW_WORDS = f"(SELECT *, unnest(list_distinct({words()})) AS word FROM ledger)"

CLEAN_DESCRIPTIONS = (
    f"SELECT transaction_id, description, {_CLEAN} AS clean_desc FROM ledger"
)

KEYWORD_TRANSACTIONS = f"""
    SELECT transaction_id, customer_id, amount, category, list(phrase ORDER BY phrase) AS keywords
    FROM {_MATCHES} GROUP BY row_no, transaction_id, customer_id, amount, category"""

KEYWORD_HITS = f"""
    SELECT category, phrase AS keyword, count(row_no) AS hits,
        count(DISTINCT customer_id) AS customers,
        min(txn_timestamp) AS first_seen, max(txn_timestamp) AS last_seen
    FROM (SELECT DISTINCT category, phrase FROM {_RULES})
    LEFT JOIN {_MATCHES} USING (category, phrase) GROUP BY category, phrase"""

KEYWORD_DISCOVERY = f"""
    SELECT word, (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS word_rank,
        count(*) AS txn_rows, count(DISTINCT customer_id) AS customers,
        min(txn_timestamp) AS first_seen
    FROM {_ROW_WORDS} WHERE word NOT IN (SELECT unnest({words("keyword")}) FROM keyword_rules)
    GROUP BY word QUALIFY word_rank <= 100"""

_MONTH = "date_trunc('month', txn_timestamp)::DATE"
DESCRIPTION_DRIFT = f"""
    WITH dated AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, {_MONTH} AS month_start, description
        FROM ledger WHERE txn_timestamp IS NOT NULL),
    mentions AS (
        SELECT *, month_start = min(month_start) OVER (PARTITION BY word) AS is_new
        FROM (SELECT row_no, month_start, unnest(list_distinct({words()})) AS word FROM dated)),
    shares AS MATERIALIZED (
        SELECT month_start AS month, word,
            count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
        FROM mentions GROUP BY month, word),
    months AS (
        SELECT month_start, count(*) AS txn_rows,
            lag(month_start) OVER (ORDER BY month_start) AS prior
        FROM dated GROUP BY month_start),
    hits AS (
        SELECT {_MONTH} AS month_start, count(DISTINCT row_no) AS hit FROM {_MATCHES} GROUP BY 1),
    debuts AS (
        SELECT month_start, count(DISTINCT word) AS novel, count(DISTINCT row_no) AS novel_rows
        FROM mentions WHERE is_new GROUP BY month_start),
    changes AS (
        SELECT month_start, sum(if(p > 0, p * log2(2 * p / (p + q)), 0)
            + if(q > 0, q * log2(2 * q / (p + q)), 0)) / 2 AS js_divergence
        FROM (SELECT month_start, sum(if(month = month_start, share, 0)) AS p,
                  sum(if(month = prior, share, 0)) AS q
              FROM months JOIN shares ON month IN (month_start, prior) GROUP BY month_start, word)
        GROUP BY month_start HAVING sum(p) > 0 AND sum(q) > 0)
    SELECT month_start, txn_rows, coalesce(hit, 0) / txn_rows AS keyword_rate,
        if(prior IS NULL, NULL, coalesce(novel, 0)) AS new_words,
        if(prior IS NULL, NULL, coalesce(novel_rows, 0) / txn_rows) AS new_word_rate, js_divergence
    FROM months LEFT JOIN hits USING (month_start) LEFT JOIN debuts USING (month_start)
    LEFT JOIN changes USING (month_start)"""

WORD_DEFAULT_RATES = f"""
    WITH labelled AS (FROM {CONSISTENT_LABELS} SEMI JOIN ledger USING (customer_id))
    SELECT word, count(*) AS customers, sum(defaulted_within_90d)::BIGINT AS defaults,
        defaults / customers AS default_rate,
        ((SELECT sum(defaulted_within_90d) FROM labelled) - defaults)
            / nullif((SELECT count(*) FROM labelled) - customers, 0) AS other_default_rate
    FROM (SELECT DISTINCT word, customer_id FROM {_ROW_WORDS}) JOIN labelled USING (customer_id)
    GROUP BY word HAVING customers >= 20"""

KEYWORD_CATEGORY_TOTALS = f"""
    SELECT customer_id, category, count(*) AS txn_rows,
        coalesce(sum(amount) FILTER (amount > 0), 0)::DOUBLE AS money_in,
        coalesce(sum(-amount) FILTER (amount < 0), 0)::DOUBLE AS money_out
    FROM ({KEYWORD_TRANSACTIONS}) WHERE customer_id IS NOT NULL GROUP BY ALL"""
