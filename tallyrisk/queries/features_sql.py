"""DuckDB SQL for the feature queries."""

from tallyrisk.queries import shared_sql as shared
from tallyrisk.queries.shared_sql import features, contains_keyword, null_if_missing
from tallyrisk.schemas import NUMERIC_FEATURES

TRAINING_SET = (
    f"SELECT * FROM {features()} LEFT JOIN customer_labels USING (customer_id)"
)

_SOUND_ROWS = f"""(
    SELECT DISTINCT transaction_id, customer_id, booked_at AS txn_timestamp, money AS amount,
        txn_type, {null_if_missing("description")} AS description
    FROM {shared.RULE_CHECKS}
    WHERE NOT greatest({shared.RULE_NAMES}) AND booked_at IS NOT NULL AND money IS NOT NULL
        AND {null_if_missing("transaction_id")} IS NOT NULL AND {null_if_missing("customer_id")} IS NOT NULL)"""
AUDITED_TRAINING_SET = f"""
    SELECT * FROM {features(_SOUND_ROWS)} JOIN {shared.CONSISTENT_LABELS} USING (customer_id)"""

_UP_TO_MONTH_END = "(FROM ledger WHERE txn_timestamp < month_start + INTERVAL 1 MONTH)"
FEATURE_BACKFILL = f"""
    SELECT * FROM (SELECT DISTINCT date_trunc('month', txn_timestamp)::DATE AS month_start
                   FROM ledger WHERE txn_timestamp IS NOT NULL),
        LATERAL {features(_UP_TO_MONTH_END)}"""

INCOME_PROFILE = f"""
    SELECT customer_id, credit_last_30d, days_active,
        total_credit / months_active AS avg_monthly_credit, credit_months, salary_months,
        salary_months / nullif(credit_months, 0) AS salary_ratio
    FROM {shared.customer_measures()}"""

SCORING_FEATURES = f"""
    SELECT customer_id, count(transaction_id)::DOUBLE AS txn_count,
        coalesce(sum(-amount) FILTER (amount < 0), 0)::DOUBLE AS total_debit,
        coalesce(sum(amount) FILTER (amount > 0), 0)::DOUBLE AS total_credit,
        sum(amount)::DOUBLE / count(amount) AS avg_amount,
        bool_or({contains_keyword("rent")})::INT AS kw_rent,
        bool_or({contains_keyword("netflix")})::INT AS kw_netflix,
        bool_or({contains_keyword("tesco")})::INT AS kw_tesco,
        bool_or({contains_keyword("payroll")})::INT AS kw_payroll,
        bool_or({contains_keyword("bonus")})::INT AS kw_bonus
    FROM ledger WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TRANSACTIONS_PER_MONTH = f"""
    SELECT customer_id, txn_count, months_active,
        txn_count / months_active AS transactions_per_month
    FROM {shared.customer_measures()}"""

AMOUNT_VOLATILITY = """
    SELECT customer_id, stddev_samp(amount) AS amount_std,
        stddev_samp(amount) FILTER (amount < 0) AS debit_std,
        stddev_samp(amount) FILTER (amount > 0) AS credit_std
    FROM ledger WHERE customer_id IS NOT NULL GROUP BY customer_id"""

COMMITMENT_BURDEN = f"""
    SELECT customer_id, count(paid) FILTER ({shared.HAS_HOUSING_KEYWORD}) AS housing_payments,
        coalesce(sum(paid) FILTER ({shared.HAS_HOUSING_KEYWORD}), 0)::DOUBLE AS housing_spend,
        coalesce(sum(paid) FILTER ({shared.HAS_SUBSCRIPTION_KEYWORD}), 0)::DOUBLE AS subscription_spend,
        (count(paid) FILTER ({contains_keyword("netflix")}) > 0)::INT
            + (count(paid) FILTER ({contains_keyword("amazon prime")}) > 0)::INT
            + (count(paid) FILTER ({contains_keyword("hulu")}) > 0)::INT AS subscription_services,
        housing_spend / sum(amount) FILTER (amount > 0) AS housing_share,
        subscription_spend / sum(amount) FILTER (amount > 0) AS subscription_share
    FROM (SELECT *, CASE WHEN amount < 0 THEN -amount END AS paid FROM ledger)
    WHERE customer_id IS NOT NULL GROUP BY customer_id"""

RISKY_SPEND_CONSISTENCY = f"""
    SELECT customer_id, count(DISTINCT spent_in) AS spend_months,
        count(DISTINCT spent_in) FILTER ({shared.HAS_RISKY_KEYWORD}) AS risky_months,
        risky_months / nullif(spend_months, 0) AS risky_ratio,
        (spend_months > 0 AND 10 * risky_months >= 9 * spend_months)::INT AS flag_consistent_risky
    FROM (SELECT *, CASE WHEN amount < 0 THEN date_trunc('month', txn_timestamp) END AS spent_in
          FROM ledger)
    WHERE customer_id IS NOT NULL GROUP BY customer_id"""

MONTHLY_CASH_FLOW = """
    SELECT *,
        (sum(net_flow) OVER (PARTITION BY customer_id ORDER BY month_start))::DECIMAL(28, 2)
            AS running_net,
        money_out / nullif(avg(money_out) OVER (PARTITION BY customer_id), 0) AS spend_index
    FROM (SELECT customer_id, date_trunc('month', txn_timestamp)::DATE AS month_start,
              count(*) AS txn_rows,
              coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS money_in,
              coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS money_out,
              coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_flow
          FROM ledger WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL GROUP BY ALL)"""

RISK_BANDS = f"""
    SELECT customer_id,
        CASE WHEN spend IS NULL THEN 'unknown' WHEN spend > 1 THEN 'high'
            WHEN spend >= 0.5 THEN 'moderate' ELSE 'low' END AS spend_band,
        CASE WHEN stability IS NULL THEN 'unknown' WHEN stability > 1 THEN 'rising'
            WHEN stability = 1 THEN 'stable' WHEN stability > 0 THEN 'declining'
            ELSE 'none' END AS stability_band,
        ((days_since_last_credit < 30) IS TRUE)::INT AS has_recent_salary
    FROM (SELECT *, round(debit_to_credit_ratio, 9) AS spend,
              round(income_stability_ratio, 9) AS stability
          FROM {features()})"""

_UNREFERENCED = """regexp_replace(
    lower(description), '(^|[^a-z])ref(erence)?[ .:#]*[0-9]', ' ', 'g')"""
RECURRING_PAYMENTS = f"""
    SELECT customer_id, payee, count(*) AS payments,
        count(DISTINCT date_trunc('month', txn_timestamp)) AS months_paid,
        months_paid / (date_diff('month', min(txn_timestamp), max(txn_timestamp)) + 1)
            AS regularity,
        -sum(amount)::DOUBLE / months_paid AS monthly_amount,
        min(txn_timestamp) AS first_paid, max(txn_timestamp) AS last_paid,
        date_sub('day', last_paid, (SELECT max(txn_timestamp) FROM ledger)) > 45 AS lapsed
    FROM (SELECT *, array_to_string({shared.words(_UNREFERENCED)}, ' ') AS payee FROM ledger)
    WHERE customer_id IS NOT NULL AND txn_timestamp IS NOT NULL AND amount < 0 AND payee <> ''
    GROUP BY customer_id, payee HAVING months_paid >= 3 AND regularity >= 0.75"""

RISK_FACTORS = f"""
    SELECT customer_id, len(factors)::INT AS factor_count, factors
    FROM (SELECT *, stability_band IN ('declining', 'none') AS falling, list_concat(
              if(spend_band = 'high', ['overspending'], []),
              if(stability_band IN ('none', 'unknown'), ['no_recent_income'], []),
              if(housing_share > 0.4, ['high_housing_cost'], []),
              if(subscription_share > 0.05, ['high_subscription_cost'], []),
              if(falling AND housing_payments > 0, ['housing_on_falling_income'], []),
              if(falling AND subscription_services > 1, ['subscriptions_on_falling_income'], [])
          ) AS factors
          FROM ({RISK_BANDS}) JOIN ({COMMITMENT_BURDEN}) USING (customer_id))"""

_NULLABLE = ("avg_amount", "debit_to_credit_ratio", "income_stability_ratio")
_FILLED = ", ".join(
    f"coalesce({name}, median({name}) OVER (), 0) AS {name}" for name in _NULLABLE
)
_INDICATORS = ", ".join(
    f"({name} IS NULL)::INT AS {name}_missing" for name in _NULLABLE
)
IMPUTE_FEATURES = f"SELECT * REPLACE ({_FILLED}), {_INDICATORS} FROM {features()}"

CAP_OUTLIERS = f"""
    SELECT customer_id,
        if(waited > longest, longest, waited) AS days_capped,
        if(ratio > highest, highest, ratio) AS stability_capped,
        ln(1 + waited) AS days_log, ln(1 + ratio) AS stability_log
    FROM (SELECT *, days_since_last_credit::DOUBLE AS waited, income_stability_ratio AS ratio,
              quantile_cont(waited, 0.99) OVER () AS longest,
              quantile_cont(ratio, 0.99) OVER () AS highest
          FROM {features()})"""

_RESCALED = ", ".join(
    f"({name} - min({name}) OVER ()) / "
    f"coalesce(nullif(max({name}) OVER () - min({name}) OVER (), 0), 1) AS {name}"
    for name in NUMERIC_FEATURES
)
NORMALISE_FEATURES = f"SELECT * REPLACE ({_RESCALED}) FROM {features()}"

INSPECT_TRAINING_EXPORT = f"""
    SELECT (row_number() OVER (ORDER BY customer_id, defaulted_within_90d))::INT AS row_no, *,
        count(*) OVER () AS export_rows, 13 AS export_columns
    FROM ({TRAINING_SET}) QUALIFY row_no <= 5"""
