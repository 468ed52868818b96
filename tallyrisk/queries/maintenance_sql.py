"""DuckDB SQL for the maintenance queries."""

from tallyrisk.queries import shared_sql as shared
from tallyrisk.queries.shared_sql import (
    EARLIER_LEDGER,
    MERGED_LEDGER,
    features,
    unpivot_features,
)

MERGE_LEDGER_UPDATES = f"""
    SELECT {shared.TRANSACTION},
        CASE WHEN update_id IS NULL THEN 'kept'
            WHEN transaction_id IN (SELECT transaction_id FROM ledger) THEN 'updated'
            ELSE 'inserted' END AS merge_action
    FROM {MERGED_LEDGER}"""

LEDGER_HISTORY = f"""
    WITH versions AS (
        SELECT {shared.TRANSACTION}, row_number() OVER same_id AS version_no,
            update_id AS from_update, lead(update_id) OVER same_id AS to_update,
            issued_at AS valid_from, lead(issued_at) OVER same_id AS valid_to
        FROM (SELECT DISTINCT * FROM ledger_updates WHERE transaction_id IS NOT NULL)
        WINDOW same_id AS (PARTITION BY transaction_id ORDER BY update_id))
    FROM versions
    UNION ALL SELECT ledger.* EXCLUDE (landed_on), 0, NULL, from_update, landed_on, valid_from
    FROM ledger LEFT JOIN (FROM versions WHERE version_no = 1) USING (transaction_id)"""

MERGE_LABEL_UPDATES = f"""
    WITH winners AS (
        SELECT customer_id, arg_max(defaulted_within_90d, update_id) AS offered FROM label_updates
        WHERE customer_id IS NOT NULL AND defaulted_within_90d IN (0, 1) GROUP BY customer_id),
    held AS (SELECT customer_id, defaulted_within_90d AS previous_label FROM {shared.CONSISTENT_LABELS})
    SELECT customer_id, coalesce(offered, previous_label) AS defaulted_within_90d, previous_label,
        CASE WHEN offered IS NULL THEN 'kept' WHEN previous_label IS NULL THEN 'inserted'
            WHEN offered = previous_label THEN 'confirmed' ELSE 'changed' END AS merge_action
    FROM held FULL JOIN winners USING (customer_id)"""

REFRESH_TRAINING_SET = f"""
    SELECT * EXCLUDE (previous_label, merge_action)
    FROM {features(MERGED_LEDGER)} LEFT JOIN ({MERGE_LABEL_UPDATES}) USING (customer_id)"""

ROLLBACK_TRAINING_SET = f"""
    SELECT * FROM {features(EARLIER_LEDGER)} LEFT JOIN customer_labels USING (customer_id)"""

TRAINING_VERSION_CHANGES = f"""
    SELECT customer_id,
        CASE WHEN bool_or(added) THEN 'added' WHEN bool_or(differs) THEN 'changed'
            ELSE 'same' END AS change_kind,
        coalesce(list(feature ORDER BY feature) FILTER (differs AND NOT added), [])
            AS changed_features
    FROM (SELECT customer_id, feature, earlier.customer_id IS NULL AS added,
              (earlier.value IS NULL) <> (later.value IS NULL) OR abs(earlier.value - later.value)
                  > 1e-9 * greatest(abs(earlier.value), abs(later.value)) AS differs
          FROM {unpivot_features(features())} AS later
          LEFT JOIN {unpivot_features(features(EARLIER_LEDGER))} AS earlier USING (customer_id, feature))
    GROUP BY customer_id"""

# Version catalogue of the quarterly training sets, excluding creation timestamps.
_LANDED = "(FROM ledger WHERE landed_on <= cutoff)"
QUARTERLY_VERSION_FIGURES = f"""
    SELECT 'v1.' || (row_number() OVER (ORDER BY cutoff) - 1) AS dataset_version, *
    FROM (SELECT DISTINCT last_day(date_trunc('quarter', landed_on) + INTERVAL 2 MONTH) AS cutoff
          FROM ledger),
        LATERAL (
            SELECT count(*) AS source_rows,
                count(*) FILTER ({" IS NULL OR ".join(shared.TRANSACTION.split(","))} IS NULL)
                    AS incomplete_source_rows,
                max(txn_timestamp) AS reference_time
            FROM {_LANDED}),
        LATERAL (
            SELECT count(*) AS row_count, count(DISTINCT customer_id) AS customers,
                count(*) - count(defaulted_within_90d) AS unlabelled_rows,
                count(*) - count({shared.FEATURE_NAMES.replace(",", " +")}) AS incomplete_rows
            FROM {features(_LANDED)} LEFT JOIN customer_labels USING (customer_id))"""
