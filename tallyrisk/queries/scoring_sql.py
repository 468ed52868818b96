"""DuckDB SQL for the scoring queries."""

from tallyrisk.queries import shared_sql as shared
from tallyrisk.queries.features_sql import SCORING_FEATURES
from tallyrisk.queries.shared_sql import (
    PROBABILITY,
    REQUEST_NAMES,
    VALID_REQUESTS,
    scored,
)

_VALIDATED_FIELDS = ", ".join(
    f"if(reason IS NULL, {name}, NULL) AS {name}" for name in REQUEST_NAMES
)
VALIDATE_REQUESTS = f"""
    SELECT request_id, reason IS NULL AS valid, reason, {_VALIDATED_FIELDS} FROM {shared.CHECKED_REQUESTS}"""

BATCH_SCORES = (
    f"SELECT request_id, probability, prediction FROM {scored(VALID_REQUESTS)}"
)

SCORE_CUSTOMERS = f"""
    SELECT customer_id, probability, prediction FROM {scored(f"({SCORING_FEATURES})")}"""

SCORE_REASONS = f"""
    SELECT customer_id, probability,
        (row_number() OVER (PARTITION BY customer_id ORDER BY effect DESC, feature DESC))::INT
            AS reason_rank,
        feature, value, effect
    FROM (SELECT *, (value - median(value) OVER (PARTITION BY feature))
              * weights[list_position({REQUEST_NAMES}, feature)] AS effect
          FROM {scored(f"({SCORING_FEATURES})")} UNPIVOT (value FOR feature IN ({shared.REQUEST_COLUMNS})))
    WHERE prediction = 1 AND effect > 0 QUALIFY reason_rank <= 3"""

ROUTED_SCORES = f"""
    SELECT request_id, model_version,
        CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN weights IS NULL THEN 'unknown_model'
            WHEN feature_names <> {REQUEST_NAMES} THEN 'schema_mismatch'
            ELSE 'scored' END AS outcome,
        CASE WHEN outcome = 'scored' THEN {PROBABILITY} END AS probability,
        (probability >= 0.5)::INT AS prediction
    FROM {shared.CHECKED_REQUESTS} LEFT JOIN model_versions USING (model_version)"""

COMPARE_MODEL_VERSIONS = f"""
    WITH replayed AS (
        SELECT request_id, model_version, {PROBABILITY} AS p
        FROM {VALID_REQUESTS} JOIN model_versions ON feature_names = {REQUEST_NAMES})
    SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS requests,
        count(*) FILTER (a.p >= 0.5 AND b.p < 0.5) AS only_a_flags,
        count(*) FILTER (a.p < 0.5 AND b.p >= 0.5) AS only_b_flags,
        count(*) FILTER (a.p >= 0.5 AND b.p >= 0.5) AS both_flag,
        avg(abs(a.p - b.p)) AS mean_abs_change
    FROM replayed a JOIN replayed b
        ON a.request_id = b.request_id AND a.model_version < b.model_version
    GROUP BY ALL"""
