"""Table schemas and column groups shared across jobs."""

CUSTOMER_ID_COLUMN = "customer_id"
LABEL_COLUMN = "defaulted_within_90d"

TRANSACTION_COLUMNS = (
    "transaction_id",
    "customer_id",
    "txn_timestamp",
    "amount",
    "txn_type",
    "description",
)
LABEL_COLUMNS = (CUSTOMER_ID_COLUMN, LABEL_COLUMN)

# The eleven features of the training set, in export order.
NUMERIC_FEATURES = (
    "txn_count",
    "total_debit",
    "total_credit",
    "avg_amount",
    "debit_to_credit_ratio",
    "days_since_last_credit",
    "income_stability_ratio",
)
FLAG_FEATURES = (
    "flag_consistent_salary",
    "flag_risky_spend",
    "flag_rent_mortgage",
    "flag_subscription",
)
FEATURES = NUMERIC_FEATURES + FLAG_FEATURES

# The nine fields of a scoring request, in the order the serving model expects.
REQUEST_NUMERIC_FIELDS = ("txn_count", "total_debit", "total_credit", "avg_amount")
REQUEST_FLAG_FIELDS = ("kw_rent", "kw_netflix", "kw_tesco", "kw_payroll", "kw_bonus")
REQUEST_FIELDS = REQUEST_NUMERIC_FIELDS + REQUEST_FLAG_FIELDS

MONEY_TYPE = "decimal(18,2)"
TRANSACTION_SCHEMA = (
    "transaction_id string, customer_id string, txn_timestamp timestamp_ntz, "
    f"amount {MONEY_TYPE}, txn_type string, description string"
)
RAW_TRANSACTION_SCHEMA = ", ".join(f"{name} string" for name in TRANSACTION_COLUMNS)
LABEL_SCHEMA = f"{CUSTOMER_ID_COLUMN} string, {LABEL_COLUMN} int"
TRAINING_SET_SCHEMA = (
    f"{CUSTOMER_ID_COLUMN} string, txn_count bigint, total_debit double, total_credit double, "
    "avg_amount double, debit_to_credit_ratio double, days_since_last_credit bigint, "
    f"income_stability_ratio double, {' int, '.join(FLAG_FEATURES)} int, {LABEL_COLUMN} int"
)

TABLE_SCHEMAS = {
    "ledger": f"{TRANSACTION_SCHEMA}, landed_on date",
    "ledger_raw": f"{RAW_TRANSACTION_SCHEMA}, landed_on date",
    "customer_labels": LABEL_SCHEMA,
    "ledger_updates": f"update_id bigint, {TRANSACTION_SCHEMA}, issued_at timestamp_ntz",
    "label_updates": f"update_id bigint, {LABEL_SCHEMA}, issued_at timestamp_ntz",
    "landed_files": (
        "file_id bigint, file_name string, dataset string, landed_at timestamp_ntz, content string"
    ),
    "score_requests": (
        "request_id bigint, received_at timestamp_ntz, model_version string, body string"
    ),
    "request_log": (
        "call_id bigint, started_at timestamp_ntz, caller string, customer_id string, "
        "model_version string, latency_ms double, inference_ms double, status int, "
        "body string, error string"
    ),
    "model_versions": (
        "model_version string, trained_on date, intercept double, "
        "feature_names array<string>, weights array<double>"
    ),
    "keyword_rules": "category string, keyword string, credits_only boolean",
}
