"""Missing-value handling for transactions: drop unusable rows and impute the rest."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyrisk.functions.text import has_keyword, lower_text
from tallyrisk.operators import booking_times
from tallyrisk.operators.frames import alias_columns, union_all
from tallyrisk.policy import CREDIT_WORDS, DEBIT_WORDS
from tallyrisk.schemas import TRANSACTION_COLUMNS

TIME_STRATEGIES = {
    "neighbours": booking_times.from_neighbours,
    "median": booking_times.from_median,
}
DESCRIPTION_STRATEGIES = ("by_type", "unknown", "keep")

# A transaction's identifiers and amount cannot be imputed.
_REQUIRED_COLUMNS = ("transaction_id", "customer_id", "amount")


def is_usable() -> Column:
    """Return whether the transaction ID, customer ID and amount are all non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS))


def drop_unusable(ledger_df: DataFrame) -> DataFrame:
    """Drop transactions with a null in any required column."""
    return ledger_df.filter(is_usable())


def impute_times(ledger_df: DataFrame, strategy: str) -> DataFrame:
    """Return the `imputed_timestamp` and `method` for each usable row with no timestamp."""
    imputed_df = _estimate_times(drop_unusable(ledger_df), strategy)
    return imputed_df.select(*_REQUIRED_COLUMNS, "imputed_timestamp", "method")


def _estimate_times(usable_df: DataFrame, strategy: str) -> DataFrame:
    if strategy not in TIME_STRATEGIES:
        raise ValueError(f"choose a time strategy from {tuple(TIME_STRATEGIES)}")
    return TIME_STRATEGIES[strategy](usable_df)


def type_from_sign(amount: Column) -> Column:
    """Infer the transaction type from the sign of the amount; null for zero."""
    return F.when(amount > 0, "credit").when(amount < 0, "debit")


def type_from_text(description: Column) -> Column:
    """Infer the transaction type from description keywords; null if both types or neither match."""
    text = lower_text(description)
    matches_credit = has_keyword(text, CREDIT_WORDS)
    matches_debit = has_keyword(text, DEBIT_WORDS)
    return F.when(
        matches_credit != matches_debit,
        F.when(matches_credit, "credit").otherwise("debit"),
    )


def infer_types(ledger_df: DataFrame) -> DataFrame:
    """Return sign- and text-based types for rows with no `txn_type`. The sign takes precedence."""
    by_sign = type_from_sign(F.col("amount"))
    by_text = type_from_text(F.col("description"))
    return (
        ledger_df.filter(F.col("txn_type").isNull())
        .select(
            *_REQUIRED_COLUMNS,
            *alias_columns(type_from_sign=by_sign, type_from_text=by_text),
        )
        .withColumn("inferred_type", F.coalesce("type_from_sign", "type_from_text"))
    )


def impute_description(description: Column, txn_type: Column, strategy: str) -> Column:
    """Fill a null text with "<TYPE> TRANSACTION" or "UNKNOWN TRANSACTION", or keep it null."""
    if strategy not in DESCRIPTION_STRATEGIES:
        raise ValueError(f"choose a description strategy from {DESCRIPTION_STRATEGIES}")
    if strategy == "keep":
        return description
    type_fallback = (
        [F.concat(F.upper(txn_type), F.lit(" TRANSACTION"))]
        if strategy == "by_type"
        else []
    )
    return F.coalesce(description, *type_fallback, F.lit("UNKNOWN TRANSACTION"))


def fill_descriptions(ledger_df: DataFrame, strategy: str = "by_type") -> DataFrame:
    """Apply `impute_description` and add `description_missing`, as missingness may be a signal."""
    description = F.col("description")
    imputed_description = impute_description(description, F.col("txn_type"), strategy)
    return ledger_df.withColumns(
        {
            "description": imputed_description,
            "description_missing": description.isNull(),
        }
    )


def repair_ledger(
    ledger_df: DataFrame,
    time_strategy: str = "neighbours",
    description_strategy: str = "by_type",
    observation: Observation | None = None,
) -> DataFrame:
    """Drop unusable rows, impute timestamps, types and descriptions, and flag imputed values.

    Rows whose timestamp cannot be imputed are dropped. Non-null values never change, so the
    repair is idempotent. Rows with a timestamp pass through without a shuffle, and `observation`
    records the input row count as `rows` during that scan.
    """
    txn_timestamp = F.col("txn_timestamp")
    txn_type = F.col("txn_type")
    description = F.col("description")
    usable_df = drop_unusable(ledger_df).select(*TRANSACTION_COLUMNS)
    imputed_df = _estimate_times(usable_df, time_strategy).filter(
        F.col("imputed_timestamp").isNotNull()
    )
    observed_df = (
        ledger_df.observe(observation, F.count("*").alias("rows"))
        if observation
        else ledger_df
    )
    timestamped_df = (
        drop_unusable(observed_df)
        .select(*TRANSACTION_COLUMNS)
        .filter(txn_timestamp.isNotNull())
    )
    repaired_type = F.coalesce(
        txn_type, type_from_sign(F.col("amount")), type_from_text(description)
    )
    repaired_description = impute_description(
        description, repaired_type, description_strategy
    )
    return (
        union_all([timestamped_df, imputed_df])
        .withColumns(
            {
                "txn_timestamp": F.coalesce(txn_timestamp, F.col("imputed_timestamp")),
                "txn_type": repaired_type,
                "description": repaired_description,
                "time_filled": txn_timestamp.isNull(),
                "type_filled": txn_type.isNull() & repaired_type.isNotNull(),
                "description_filled": description.isNull()
                & repaired_description.isNotNull(),
            }
        )
        .drop("imputed_timestamp", "method")
    )
