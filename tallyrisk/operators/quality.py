"""Raw transaction validation: parsing, missing values, and format, range and sign rules."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.cells import (
    is_missing,
    is_unparsable,
    parse_number,
    parse_timestamp,
    null_if_missing,
)
from tallyrisk.functions.dates import shift_days, timestamp_literal
from tallyrisk.operators.frames import alias_columns, with_computed
from tallyrisk.policy import AuditPolicy
from tallyrisk.schemas import LABEL_COLUMNS, TRANSACTION_COLUMNS

# Columns required to compute features from a transaction.
CRITICAL_COLUMNS = ("transaction_id", "customer_id", "txn_timestamp", "amount")


def with_parsed_columns(raw_df: DataFrame) -> DataFrame:
    """Add a `parsed` struct with typed `txn_timestamp` and `amount`, keeping the raw columns."""
    parsed_fields = alias_columns(
        txn_timestamp=parse_timestamp(F.col("txn_timestamp")),
        amount=parse_number(F.col("amount")),
    )
    return with_computed(raw_df, "parsed", F.struct(*parsed_fields))


def typed_columns() -> dict[str, Column]:
    """Return the six typed transaction columns, with missing and unparsable values as null.

    The expressions apply to the output of `with_parsed_columns`.
    """
    parsed_columns = {
        name: F.col(f"parsed.{name}") for name in ("txn_timestamp", "amount")
    }
    return {
        name: null_if_missing(F.col(name)) for name in TRANSACTION_COLUMNS
    } | parsed_columns


def unparsable(column_name: str) -> Column:
    """Return whether `txn_timestamp` or `amount` is present but failed to parse.

    The expression applies to the output of `with_parsed_columns`.
    """
    return is_unparsable(F.col(column_name), F.col(f"parsed.{column_name}"))


def parse_raw_ledger(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows into typed transactions.

    The `bad_timestamp` and `bad_amount` flags distinguish unparsable values from missing ones.
    """
    error_flags = {
        "bad_timestamp": unparsable("txn_timestamp"),
        "bad_amount": unparsable("amount"),
    }
    return (
        with_parsed_columns(raw_df)
        .withColumns(typed_columns() | error_flags)
        .drop("parsed")
    )


def build_row_rules(policy: AuditPolicy) -> dict[str, Column]:
    """Map each rule name to its violation condition on the output of `with_parsed_columns`."""
    txn_timestamp = F.col("parsed.txn_timestamp")
    amount = F.col("parsed.amount")
    txn_type = F.col("txn_type")
    return {
        "invalid_timestamp": unparsable("txn_timestamp"),
        "invalid_type": txn_type.isNull() | ~txn_type.isin("credit", "debit"),
        "non_numeric_amount": unparsable("amount"),
        "extreme_amount": F.abs(amount) > policy.amount_limit,
        "zero_amount": amount == 0,
        "future_date": txn_timestamp
        > shift_days(timestamp_literal(policy.now), policy.future_days),
        "old_date": txn_timestamp < timestamp_literal(policy.earliest),
        "negative_credit": (txn_type == "credit") & (amount < 0),
        "positive_debit": (txn_type == "debit") & (amount > 0),
    }


def find_rule_violations(raw_df: DataFrame, policy: AuditPolicy) -> DataFrame:
    """Return each invalid row with its raw values, once per rule it violates."""
    rules = build_row_rules(policy)
    violated_rules = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return (
        with_parsed_columns(raw_df)
        .filter(F.greatest(*rules.values()))
        .select(F.explode(violated_rules).alias("rule_name"), *raw_df.columns)
        .filter(F.col("rule_name").isNotNull())
    )


def count_rule_violations(raw_df: DataFrame, policy: AuditPolicy) -> DataFrame:
    """Count rows and violations per landing date and rule, including rules with no violations."""
    rules = build_row_rules(policy)
    violation_counts = {
        name: F.count_if(condition) for name, condition in rules.items()
    }
    return (
        with_parsed_columns(raw_df)
        .groupBy("landed_on")
        .agg(*alias_columns(row_count=F.count("*"), **violation_counts))
        .unpivot(["landed_on", "row_count"], list(rules), "rule_name", "violations")
        .select("landed_on", "rule_name", "row_count", "violations")
    )


def split_valid_and_rejected(
    raw_df: DataFrame, policy: AuditPolicy
) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid, typed transactions and rejected rows with a `reason`."""
    rejection_rules = build_row_rules(policy) | {
        f"missing_{name}": is_missing(F.col(name)) for name in CRITICAL_COLUMNS
    }
    reason = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in rejection_rules.items())
    )
    validated_df = with_parsed_columns(raw_df).withColumn("reason", reason)
    is_valid = F.col("reason") == ""
    valid_df = (
        validated_df.filter(is_valid)
        .withColumns(typed_columns())
        .select(*TRANSACTION_COLUMNS)
    )
    return valid_df, validated_df.filter(~is_valid).drop("parsed")


def missing_cells(
    df: DataFrame,
    columns: Sequence[str],
    missing_predicate: Callable[[Column], Column] = is_missing,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute `row_count`, `missing_count` and `missing_rate` per group and column in one scan."""
    missing_counts = {
        name: F.count_if(missing_predicate(F.col(name))) for name in columns
    }
    return (
        df.groupBy(*keys)
        .agg(*alias_columns(row_count=F.count("*"), **missing_counts))
        .unpivot([*keys, "row_count"], list(columns), "column_name", "missing_count")
        .select(*keys, "column_name", "row_count", "missing_count")
        .withColumn("missing_rate", F.try_divide("missing_count", "row_count"))
    )


def count_nulls(raw_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the missing count and rate of each transaction or label column with missing values."""
    txn_stats_df = missing_cells(raw_df, TRANSACTION_COLUMNS).withColumn(
        "file", F.lit("transactions")
    )
    label_stats_df = missing_cells(labels_df, LABEL_COLUMNS, F.isnull).withColumn(
        "file", F.lit("labels")
    )
    return (
        txn_stats_df.unionByName(label_stats_df)
        .filter(F.col("missing_count") > 0)
        .select("file", "column_name", "missing_count", "missing_rate")
    )
