"""Uniqueness and referential integrity checks: duplicate keys and unmatched customers.

Throughout, null ids are treated as equal and form one group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.cells import parse_number
from tallyrisk.functions.numbers import fill_default
from tallyrisk.functions.text import lower_text
from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.joins import lookup_join
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN, TRANSACTION_COLUMNS
from tallyrisk.sources.workspace import materialise

# Deduplication keeps the first row per transaction id in this sort order, with nulls last.
_DEDUP_ORDER = (
    "landed_on",
    "txn_timestamp",
    "customer_id",
    "amount",
    "txn_type",
    "description",
)


def duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    """Return one row counting duplicate rows and duplicate keys, excluding first occurrences."""
    row_count = F.sum("copies")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(key)
        .agg(*alias_columns(copies=row_count, variants=F.count("*")))
        .agg(
            fill_default(row_count - F.sum("variants")).alias("repeated_rows"),
            fill_default(row_count - F.count("*")).alias("repeated_ids"),
        )
    )


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is not unique, with the key's row count in `id_rows`."""
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("id_rows")).filter("id_rows > 1")
    )
    return lookup_join(df, duplicate_keys, key)


def duplicate_transaction_rows(ledger: DataFrame) -> DataFrame:
    """Return rows with duplicate transaction ids. `id_variants` above 1 indicates a reused id."""
    duplicates = materialise(duplicate_key_rows(ledger, "transaction_id"))
    variant_counts = (
        duplicates.select(*TRANSACTION_COLUMNS)
        .distinct()
        .groupBy("transaction_id")
        .agg(F.count("*").alias("id_variants"))
    )
    return lookup_join(duplicates, variant_counts, "transaction_id")


def dedupe_ledger(ledger: DataFrame) -> DataFrame:
    """Keep the earliest landed row per transaction id and count the duplicates removed.

    Using `min` instead of ranking lets each task partially aggregate a hot key before the shuffle.
    """
    sort_fields = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in _DEDUP_ORDER
    )
    return (
        ledger.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            *alias_columns(
                kept=F.expr(f"min(struct({sort_fields}))"),
                rows_removed=F.count("*") - 1,
            )
        )
        .select("transaction_id", "kept.*", "rows_removed")
        .select(*TRANSACTION_COLUMNS, "landed_on", "rows_removed")
    )


def numeric_label(labels: DataFrame) -> Column:
    """Return the label as a numeric column, parsing it if it is stored as a string."""
    label = F.col(LABEL_COLUMN)
    return (
        parse_number(label) if dict(labels.dtypes)[LABEL_COLUMN] == "string" else label
    )


def label_violations(labels: DataFrame) -> DataFrame:
    """Return rows with a label other than 0 or 1, or with a duplicate customer id."""
    label = numeric_label(labels)
    has_conflict = F.bool_or(label == 0) & F.bool_or(label == 1)
    duplicate_customers = (
        labels.groupBy(CUSTOMER_ID_COLUMN)
        .agg(*alias_columns(id_rows=F.count("*"), conflicting=has_conflict))
        .filter("id_rows > 1")
    )
    return (
        lookup_join(labels, duplicate_customers, CUSTOMER_ID_COLUMN, "left")
        .select(
            CUSTOMER_ID_COLUMN,
            LABEL_COLUMN,
            *alias_columns(
                invalid_label=label.isNull() | ~label.isin(0, 1),
                id_rows=fill_default("id_rows", 1),
                conflicting=fill_default("conflicting", False),
            ),
        )
        .filter("invalid_label OR id_rows > 1")
    )


def customer_id_variants(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Find customer ids that differ from another only in case or surrounding spaces.

    All jobs compare ids exactly, so such a variant splits a customer's history and misses the label
    join. `likely_id` prefers the variant with a label, then the one with the most transactions.
    """
    occurrences = _customer_occurrences(ledger, labels)
    id_counts = materialise(
        occurrences.filter(F.isnotnull(CUSTOMER_ID_COLUMN))
        .groupBy(CUSTOMER_ID_COLUMN)
        .agg(
            *alias_columns(
                txn_rows=F.count_if("booked"), label_rows=F.count_if(~F.col("booked"))
            )
        )
        .withColumn("plain_id", F.trim(lower_text(CUSTOMER_ID_COLUMN)))
    )
    preferred_variant = F.min(
        F.struct(F.col("label_rows") == 0, -F.col("txn_rows"), CUSTOMER_ID_COLUMN)
    )
    ambiguous_ids = (
        id_counts.groupBy("plain_id")
        .agg(
            *alias_columns(
                likely_id=preferred_variant[CUSTOMER_ID_COLUMN], spellings=F.count("*")
            )
        )
        .filter("spellings > 1")
    )
    return lookup_join(id_counts, ambiguous_ids, "plain_id").drop("plain_id")


def unmatched_customers(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ids found in only one table, with `file` set to "transactions" or "labels"."""
    occurrences = _customer_occurrences(ledger, labels)
    source_table = F.when(F.bool_and("booked"), "transactions").when(
        ~F.bool_or("booked"), "labels"
    )
    return (
        occurrences.groupBy(CUSTOMER_ID_COLUMN)
        .agg(source_table.alias("file"))
        .filter("file IS NOT NULL")
    )


def customers_missing_labels(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Return customers with transactions but no label row."""
    return (
        unmatched_customers(ledger, labels)
        .filter("file = 'transactions'")
        .select(CUSTOMER_ID_COLUMN)
    )


def customers_without_transactions(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Return customers with a label row but no transactions."""
    return (
        unmatched_customers(ledger, labels)
        .filter("file = 'labels'")
        .select(CUSTOMER_ID_COLUMN)
    )


def _customer_occurrences(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Union the customer ids from every row of both tables; `booked` is true for ledger rows."""
    ledger_ids = ledger.select(CUSTOMER_ID_COLUMN, F.lit(True).alias("booked"))
    return ledger_ids.union(labels.select(CUSTOMER_ID_COLUMN, F.lit(False)))
