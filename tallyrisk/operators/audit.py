"""Data quality audit: detailed findings for 18 issue types and a summary report."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions.cells import null_if_missing
from tallyrisk.operators import integrity, quality
from tallyrisk.operators.frames import union_all
from tallyrisk.policy import AuditPolicy
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN, TRANSACTION_COLUMNS
from tallyrisk.session import run_concurrently
from tallyrisk.sources.tables import create_literal_df

# Issue types in report order, as (input file, rule name, description).
ISSUES = (
    ("labels", "missing", "Missing values"),
    ("transactions", "missing", "Missing values"),
    ("labels", "repeated_rows", "Duplicate rows"),
    ("labels", "repeated_ids", "Duplicate customer_ids"),
    ("transactions", "repeated_rows", "Duplicate rows"),
    ("transactions", "repeated_ids", "Duplicate transaction_ids"),
    ("transactions", "invalid_timestamp", "Invalid timestamp format"),
    ("labels", "invalid_label", "Invalid defaulted_within_90d values"),
    ("transactions", "invalid_type", "Invalid transaction types"),
    ("transactions", "non_numeric_amount", "Amounts that are not numbers"),
    ("transactions", "extreme_amount", "Extremely large amounts"),
    ("transactions", "zero_amount", "Zero amount transactions"),
    ("transactions", "future_date", "Future date transactions"),
    ("transactions", "old_date", "Very old date transactions"),
    ("transactions", "negative_credit", "Credit transactions with negative amounts"),
    ("transactions", "positive_debit", "Debit transactions with positive amounts"),
    ("transactions", "unmatched", "Customer IDs missing in labels"),
    ("labels", "unmatched", "Customer IDs with no transactions"),
)


class Findings(NamedTuple):
    """Detailed audit results: every row, id and column that failed a check."""

    missing_cells: DataFrame
    row_violations: DataFrame
    repeated_transactions: DataFrame
    label_violations: DataFrame
    unmatched_customers: DataFrame


def find_issues(
    raw_df: DataFrame, labels_df: DataFrame, policy: AuditPolicy
) -> Findings:
    """Run all checks. Invalid values are reported and never break or disable another check."""
    normalised_df = raw_df.withColumns(
        {name: null_if_missing(F.col(name)) for name in TRANSACTION_COLUMNS}
    )
    checks = (
        lambda: quality.count_nulls(raw_df, labels_df),
        lambda: quality.find_rule_violations(raw_df, policy),
        lambda: integrity.duplicate_key_rows(normalised_df, "transaction_id"),
        lambda: integrity.label_violations(labels_df),
        lambda: integrity.unmatched_customers(normalised_df, labels_df),
    )
    return Findings(*run_concurrently(raw_df.sparkSession, checks))


def quality_report(
    findings: Findings, policy: AuditPolicy, labels_as_text: bool = False
) -> DataFrame:
    """Return one row per issue type found, in rule order, with the amount rule's `threshold`.

    Label rows that differ only as "1" and "1.0" are duplicates, unless `labels_as_text` is set.
    """
    labels_df = findings.label_violations
    label = F.col(LABEL_COLUMN).cast("string")
    if not labels_as_text:
        label = F.coalesce(integrity.numeric_label(labels_df).cast("string"), label)
    duplicates_df = findings.repeated_transactions.select(*TRANSACTION_COLUMNS)
    counts_df = union_all(
        [
            findings.missing_cells.selectExpr(
                "file", "'missing' AS rule", "missing_count AS n"
            ),
            findings.row_violations.selectExpr(
                "'transactions' file", "rule_name rule", "1 n"
            ),
            findings.unmatched_customers.selectExpr(
                "file", "'unmatched' AS rule", "1 AS n"
            ),
            labels_df.selectExpr(
                "'labels' file", "'invalid_label' rule", "int(invalid_label) n"
            ),
            _count_duplicates(
                "labels",
                labels_df.select(CUSTOMER_ID_COLUMN, label.alias(LABEL_COLUMN)),
                CUSTOMER_ID_COLUMN,
            ),
            _count_duplicates("transactions", duplicates_df, "transaction_id"),
        ]
    )
    issue_types_df = create_literal_df(
        labels_df.sparkSession,
        ((rule_no, *issue) for rule_no, issue in enumerate(ISSUES, start=1)),
        "rule_no int, file string, rule string, issue string",
    )
    threshold = F.when(F.col("rule") == "extreme_amount", float(policy.amount_limit))
    return (
        counts_df.groupBy("file", "rule")
        .agg(F.sum("n").alias("issue_count"))
        .filter("issue_count > 0")
        .join(issue_types_df, ["file", "rule"])
        .select("rule_no", "file", "issue", "issue_count", threshold.alias("threshold"))
        .repartition(1)
        .sortWithinPartitions("rule_no")
    )


def _count_duplicates(file: str, df: DataFrame, key: str) -> DataFrame:
    counts_df = integrity.duplicate_counts(df, key)
    return counts_df.unpivot([], counts_df.columns, "rule", "n").withColumn(
        "file", F.lit(file)
    )
