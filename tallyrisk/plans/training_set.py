"""Build, export and explore the training set."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyrisk.operators import quality
from tallyrisk.operators.exploration import exploration_report
from tallyrisk.operators.features import customer_features
from tallyrisk.operators.labels import attach_labels, get_labelled_customers
from tallyrisk.operators.profiling import preview
from tallyrisk.policy import AuditPolicy, FeaturePolicy
from tallyrisk.schemas import (
    CUSTOMER_ID_COLUMN,
    FEATURES,
    LABEL_COLUMN,
    TRAINING_SET_SCHEMA,
    TRANSACTION_COLUMNS,
)
from tallyrisk.session import run_concurrently
from tallyrisk.sources import tables
from tallyrisk.sources.exports import read_export
from tallyrisk.sources.store import TableStore

TRAINING_SET = "training_set"
EXPLORATION = "exploration"
PREVIEW = "preview"
PREVIEW_ROWS = 5

_log = logging.getLogger(__name__)


def prepare(
    spark: SparkSession,
    ledger: str,
    labels: str,
    output: str,
    policy: FeaturePolicy = FeaturePolicy(),
) -> TableStore:
    """Build each customer's features, join the labels and overwrite `<output>/training_set`."""
    store = TableStore(spark, output)
    features = customer_features(
        tables.read_ledger(spark, ledger, store.set_aside), policy
    )
    labels_df = tables.read_labels(spark, labels, store.set_aside)
    store.commit(**export(store, attach_labels(features, labels_df)))
    _log.info("exported the training set: %s", store.notes)
    return store


def export(store: TableStore, training_set: DataFrame) -> dict[str, int]:
    """Write CSV files with headers, sorted by customer in filename order; return their shape."""
    write_metrics = Observation()
    # The secondary sort key lets the rows of a skewed customer id span several files.
    sorted_df = (
        training_set.withColumn("origin", F.spark_partition_id())
        .orderBy(CUSTOMER_ID_COLUMN, "origin")
        .drop("origin")
        .observe(write_metrics, F.count("*").alias("rows"))
    )
    store.export(TRAINING_SET, sorted_df, "csv")
    return {
        **write_metrics.get,
        "columns": len(sorted_df.columns),
        "features": len(FEATURES),
    }


def inspect_export(
    spark: SparkSession, prepared: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Read the exported training set directly by path, and return its shape and first rows."""
    path = f"{prepared}/{TRAINING_SET}"
    sort_columns = [CUSTOMER_ID_COLUMN, LABEL_COLUMN]
    raw_df = read_export(spark, path, "csv")
    shape = {"export_rows": F.lit(raw_df.count()).cast("bigint")}
    shape["export_columns"] = F.lit(len(raw_df.columns))
    _log.info("%s has the columns %s", path, ", ".join(raw_df.columns))
    preview_df = preview(
        read_export(spark, path, "csv", TRAINING_SET_SCHEMA), sort_columns, rows
    )
    row_number = F.row_number().over(
        Window.orderBy(*map(F.asc_nulls_last, sort_columns))
    )
    return preview_df.select(row_number.alias("row_no"), "*").withColumns(shape)


def prepare_audited(
    spark: SparkSession,
    raw_ledger: str,
    labels: str,
    output: str,
    audit: AuditPolicy,
    policy: FeaturePolicy = FeaturePolicy(),
) -> TableStore:
    """Build a training set of labelled customers from validated, deduplicated raw rows.

    Invalid rows go to `quarantine` with a reason. The commit metadata accounts for every input row.
    """
    store = TableStore(spark, output)
    raw_df = tables.read_raw_ledger(spark, raw_ledger, store.set_aside)
    valid_df, quarantined_df = quality.split_valid_and_rejected(raw_df, audit)
    valid_metrics = Observation()
    quarantine_metrics = Observation()
    deduplicated_df = valid_df.groupBy(*TRANSACTION_COLUMNS).count()
    count_exprs = F.count("*").alias("kept_rows"), F.expr(
        "coalesce(sum(count - 1), 0) repeated_rows"
    )
    store.replace_all(
        {
            "quarantine": quarantined_df.observe(
                quarantine_metrics, F.count("*").alias("quarantined_rows")
            ),
            "transactions": deduplicated_df.observe(valid_metrics, *count_exprs).drop(
                "count"
            ),
        }
    )
    counts = {**quarantine_metrics.get, **valid_metrics.get}
    features = customer_features(store.read("transactions"), policy)
    labels_df = tables.read_labels(spark, labels, store.set_aside)
    store.replace(TRAINING_SET, get_labelled_customers(features, labels_df))
    store.commit(input_rows=sum(counts.values()), **counts)
    _log.info("built the audited training set: %s", store.notes)
    return store


def explore(spark: SparkSession, prepared: str, output: str) -> TableStore:
    """Preview the training set that `prepare` wrote, and summarise it by default status."""
    source = TableStore(spark, prepared)
    store = TableStore(spark, output)
    training_set = source.read(TRAINING_SET)
    run_concurrently(
        spark,
        [
            lambda: store.replace(EXPLORATION, exploration_report(training_set)),
            lambda: store.replace(
                PREVIEW,
                preview(training_set, [CUSTOMER_ID_COLUMN, LABEL_COLUMN], PREVIEW_ROWS),
            ),
        ],
    )
    store.commit(
        training_rows=source.notes["rows"], training_columns=training_set.columns
    )
    _log.info("explored the training set: %s", store.notes)
    return store
