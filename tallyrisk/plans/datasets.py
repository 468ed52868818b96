"""Jobs for publishing versioned training sets and backfilling feature snapshots."""

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.labels import attach_labels
from tallyrisk.operators.preprocessing import apply_scaling, fit_standard_scaling
from tallyrisk.operators.snapshots import (
    build_feature_snapshots,
    build_monthly_snapshots,
)
from tallyrisk.policy import FeaturePolicy
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN
from tallyrisk.session import run_concurrently
from tallyrisk.sources import tables
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.versions import VersionRegistry
from tallyrisk.sources.workspace import materialise

ROWS = "rows"
SNAPSHOTS = "snapshots"

# Output subdirectories, each versioned independently.
TRAINING_SET = "training_set"
TREE_SET = "training_set_tree"
REGRESSION_SET = "training_set_regression"

_CATALOGUE_SCHEMA = (
    "dataset_version string, cutoff date, source_rows bigint, incomplete_source_rows bigint, "
    "reference_time timestamp_ntz, row_count bigint, customers bigint, unlabelled_rows bigint, "
    "incomplete_rows bigint, created_at timestamp_ntz"
)


def publish(
    training_set: DataFrame, root: str, version: str | None = None, **notes
) -> str:
    """Write a new version with its feature schema and quality metrics, and make it current."""
    registry = VersionRegistry(training_set.sparkSession, root)
    draft = registry.draft(version)
    return registry.publish(draft, **_write_draft(draft, training_set), **notes)


def publish_snapshots(
    snapshots: DataFrame, labels: DataFrame, root: str, notes: Mapping[int, dict]
) -> list[str]:
    """Publish one version per period in `notes`, in order, from `build_feature_snapshots` output."""
    spark = snapshots.sparkSession
    registry = VersionRegistry(spark, root)
    period = F.col("period")
    labelled_df = materialise(
        attach_labels(snapshots.filter(period.isin(*notes)), labels)
    )
    drafts = dict(zip(notes, map(registry.draft, registry.free_names())))
    write_tasks = (
        partial(
            _write_draft,
            draft,
            labelled_df.filter(period == period_index).drop("period"),
        )
        for period_index, draft in drafts.items()
    )
    return [
        registry.publish(drafts[period_index], **notes[period_index], **metadata)
        for period_index, metadata in zip(drafts, run_concurrently(spark, write_tasks))
    ]


def read_version(
    spark: SparkSession, root: str, version: str | None = None
) -> DataFrame:
    """Read a dataset version, defaulting to the current one."""
    return VersionRegistry(spark, root).open(version).read(ROWS)


def _write_draft(draft: TableStore, training_set: DataFrame) -> dict:
    """Write the training set, then read it back to get its feature schema and quality metrics."""
    draft.replace(ROWS, training_set, partition_by=LABEL_COLUMN)
    written_df = draft.read(ROWS)
    schema = [
        field
        for field in written_df.dtypes
        if field[0] not in (CUSTOMER_ID_COLUMN, LABEL_COLUMN)
    ]
    metrics = written_df.selectExpr(
        "count(*) AS row_count",
        f"count(DISTINCT {CUSTOMER_ID_COLUMN}) AS customers",
        f"count_if({LABEL_COLUMN} IS NULL) AS unlabelled_rows",
        f"count(*) - count({', '.join(dict(schema))}) AS incomplete_rows",
    )
    return {"feature_schema": dict(schema), "quality": metrics.first().asDict()}


def publish_model_inputs(labelled_df: DataFrame, output: str) -> tuple[str, str]:
    """Publish an unscaled training set for tree models and a standardised one for regression.

    The scaled version stores its medians, means and standard deviations. Returns both version names.
    """
    unscaled_version = publish(labelled_df, f"{output}/{TREE_SET}")
    unscaled_df = read_version(
        labelled_df.sparkSession, f"{output}/{TREE_SET}", unscaled_version
    )
    scaling_params = fit_standard_scaling(unscaled_df)
    scaling_metadata = {
        name: params._asdict() for name, params in scaling_params.items()
    }
    scaled_version = publish(
        apply_scaling(unscaled_df, scaling_params),
        f"{output}/{REGRESSION_SET}",
        scaling=scaling_metadata,
    )
    return unscaled_version, scaled_version


def publish_quarters(
    spark: SparkSession,
    ledger: str,
    labels: str,
    output: str,
    policy: FeaturePolicy = FeaturePolicy(),
) -> DataFrame:
    """Publish a quarter-end training set for each ingestion quarter and list all versions.

    The ledger is aggregated once for all quarters. Already published quarters are skipped.
    """
    root = f"{output}/{TRAINING_SET}"
    registry = VersionRegistry(spark, root)
    published_cutoffs = {
        registry.open(name).notes.get("cutoff") for name in registry.names
    }
    transactions = tables.read_parquet(spark, ledger, "ledger")
    quarter = F.year("landed_on") * 4 + F.quarter("landed_on") - 1
    unpublished_stats = {
        period: stats
        for period, stats in _compute_cumulative_source_stats(
            transactions, quarter
        ).items()
        if stats["cutoff"] not in published_cutoffs
    }
    if unpublished_stats:
        snapshots = build_feature_snapshots(transactions, quarter, policy)
        publish_snapshots(
            snapshots, tables.read_labels(spark, labels), root, unpublished_stats
        )
    return list_dataset_versions(spark, root)


def _compute_cumulative_source_stats(
    ledger: DataFrame, quarter: Column
) -> dict[int, dict]:
    """Compute statistics over all rows ingested by the end of each quarter that has data."""
    incomplete_count = F.expr(f"count(*) - count({', '.join(ledger.columns)})")
    quarterly_stats = ledger.groupBy(quarter).agg(
        *alias_columns(
            rows=F.count("*"),
            incomplete=incomplete_count,
            latest=F.max("txn_timestamp"),
        )
    )
    cumulative_stats, quarters_to_date = {}, []
    for row in sorted(quarterly_stats.collect()):
        quarters_to_date.append(row)
        year, next_quarter_index = divmod(row[0] + 1, 4)
        reference_time = max(
            (q.latest for q in quarters_to_date if q.latest), default=None
        )
        cumulative_stats[row[0]] = {
            "cutoff": (
                date(year, 3 * next_quarter_index + 1, 1) - timedelta(days=1)
            ).isoformat(),
            "source_rows": sum(q.rows for q in quarters_to_date),
            "incomplete_source_rows": sum(q.incomplete for q in quarters_to_date),
            "reference_time": reference_time and reference_time.isoformat(),
        }
    return cumulative_stats


def list_dataset_versions(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per published version from its metadata, without reading any data files."""
    registry = VersionRegistry(spark, root)
    entries = []
    for name in registry.names:
        metadata = registry.open(name).notes
        cutoff = metadata.get("cutoff")
        reference_time = metadata.get("reference_time")
        entries.append(
            (
                name,
                cutoff and date.fromisoformat(cutoff),
                metadata.get("source_rows"),
                metadata.get("incomplete_source_rows"),
                reference_time and datetime.fromisoformat(reference_time),
                *metadata["quality"].values(),
                datetime.fromisoformat(metadata["created_at"]),
            )
        )
    return tables.create_literal_df(spark, entries, _CATALOGUE_SCHEMA)


def backfill(
    spark: SparkSession,
    ledger: str,
    output: str,
    policy: FeaturePolicy = FeaturePolicy(),
) -> TableStore:
    """Overwrite the month-end feature snapshots at `<output>/snapshots`, partitioned by month."""
    store = TableStore(spark, output)
    snapshots = build_monthly_snapshots(
        tables.read_ledger(spark, ledger, store.set_aside), policy
    )
    store.export(
        SNAPSHOTS, snapshots.hint("rebalance", "month_start"), "parquet", "month_start"
    )
    store.commit()
    return store
