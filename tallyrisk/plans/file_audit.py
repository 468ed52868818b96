"""End-to-end audit of input files: profiling, data quality checks and summary statistics."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyrisk.functions.cells import parse_number, null_if_missing
from tallyrisk.operators import landed, profiling, quality
from tallyrisk.operators.audit import ISSUES
from tallyrisk.operators.frames import (
    unpivot_features,
    alias_columns,
    spread,
    union_all,
)
from tallyrisk.operators.joins import lookup_join
from tallyrisk.plans.audit import REPORT, get_policy_metadata, write_issues
from tallyrisk.policy import AuditPolicy
from tallyrisk.schemas import LABEL_COLUMN, LABEL_COLUMNS, TRANSACTION_COLUMNS
from tallyrisk.session import run_concurrently
from tallyrisk.sources import tables
from tallyrisk.sources.csv_files import read_csv_files
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.workspace import materialise

PROFILE = "profile"
SUMMARIES = {"transactions": "ledger_summary", "labels": "label_summary"}

_NUMBER_STATISTICS = (
    "mean_value",
    "std_value",
    "min_value",
    "q25",
    "q50",
    "q75",
    "max_value",
)
_TEXT_STATISTICS = ("distinct_count", "top_count")


class DatasetInput(NamedTuple):
    """A dataset's raw string records, along with its rejected records and files.

    The `file` and `place` columns define the record order.
    """

    records: DataFrame
    ragged_records: DataFrame
    unloadable_files: DataFrame
    files: int


def audit_files(
    spark: SparkSession,
    ledger_path: str,
    labels_path: str,
    output: str,
    policy: AuditPolicy,
) -> TableStore:
    """Write previews, a profile, data quality issues and summaries for the ledger and labels.

    Unloadable CSV files and ragged records are reported with a reason and never fail the audit.
    """
    paths = {"transactions": ledger_path, "labels": labels_path}
    inputs = {
        dataset: _load_from_path(spark, path, dataset)
        for dataset, path in paths.items()
    }
    return _run_audit(TableStore(spark, output), inputs, policy)


def audit_landed_files(
    spark: SparkSession, files_path: str, output: str, policy: AuditPolicy
) -> TableStore:
    """Run the `audit_files` checks on a table of landed files, using each file's latest version."""
    landed_files = spread(
        tables.read_parquet(spark, files_path, "landed_files"), "file_id"
    )
    inspected_files = materialise(
        landed.inspect_files(landed_files).withColumn(
            "content", F.expr("if(loadable, NULL, content)")
        )
    )
    inputs = {
        dataset: _load_from_landed_files(
            inspected_files.filter(F.col("dataset") == dataset), dataset
        )
        for dataset in SUMMARIES
    }
    return _run_audit(TableStore(spark, output), inputs, policy)


def read_audit_metrics(store: TableStore) -> DataFrame:
    """Return a completed audit's metrics as one `value` per `dataset`, `section` and `item`."""
    count_rows = [
        (dataset, "input", item, float(count))
        for dataset, counts in store.notes["inputs"].items()
        for item, count in counts.items()
    ]
    issue_counts = dict(store.read(REPORT).select("rule_no", "issue_count").collect())
    for rule_no, (dataset, *_) in enumerate(ISSUES, start=1):
        count_rows.append(
            (dataset, "issues", f"rule_{rule_no}", float(issue_counts.get(rule_no, 0)))
        )
    schema = "dataset string, section string, item string, value double"
    metric_dfs = [tables.create_literal_df(store.spark, count_rows, schema)]

    is_numeric = F.col("column_name").isin("amount", LABEL_COLUMN)
    for condition, statistics in (
        (is_numeric, _NUMBER_STATISTICS),
        (~is_numeric, _TEXT_STATISTICS),
    ):
        column_profiles = store.read(PROFILE).filter(condition)
        metrics = unpivot_features(
            column_profiles, ["non_null", *statistics], ["table_name", "column_name"]
        )
        item = "column_name || '.' || feature AS item"
        metric_dfs.append(
            metrics.selectExpr("table_name dataset", "'profile' section", item, "value")
        )
    for dataset, table_name in SUMMARIES.items():
        summary = store.read(table_name)
        numeric_cols = [
            field.name
            for field in summary.schema
            if isinstance(field.dataType, NumericType)
        ]
        metrics = unpivot_features(summary, numeric_cols).toDF("item", "value")
        metric_dfs.append(
            metrics.withColumns(
                {"dataset": F.lit(dataset), "section": F.lit("summary")}
            )
        )
    return union_all(metric_dfs)


def _load_from_path(spark: SparkSession, path: str, dataset: str) -> DatasetInput:
    error_schema = "file string, reason string"
    if tables.is_csv(path):
        csv_files = read_csv_files(spark, path, landed.EXPECTED_COLUMNS[dataset])
        unloadable_files = tables.create_literal_df(
            spark, csv_files.unloadable.items(), error_schema
        )
        return DatasetInput(
            csv_files.records, csv_files.ragged, unloadable_files, len(csv_files.loaded)
        )
    reader = tables.read_raw_labels if dataset == "labels" else tables.read_raw_ledger
    cast_exprs = [
        f"string({name}) AS {name}" for name in landed.EXPECTED_COLUMNS[dataset]
    ]
    lineage_exprs = "_metadata.file_path AS file", "_metadata.row_index AS place"
    records = reader(spark, path).selectExpr(*lineage_exprs, *cast_exprs)
    empty_df = tables.create_literal_df(spark, [], error_schema)
    return DatasetInput(records, empty_df, empty_df, len(records.inputFiles()))


def _load_from_landed_files(inspected_files: DataFrame, dataset: str) -> DatasetInput:
    latest_files = lookup_join(
        inspected_files,
        landed.get_latest_files(inspected_files),
        "file_id",
        "left_semi",
    )
    records = materialise(
        landed.split_records(latest_files)
        .filter("record_no IS NOT NULL")
        .select(
            *alias_columns(file=F.col("file_id"), place=F.col("record_no")),
            F.expr("if(ragged, record, NULL) AS record"),
            *(
                landed.cell(name).alias(name)
                for name in landed.EXPECTED_COLUMNS[dataset]
            ),
        )
    )
    return DatasetInput(
        records=records.filter("record IS NULL").drop("record"),
        ragged_records=records.filter("record IS NOT NULL").selectExpr(
            "file", "place", "'ragged' AS reason", "record"
        ),
        unloadable_files=inspected_files.filter("NOT loadable").selectExpr(
            "file_id AS file", "file_name", "file_fault AS reason", "content"
        ),
        files=latest_files.count(),
    )


def _run_audit(
    store: TableStore, inputs: Mapping[str, DatasetInput], policy: AuditPolicy
) -> TableStore:
    raw_ledger = inputs["transactions"].records.select(*TRANSACTION_COLUMNS)
    raw_labels = inputs["labels"].records.select(
        *(null_if_missing(F.col(name)).alias(name) for name in LABEL_COLUMNS)
    )
    ledger = quality.parse_raw_ledger(raw_ledger).select(*TRANSACTION_COLUMNS)
    labels = raw_labels.withColumn(LABEL_COLUMN, parse_number(F.col(LABEL_COLUMN)))
    parsed_tables = {"transactions": ledger, "labels": labels}
    *_, input_counts = run_concurrently(
        store.spark,
        [
            lambda: write_issues(
                store, raw_ledger, raw_labels, policy, labels_as_text=True
            ),
            lambda: store.replace(PROFILE, profiling.profile_tables(parsed_tables)),
            lambda: store.replace(
                SUMMARIES["transactions"], profiling.ledger_summary(ledger)
            ),
            lambda: store.replace(SUMMARIES["labels"], profiling.label_summary(labels)),
            lambda: {
                name: _write_dataset_audit(store, name, dataset_input)
                for name, dataset_input in inputs.items()
            },
        ],
    )
    store.commit(inputs=input_counts, **get_policy_metadata(policy))
    return store


def _write_dataset_audit(
    store: TableStore, dataset: str, dataset_input: DatasetInput
) -> dict[str, int]:
    ragged_table = f"ragged_{dataset}"
    unloadable_table = f"unloadable_{dataset}"
    store.replace_all(
        {
            f"preview_{dataset}": profiling.preview(
                dataset_input.records, ["file", "place"]
            ),
            ragged_table: dataset_input.ragged_records,
            unloadable_table: dataset_input.unloadable_files,
        }
    )
    return {
        "files": dataset_input.files,
        "unloadable_files": store.read(unloadable_table).count(),
        "records": dataset_input.records.count(),
        "ragged_records": store.read(ragged_table).count(),
    }
