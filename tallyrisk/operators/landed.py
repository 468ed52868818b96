"""Header validation and record parsing for landed CSV files, stored one file per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.functions import csv_text
from tallyrisk.functions.cells import (
    is_unparsable,
    parse_number,
    parse_timestamp,
    null_if_missing,
)
from tallyrisk.operators.frames import alias_columns, with_computed
from tallyrisk.schemas import (
    CUSTOMER_ID_COLUMN,
    LABEL_COLUMN,
    LABEL_COLUMNS,
    TRANSACTION_COLUMNS,
)

# Required header columns for each dataset, in any order.
EXPECTED_COLUMNS = {"transactions": TRANSACTION_COLUMNS, "labels": LABEL_COLUMNS}
_PARSERS = {
    "txn_timestamp": parse_timestamp,
    "amount": parse_number,
    LABEL_COLUMN: parse_number,
}


def inspect_files(files: DataFrame) -> DataFrame:
    """Validate files, adding `header`, missing and extra columns, `loadable` and `file_fault`.

    A file is loadable if its dataset is known and its header has no missing or duplicate columns.
    Unreadable content and content with malformed quoting are treated as empty.
    """
    header = F.col("header")
    dataset = F.col("dataset")
    expected = _expected_columns()
    rejection_reason = (
        F.when(~dataset.isin(*EXPECTED_COLUMNS), "unknown_dataset")
        .when(F.size(header) == 0, "empty_or_unreadable")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .when(F.size(F.array_distinct(header)) < F.size(header), "repeated_columns")
    )
    sanitized_files = with_computed(
        files, "text", csv_text.sanitize_csv(F.col("content"))
    )
    return (
        with_computed(sanitized_files, "header", csv_text.csv_header(F.col("text")))
        .withColumn("missing_columns", F.sort_array(F.array_except(expected, header)))
        .withColumn("extra_columns", F.sort_array(F.array_except(header, expected)))
        .withColumn("file_fault", rejection_reason)
        .withColumn("loadable", F.isnull("file_fault"))
    )


def _expected_columns() -> Column:
    schemas = EXPECTED_COLUMNS.items()
    cases = (
        F.when(F.col("dataset") == dataset, F.lit(list(names)))
        for dataset, names in schemas
    )
    return F.coalesce(*cases, F.array())


def split_records(inspected_files: DataFrame) -> DataFrame:
    """Explode files into one row per data record, with 1-based `record_no`, `cells` and `ragged`.

    A file with no records after the header produces one row in which these columns are null.
    """
    records = csv_text.csv_records(F.col("text"))
    data_records = F.slice(records, 2, F.octet_length("text"))
    return (
        inspected_files.select(
            "*", F.posexplode_outer(data_records).alias("place", "record")
        )
        .transform(with_computed, "cells", csv_text.csv_cells(F.col("record")))
        .withColumn("record_no", F.col("place").cast("bigint") + 1)
        .withColumn("ragged", F.array_size("cells") != F.size("header"))
        .drop("content", "text", "place")
    )


def cell(name: str) -> Column:
    """Return the named field of a `split_records` row, or null if it is not in the header."""
    index = F.array_position("header", name).cast("int") - 1
    return csv_text.unquote(F.get("cells", index))


def parse_records(inspected_files: DataFrame) -> DataFrame:
    """Split files into records and add the typed columns of both datasets, plus `record_fault`.

    The fault is "ragged", or "mistyped" if a cell of a loadable file is present but unparsable.
    """
    names = (*TRANSACTION_COLUMNS, LABEL_COLUMN)
    raw_values = F.struct(
        *(
            F.when(_dataset_expects_column(name), cell(name)).alias(name)
            for name in names
        )
    )
    parsed_values = [
        parse(F.col(f"raw.{name}")).alias(name) for name, parse in _PARSERS.items()
    ]
    parse_failures = [
        is_unparsable(F.col(f"raw.{name}"), F.col(f"typed.{name}")) for name in _PARSERS
    ]
    is_mistyped = F.col("loadable") & F.greatest(*parse_failures)
    columns = {
        name: (
            F.col(f"typed.{name}")
            if name in _PARSERS
            else null_if_missing(F.col(f"raw.{name}"))
        )
        for name in names
    }
    return (
        split_records(inspected_files)
        .transform(with_computed, "raw", raw_values)
        .transform(with_computed, "typed", F.struct(*parsed_values))
        .withColumn(
            "record_fault",
            F.when(F.col("ragged"), "ragged").when(is_mistyped, "mistyped"),
        )
        .withColumns(columns)
        .drop("raw", "typed")
    )


def _dataset_expects_column(name: str) -> Column:
    datasets = [dataset for dataset, names in EXPECTED_COLUMNS.items() if name in names]
    return F.col("dataset").isin(datasets)


def validate_label_records(records: DataFrame) -> DataFrame:
    """Flag records that lack a customer id or a label of 0 or 1, and cast valid labels to int."""
    is_binary = F.col(LABEL_COLUMN).isin(0, 1)
    rejection_reason = F.when(F.isnull(CUSTOMER_ID_COLUMN), "no_customer").when(
        ~is_binary.eqNullSafe(True), "bad_label"
    )
    return records.withColumns(
        {
            "record_fault": F.coalesce("record_fault", rejection_reason),
            LABEL_COLUMN: F.when(is_binary, F.col(LABEL_COLUMN).try_cast("int")),
        }
    )


def build_schema_alerts(files: DataFrame) -> DataFrame:
    """Summarise schema violations in each file's header and records, with an `alert` flag."""
    alert_condition = (
        "NOT loadable OR size(extra_columns) + ragged_records + mistyped_records > 0"
    )
    return (
        parse_records(inspect_files(files))
        .groupBy("file_id", "missing_columns", "extra_columns", "loadable")
        .agg(
            *alias_columns(
                records=F.count("record_no"),
                ragged_records=F.count_if("ragged"),
                mistyped_records=F.count_if(F.col("record_fault") == "mistyped"),
            )
        )
        .withColumn("alert", F.expr(alert_condition))
    )


def count_daily_loads(records: DataFrame) -> DataFrame:
    """Count files and records by load outcome per dataset and day, from `parse_records` output."""
    is_first_in_file = F.coalesce("record_no", F.lit(1)) == 1
    is_load_candidate = F.col("loadable") & F.col("record_no").isNotNull()
    return records.groupBy(
        "dataset", F.col("landed_at").cast("date").alias("landed_on")
    ).agg(
        *alias_columns(
            files=F.count_if(is_first_in_file),
            rejected_files=F.count_if(is_first_in_file & ~F.col("loadable")),
            quarantined_records=F.count_if(
                is_load_candidate & F.isnotnull("record_fault")
            ),
            loaded_records=F.count_if(is_load_candidate & F.isnull("record_fault")),
        )
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest loadable `file_id` per file name; a redelivery supersedes earlier files."""
    latest_file_id = F.max(F.struct("landed_at", "file_id"))["file_id"].alias("file_id")
    return (
        files.filter("loadable")
        .groupBy("file_name")
        .agg(latest_file_id)
        .select("file_id")
    )


def get_superseded_files(files: DataFrame) -> DataFrame:
    """Return the `file_id` of each loadable file not returned by `get_latest_files`."""
    loadable_files = files.filter("loadable").select("file_id")
    return loadable_files.join(get_latest_files(files), "file_id", "left_anti")
