"""Incrementally ingest landed CSV files into tables. Each run processes only new files."""

import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.functions.cells import is_missing
from tallyrisk.functions.csv_text import unquote
from tallyrisk.functions.dates import day_of
from tallyrisk.functions.numbers import fill_default
from tallyrisk.operators import landed
from tallyrisk.operators.frames import alias_columns, spread
from tallyrisk.operators.joins import lookup_join
from tallyrisk.schemas import TRANSACTION_COLUMNS
from tallyrisk.session import run_concurrently
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.tables import read_parquet
from tallyrisk.sources.workspace import materialise

FILES = "files"
# Maximum number of header names stored as dedicated columns. The rest overflow into a map column.
MAX_EVOLVED_COLUMNS = 200
OTHER_CELLS = "_other_cells"

_FILE_METADATA_COLUMNS = ("file_id", "file_name", "dataset", "landed_at")


def ingest(spark: SparkSession, files: str, dataset: str, output: str) -> TableStore:
    """Load the "transactions" or "labels" files into the typed table of that name.

    Unloadable files go to `rejected_files` and invalid records to `rejected_records`, with a reason.
    A redelivered file replaces the rows of the earlier one, even if another run loaded them.
    """
    store = TableStore(spark, output)
    new_files = _filter_new_files(store, files, dataset)
    previously_loaded = (
        landed.get_latest_files(store.read(FILES)) if FILES in store else None
    )
    store.append(
        FILES,
        landed.inspect_files(new_files).select(*_FILE_METADATA_COLUMNS, "loadable"),
    )
    superseded = landed.get_superseded_files(store.read(FILES))
    if previously_loaded is not None:
        _delete_superseded_rows(
            store, dataset, previously_loaded.join(superseded, "file_id", "left_semi")
        )

    records = parse_loadable_files(
        lookup_join(new_files, superseded, "file_id", "left_anti")
    )
    if dataset == "labels":
        records = landed.validate_label_records(records)
    append_records(store, stage_records(records), [dataset])
    store.commit()
    return store


def parse_loadable_files(files: DataFrame) -> DataFrame:
    """Parse loadable files with `parse_records`; emit one `rejected_text` row per unloadable file."""
    loadable = F.col("loadable")
    text_columns = {
        "text": F.when(loadable, F.col("text")),
        "rejected_text": F.when(~loadable, F.col("content")),
    }
    return landed.parse_records(landed.inspect_files(files).withColumns(text_columns))


def stage_records(records: DataFrame) -> DataFrame:
    """Materialise `parse_loadable_files` output for reuse; keep raw text only for invalid records."""
    invalid_text = F.when(F.isnotnull("record_fault"), F.col("record"))
    columns_to_drop = ("header", "cells", "missing_columns", "extra_columns")
    return materialise(
        records.withColumn("record", invalid_text).drop(*columns_to_drop)
    )


def append_records(
    store: TableStore, records: DataFrame, datasets: Iterable[str]
) -> None:
    """Append valid records to their datasets' tables, and quarantine invalid files and records."""
    rejected_files = records.filter("NOT loadable").selectExpr(
        *_FILE_METADATA_COLUMNS, "file_fault AS reason", "rejected_text AS content"
    )
    records = records.filter("record_no IS NOT NULL")
    rejected_records = records.filter("record_fault IS NOT NULL").selectExpr(
        "file_id", "record_no", "record_fault AS reason", "record"
    )

    def append_dataset(dataset: str) -> None:
        valid_records = records.filter(
            (F.col("dataset") == dataset) & F.isnull("record_fault")
        )
        df = valid_records.select(
            "file_id", "record_no", *landed.EXPECTED_COLUMNS[dataset]
        )
        if dataset == "transactions":
            dated_df = df.withColumn("txn_date", day_of(F.col("txn_timestamp")))
            store.append(dataset, dated_df, partition_by="txn_date")
        else:
            store.append(dataset, df)

    run_concurrently(
        store.spark,
        [
            partial(store.append, "rejected_files", rejected_files),
            partial(store.append, "rejected_records", rejected_records),
            *(partial(append_dataset, dataset) for dataset in datasets),
        ],
    )


def _filter_new_files(store: TableStore, files: str, dataset: str) -> DataFrame:
    if dataset not in landed.EXPECTED_COLUMNS:
        raise ValueError(f"choose a dataset from {list(landed.EXPECTED_COLUMNS)}")
    landed_files = read_parquet(store.spark, files, "landed_files").filter(
        F.col("dataset") == dataset
    )
    landed_files = spread(landed_files, "file_id")
    if FILES not in store:
        return landed_files
    return landed_files.join(store.read(FILES), "file_id", "left_anti")


def _delete_superseded_rows(
    store: TableStore, dataset: str, superseded: DataFrame
) -> None:
    """Delete rows from superseded files. For transactions, rewrite only the affected partitions."""
    if superseded.isEmpty():
        return
    table = store.read(dataset)
    if dataset != "transactions":
        store.replace(dataset, lookup_join(table, superseded, "file_id", "left_anti"))
        return
    affected_rows = lookup_join(table, superseded, "file_id", "left_semi")
    store.rewrite_partitions(
        dataset,
        affected_rows,
        lambda df: lookup_join(df, superseded, "file_id", "left_anti"),
    )


def evolve(spark: SparkSession, files: str, output: str) -> TableStore:
    """Append transaction records as strings, evolving the schema to include new header names.

    Existing rows are not rewritten; they read as null in newer columns. The most frequent names
    take priority, and those beyond `MAX_EVOLVED_COLUMNS` are stored in the `OTHER_CELLS` map.
    """
    store = TableStore(spark, output)
    inspected = landed.inspect_files(_filter_new_files(store, files, "transactions"))
    store.append(FILES, inspected.select(*_FILE_METADATA_COLUMNS, "loadable", "header"))
    header_counts = _read_header_names(store).groupBy("column_name").count()
    most_common = header_counts.orderBy(F.desc("count"), "column_name").take(
        MAX_EVOLVED_COLUMNS
    )
    existing_names = store.notes.get("columns", TRANSACTION_COLUMNS)
    names = list(
        dict.fromkeys([*existing_names, *(row.column_name for row in most_common)])
    )[:MAX_EVOLVED_COLUMNS]
    all_cells = F.map_from_arrays("header", F.transform("cells", unquote))
    overflow = F.map_filter(all_cells, lambda name, _: ~name.isin(names))
    has_overflow = F.exists("extra_columns", lambda name: ~name.isin(names))
    cells = [landed.cell(name).alias(stored_name(name)) for name in names]
    records = landed.split_records(inspected.filter("loadable")).filter("NOT ragged")
    store.append(
        "records",
        records.select(*cells, F.when(has_overflow, overflow).alias(OTHER_CELLS)),
    )
    store.commit(columns=names)
    return store


def stored_name(header_name: str) -> str:
    """Return the physical column name that `evolve` uses for a header name.

    Spark column names are case-insensitive, so all but plain lower-case names are hex-encoded.
    """
    identifier_match = re.fullmatch("[a-z][a-z0-9_]*", header_name)
    return header_name if identifier_match else f"_{header_name.encode().hex()}"


def compute_column_completeness(store: TableStore) -> DataFrame:
    """Return the first-seen time and populated row count of each header name in an evolved table."""
    names = store.notes["columns"]
    records = store.read("records")
    evolved_cells = F.map_from_arrays(F.lit(names), F.array(*map(stored_name, names)))
    cells = F.map_concat(evolved_cells, F.coalesce(OTHER_CELLS, F.create_map()))
    filled_counts = (
        records.select(F.explode(cells).alias("column_name", "cell"))
        .filter(~is_missing(F.col("cell")))
        .groupBy("column_name")
        .count()
    )
    is_new = ~F.col("column_name").isin(*TRANSACTION_COLUMNS)
    filled_rows = fill_default("count")
    return (
        _read_header_names(store)
        .groupBy("column_name")
        .agg(
            *alias_columns(
                is_new=is_new, first_landed_at=F.min("landed_at"), files=F.count("*")
            )
        )
        .join(filled_counts, "column_name", "left")
        .withColumns(
            {"filled_rows": filled_rows, "empty_rows": records.count() - filled_rows}
        )
        .drop("count")
    )


def _read_header_names(store: TableStore) -> DataFrame:
    loadable_files = store.read(FILES).filter("loadable")
    return loadable_files.select("landed_at", F.explode("header").alias("column_name"))
