"""Read Parquet, CSV and JSON Lines inputs with explicit schemas.

A path ending in `.csv` (before any compression suffix) is read as CSV, whether it is a file, a
directory or a glob pattern. Likewise, `.jsonl` is read as JSON Lines. Anything else is Parquet.

A CSV record whose field count differs from its header's is never truncated or padded. It is
excluded with a warning and passed intact to the reader's `set_aside` quarantine handler.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrisk.functions.cells import parse_iso_time, parse_number, null_if_missing
from tallyrisk.schemas import (
    LABEL_COLUMN,
    LABEL_COLUMNS,
    TABLE_SCHEMAS,
    TRANSACTION_COLUMNS,
)
from tallyrisk.sources.csv_files import read_csv_files
from tallyrisk.sources.files import Location
from tallyrisk.sources.lines import read_numbered_lines

# Called with a table name such as "ragged_labels", the rejected records and their count.
QuarantineHandler = Callable[[str, DataFrame, int], None] | None

_log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the named tables in `data_dir`."""
    return [table_path(data_dir, name) for name in names]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables defined in `schemas.TABLE_SCHEMAS` from `data_dir`."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in `schemas.TABLE_SCHEMAS` from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_parquet(
    spark: SparkSession,
    path: str,
    schema_name: str,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a Parquet file or directory using the named schema from `schemas.TABLE_SCHEMAS`.

    Spark reads missing columns as null. Raises `ValueError` if any `required_columns` are missing.
    """
    if required_columns:
        _require_columns(spark.read.parquet(path), required_columns, path)
    return spark.read.schema(TABLE_SCHEMAS[schema_name]).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory, or a single Parquet file, as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[schema_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file stream source needs a directory or glob, so wrap the file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def is_csv(path: str) -> bool:
    """Return whether the path is read as CSV."""
    return _has_format(path, "csv")


def read_ledger(
    spark: SparkSession, path: str, set_aside: QuarantineHandler = None
) -> DataFrame:
    """Read typed transactions. Missing and unparsable CSV values become null.

    CSV amounts are parsed as doubles to preserve fractions of a cent.
    """
    if not is_csv(path):
        return read_parquet(spark, path, "ledger", TRANSACTION_COLUMNS)
    timestamp = parse_iso_time(F.col("txn_timestamp"))
    amount = parse_number(F.col("amount"))
    raw_df = _replace_null_markers(read_raw_ledger(spark, path, set_aside))
    return raw_df.withColumns({"txn_timestamp": timestamp, "amount": amount})


def read_raw_ledger(
    spark: SparkSession, path: str, set_aside: QuarantineHandler = None
) -> DataFrame:
    """Read raw or typed transactions as strings, preserving invalid values for auditing."""
    if is_csv(path):
        return _read_csv_columns(
            spark, path, "transactions", TRANSACTION_COLUMNS, set_aside
        )
    df = spark.read.parquet(path)
    _require_columns(df, TRANSACTION_COLUMNS, path)
    string_columns = {name: F.col(name).cast("string") for name in TRANSACTION_COLUMNS}
    if dict(df.dtypes)["txn_timestamp"] != "string":
        truncated_timestamp = F.substring_index(string_columns["txn_timestamp"], ".", 1)
        string_columns["txn_timestamp"] = F.translate(truncated_timestamp, " ", "T")
    return df.withColumns(string_columns)


def read_labels(
    spark: SparkSession, path: str, set_aside: QuarantineHandler = None
) -> DataFrame:
    """Read typed labels. In CSV files, "1.0" is parsed as 1 and non-integer values become null."""
    labels_df = read_raw_labels(spark, path, set_aside)
    if not is_csv(path):
        return labels_df
    label = parse_number(F.col(LABEL_COLUMN))
    return labels_df.withColumn(
        LABEL_COLUMN, F.when(label == F.rint(label), label.try_cast("int"))
    )


def read_raw_labels(
    spark: SparkSession, path: str, set_aside: QuarantineHandler = None
) -> DataFrame:
    """Read labels for auditing. CSV labels stay strings so values like "yes" can be reported."""
    if is_csv(path):
        return _replace_null_markers(
            _read_csv_columns(spark, path, "labels", LABEL_COLUMNS, set_aside)
        )
    return read_parquet(spark, path, "customer_labels", LABEL_COLUMNS)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring requests from a Parquet table, or from JSON Lines with one `body` per line.

    Each line is identified by `folder`, `file_name` and `line_no`. Its `request_id` is extracted
    from the JSON body as a string, if present.
    """
    if not _has_format(path, "jsonl"):
        return read_parquet(spark, path, "score_requests", ("request_id", "body"))
    body = F.col("body")
    request_id = F.when(
        body.contains("request_id"), F.get_json_object(body, "$.request_id")
    )
    lines_df = read_numbered_lines(spark, path).withColumnRenamed("line", "body")
    return lines_df.withColumn("request_id", request_id)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _read_csv_columns(
    spark: SparkSession,
    path: str,
    dataset: str,
    columns: Sequence[str],
    set_aside: QuarantineHandler,
) -> DataFrame:
    result = read_csv_files(spark, path, columns)
    for file, error in result.unloadable.items():
        raise ValueError(f"{file} {error}")
    if ragged_count := result.ragged.count():
        _log.warning("left out %d ragged records of %s", ragged_count, path)
    if set_aside:
        set_aside(f"ragged_{dataset}", result.ragged, ragged_count)
    return result.records.select(*columns)


def _require_columns(df: DataFrame, columns: Sequence[str], path: str) -> None:
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")


def _has_format(path: str, suffix: str) -> bool:
    return (
        re.search(rf"\.{suffix}(\.(gz|bz2|zst))?/?$", path, re.IGNORECASE) is not None
    )


def _replace_null_markers(df: DataFrame) -> DataFrame:
    return df.withColumns({name: null_if_missing(F.col(name)) for name in df.columns})
