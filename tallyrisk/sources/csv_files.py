"""Read quoted CSV files with headers into string columns, parsing once and dropping no records.

A cheap profiling pass finds each file's header and detects line breaks inside quoted fields.
Spark's reader cannot split multiline CSV files, so large ones are read with `read_records`.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.frames import union_all
from tallyrisk.sources.csv_records import ends_in_quotes, read_records
from tallyrisk.sources.files import Location
from tallyrisk.sources.workspace import materialise_as_parquet

_OPTIONS = {
    "escape": '"',
    "columnPruning": "false",
    "columnNameOfCorruptRecord": "record",
}
_HEAD_BYTES = 2**16


class CsvReadResult(NamedTuple):
    """The result of reading a set of CSV files.

    `records` includes each record's source `file` and a `place` column that sorts in file order.
    `ragged` holds the raw text of each `record` whose field count differs from its header's.
    `unloadable` maps each rejected file to the reason it was not read.
    """

    records: DataFrame
    ragged: DataFrame
    loaded: list[str]
    unloadable: dict[str, str]


def read_csv_files(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> CsvReadResult:
    """Read `columns` from a file, directory or glob pattern. Column order may vary by file."""
    files_by_format = defaultdict(list)
    file_errors = {}
    for file, profile in _profile_files(spark, path).items():
        header = tuple(next(csv.reader([profile.header]))) if profile else ()
        if error := _get_file_error(header, columns, profile):
            file_errors[file] = error
        else:
            files_by_format[
                header, profile.multiline, _detect_line_separator(spark, file, profile)
            ].append(file)
    null_columns = [f"string(NULL) AS {name}" for name in ("file", "record", *columns)]
    df = spark.range(0).selectExpr(
        *null_columns, "struct(id AS split, id AS row) AS place"
    )
    if files_by_format:
        parsed_dfs = (
            _parse_files(spark, files, *csv_format, columns)
            for csv_format, files in files_by_format.items()
        )
        df = materialise_as_parquet(union_all(parsed_dfs), "csv")
    return CsvReadResult(
        records=df.filter("record IS NULL").select("file", "place", *columns),
        ragged=df.filter("record IS NOT NULL").selectExpr(
            "file", "'ragged' AS reason", "record"
        ),
        loaded=[file for files in files_by_format.values() for file in files],
        unloadable=file_errors,
    )


def _profile_files(spark: SparkSession, path: str) -> dict[str, Row | None]:
    """Map each file to its profile, or to None if the file is blank.

    Only one small row per file is collected, comparable in size to Spark's own file listing.
    """
    lines_df = spark.read.text(path)
    line = F.col("value")
    profiles_df = (
        lines_df.select("value", "_metadata.file_path", _record_position())
        .filter(F.trim(line) != "")
        .groupBy("file_path")
        .agg(
            F.min_by(line, "place").alias("header"),
            F.bool_or(ends_in_quotes(line)).alias("multiline"),
            F.bool_or(F.col("place.split") > 0).alias("is_split"),
            F.expr(
                """sum(octet_length(value) - octet_length(replace(value, '"'))) AS quotes"""
            ),
        )
    )
    profiles_by_uri = {
        urlsplit(profile.file_path): profile for profile in profiles_df.collect()
    }
    return {
        unquote(file): profiles_by_uri.get(urlsplit(file))
        for file in sorted(lines_df.inputFiles())
    }


def _get_file_error(
    header: Sequence[str], columns: Sequence[str], profile: Row | None
) -> str | None:
    if profile is None:
        return "is empty"
    if missing_columns := [name for name in columns if name not in header]:
        return f"lacks the columns {', '.join(missing_columns)}"
    if len(set(header)) < len(header):
        return "repeats a column"
    if profile.multiline and profile.quotes % 2:
        return "has broken quoting"
    return None


def _detect_line_separator(spark: SparkSession, file: str, profile: Row) -> str | None:
    """Return the line separator of a large, uncompressed multiline CSV file, otherwise None."""
    if not (profile.multiline and profile.is_split) or file.endswith(".bz2"):
        return None
    head = Location(spark, file).read(_HEAD_BYTES + len(profile.header.encode()))
    match = re.search(rb"\r\n?|\n", head)
    return match[0].decode() if match else "\n"


def _record_position() -> Column:
    split_start = F.col("_metadata.file_block_start")
    row_id = F.monotonically_increasing_id()
    return F.struct(split_start.alias("split"), row_id.alias("row")).alias("place")


def _parse_files(
    spark: SparkSession,
    files: Sequence[str],
    header: Sequence[str],
    multiline: bool,
    line_sep: str | None,
    columns: Sequence[str],
) -> DataFrame:
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
    schema = ", ".join(
        [*(f"cell_{n} string" for n in range(len(header))), "record string"]
    )
    if line_sep:
        # Normalise line separators inside fields to line feeds, matching Spark's CSV reader.
        text = F.replace("text", F.lit(line_sep), F.lit("\n"))
        parsed_df = (
            read_records(spark, escaped_paths, line_sep)
            .withColumn("cells", F.from_csv(text, schema, _OPTIONS))
            .select("file", "place", "text", "cells.*")
            .withColumn("record", F.when(F.isnotnull("record"), F.col("text")))
        )
    else:
        reader = spark.read.options(**_OPTIONS, header=True, multiLine=multiline)
        file = F.col("_metadata.file_path").alias("file")
        parsed_df = reader.csv(escaped_paths, schema).select(
            file, _record_position(), "*"
        )
    return parsed_df.select(
        "file",
        "place",
        F.regexp_replace("record", r"\A[\r\n]+|\r?\n?\z", "").alias("record"),
        *(F.col(f"cell_{header.index(name)}").alias(name) for name in columns),
    )
