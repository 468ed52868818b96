"""Read text files with their original line numbers, regardless of input split boundaries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.joins import lookup_join
from tallyrisk.sources.workspace import materialise

_SPLIT_KEY_COLUMNS = ("file_path", "file_block_start")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every `line`, including empty ones, with `folder`, `file_name` and 1-based `line_no`.

    Only a line feed ends a line. Lines are numbered within each split, then offset by the line
    count of the preceding splits in the same file.
    """
    lines_df = materialise(
        spark.read.text(path, lineSep="\n").select(
            *(f"_metadata.{name}" for name in _SPLIT_KEY_COLUMNS),
            *alias_columns(row=F.monotonically_increasing_id(), line=F.col("value")),
        )
    )
    running_line_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    folder, file_name = (
        F.regexp_extract(decoded_path, "(?s)(.*)/(.*)", group) for group in (1, 2)
    )
    splits_df = (
        lines_df.groupBy(*_SPLIT_KEY_COLUMNS)
        .agg(*alias_columns(lines=F.count("*"), last_row=F.max("row")))
        .withColumn("shift", running_line_count - F.col("last_row"))
        .select(
            *_SPLIT_KEY_COLUMNS,
            "shift",
            *alias_columns(folder=folder, file_name=file_name),
        )
    )
    return lookup_join(lines_df, splits_df, _SPLIT_KEY_COLUMNS).selectExpr(
        "folder", "file_name", "row + shift AS line_no", "line"
    )
