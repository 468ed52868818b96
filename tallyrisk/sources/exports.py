"""Export results for downstream tools as plain files at a fixed path, replaced on each run.

Exports are written to a hidden staging path and then renamed, so readers never see partial output.
The previous export moves to `_replaced`, where it stays until a retention policy removes it.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyrisk.sources.files import Location

REPLACED_DIR = "_replaced"

_CSV = {"header": "true", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}
# Use a null marker that never occurs, so unquoted empty fields read as null and quoted ones as "".
_READ_OPTIONS = {"csv": {**_CSV, "multiLine": "true", "nullValue": uuid.uuid4().hex}}


def write_export(
    df: DataFrame,
    output: str,
    name: str,
    file_format: str,
    partition_by: str | None = None,
) -> None:
    """Overwrite `<output>/<name>` with `df`. Other files in `output` are unaffected."""
    spark = df.sparkSession
    run_id = uuid.uuid4().hex[:12]
    staging_path, archive_path = (
        f"{output}/{REPLACED_DIR}/{name}-{run_id}{suffix}" for suffix in (".draft", "")
    )
    df.write.save(
        staging_path,
        file_format,
        None,
        partition_by,
        **_WRITE_OPTIONS.get(file_format, {}),
    )
    target = Location(spark, f"{output}/{name}")
    if target.exists():
        target.move_to(Location(spark, archive_path))
    Location(spark, staging_path).move_to(target)


def read_export(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read an export directly from its path. Without a schema, CSV columns are read as strings."""
    return spark.read.load(
        path, file_format, schema, **_READ_OPTIONS.get(file_format, {})
    )
