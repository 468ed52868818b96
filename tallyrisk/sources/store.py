"""Storage for a job's output tables, with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing its replacement, so a concurrent read or a
crash can expose partial data. Here every write goes to a new folder, and a numbered commit file
lists the folders that make up each table:

    <root>/<table>/write-id=<id>/     standard Parquet output
    <root>/_commits/00000001.json     the tables and metadata (`notes`) as of the first commit

Results that downstream tools read by path use `exports` instead; the commit file only lists them.
Nothing is ever deleted. `unused_folders` reports what a retention policy may remove.
"""

import bisect
import json
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tallyrisk.session import default_settings, run_concurrently
from tallyrisk.sources import exports
from tallyrisk.sources.files import Location
from tallyrisk.sources.tables import create_literal_df

MERGE_FOLDERS = 64

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BLOOM_FILTER_PREFIX = "parquet.bloom.filter"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Writing hundreds of files benefits from parallel tasks even when there are few rows.
_MANY_FILES_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"
}


class TableStore:
    """The tables and metadata under a root folder, as of its latest commit.

    Writes are visible to this instance immediately, and to other readers after `commit`.
    Concurrency control is optimistic: if two writers start from the same commit, the second to
    commit fails with `FileExistsError`.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits = self._count_commits()
        state = (
            json.loads(self._commit_file(self.commits).read()) if self.commits else {}
        )
        self._tables: dict[str, dict] = state.get("tables", {})
        self.notes: dict = state.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the folders that contain the table's current data files."""
        folders = self._table(name)["folders"]
        return [f"{self.root}/{name}/{folder}".rstrip("/") for folder in folders]

    def read(self, name: str) -> DataFrame:
        """Read the table. Columns added by later writes are null in older rows."""
        return self._read(name, self._table(name)["folders"])

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        key: str | None = None,
    ) -> None:
        """Overwrite the table with `df`, optimising the file layout for `key` lookups if given."""
        self._write(name, df, partition_by, kept=[], key=key)

    def export(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: str | None = None,
    ) -> None:
        """Overwrite the export at `<root>/<name>`. Other tools can read it without a commit."""
        exports.write_export(df, self.root, name, file_format, partition_by)
        schema = df.schema.toNullable().jsonValue()
        self._tables[name] = {"export": file_format, "schema": schema, "folders": [""]}

    def set_aside(self, name: str, df: DataFrame, count: int) -> None:
        """Quarantine the records that a reader rejected and store their count in `notes`."""
        self.replace(name, df)
        self.notes[name] = count

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several unpartitioned tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.replace, *table) for table in tables.items())
        )

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append `df` to a table. It may add new columns but must include all existing ones.

        Every `MERGE_FOLDERS` appends are compacted into one folder, and those folders are compacted
        in turn, so the folder count stays low even for long-running streams.
        """
        table = self._tables.get(name, {"folders": [], "schema": {"fields": []}})
        missing_columns = {field["name"] for field in table["schema"]["fields"]} - set(
            df.columns
        )
        if missing_columns:
            raise ValueError(
                f"rows for {name!r} lack the columns {', '.join(sorted(missing_columns))}"
            )
        self._write(name, df, partition_by, kept=table["folders"])
        append_count = tier_write_count = table.get("appends", 0) + 1
        while tier_write_count % MERGE_FOLDERS == 0:
            folders = self._tables[name]["folders"]
            compaction_df = self._read(name, folders[-MERGE_FOLDERS:])
            self._write(
                name, compaction_df, partition_by, kept=folders[:-MERGE_FOLDERS]
            )
            tier_write_count //= MERGE_FOLDERS
        self._tables[name]["appends"] = append_count

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append to several unpartitioned tables concurrently."""
        run_concurrently(
            self.spark, (partial(self.append, *table) for table in tables.items())
        )

    def rewrite_partitions(
        self,
        name: str,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the date partitions that appear in `affected_df` by applying `transform`.

        The table must be partitioned by date. Other partitions are neither read nor written.
        """
        partition_column = self._tables[name]["partition_by"]
        key = self._tables[name].get("key")
        partition_value = F.coalesce(
            F.col(partition_column).cast("string"), F.lit(_NULL_PARTITION)
        )
        dates = {
            row[0]
            for row in affected_df.select(partition_column)
            .distinct()
            .select(partition_value)
            .collect()
        }
        stale_folders, unchanged_folders = [], []
        for folder in self._partition_folders(name):
            (
                stale_folders
                if folder.rpartition("=")[2] in dates
                else unchanged_folders
            ).append(folder)
        self._write(
            name,
            transform(self._read(name, stale_folders)),
            partition_column,
            unchanged_folders,
            key,
        )

    def clear(self, name: str) -> None:
        """Truncate the table, keeping its schema."""
        self._tables[name] = {**self._tables[name], "folders": []}

    def commit(self, **notes) -> None:
        """Commit all pending writes, along with the JSON-serialisable metadata in `notes`."""
        self.notes = {**self.notes, **notes}
        state = json.dumps({"notes": self.notes, "tables": self._tables}, indent=1)
        self._commit_file(self.commits + 1).create(state.encode())
        self.commits += 1

    def pin(self, **settings) -> None:
        """Record settings that stored results depend on. Raises `ValueError` if one changes."""
        for name, value in json.loads(json.dumps(settings)).items():
            if self.notes.setdefault(name, value) != value:
                raise ValueError(
                    f"{self.root} was started with {name} = {self.notes[name]}"
                )

    def describe(self) -> dict:
        """Return the store's metadata, each table's folders and the unused folders."""
        tables = {name: self.folders(name) for name in self._tables}
        return {"notes": self.notes, "tables": tables, "unused": self.unused_folders()}

    def new_folder(self) -> str:
        """Generate a folder name that is unique across all writes, including incomplete ones."""
        return f"write-id={self.commits + 1:08d}_{uuid.uuid4().hex[:12]}"

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders. These may include a running job's writes."""
        archive_dir = f"{self.root}/{exports.REPLACED_DIR}"
        unused = [
            f"{archive_dir}/{folder}"
            for folder in Location(self.spark, archive_dir).names("*")
        ]
        for name, table in self._tables.items():
            referenced = {folder.partition("/")[0] for folder in table["folders"]}
            write_folders = Location(self.spark, f"{self.root}/{name}").names(
                "write-id=*"
            )
            unused += [
                f"{self.root}/{name}/{folder}"
                for folder in write_folders
                if folder not in referenced
            ]
        return unused

    def _table(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"{self.root} holds no table {name!r}")
        return self._tables[name]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        table = self._tables[name]
        base_path = f"{self.root}/{name}"
        schema = StructType.fromJson(table["schema"])
        if not folders:
            return create_literal_df(self.spark, [], schema)
        if "export" in table:
            df = exports.read_export(self.spark, base_path, table["export"], schema)
        else:
            parallelism = str(self.spark.sparkContext.defaultParallelism)
            reader = self.spark.read.schema(schema).option("basePath", base_path)
            with default_settings(self.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
                df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.select(*schema.names)

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        kept: list[str],
        key: str | None = None,
    ) -> None:
        folder, options = self.new_folder(), {}
        is_date_partitioned = partition_by and isinstance(
            df.schema[partition_by].dataType, DateType
        )
        if is_date_partitioned:
            # Rebalance to write a few large files per date and split skewed dates across tasks.
            df = df.hint("rebalance", partition_by)
            options["compression"] = "zstd"
        if key:
            # Sorting enables page skipping for range scans; the Bloom filter serves point lookups.
            df = df.sortWithinPartitions(*filter(None, [partition_by, key]))
            options |= {
                f"{_BLOOM_FILTER_PREFIX}.enabled#{key}": "true",
                f"{_BLOOM_FILTER_PREFIX}.adaptive.enabled": "true",
            }
        with default_settings(
            self.spark, _MANY_FILES_SETTINGS if is_date_partitioned else {}
        ):
            writer = df.write.options(**options)
            writer.parquet(f"{self.root}/{name}/{folder}", partitionBy=partition_by)
        self._tables[name] = {
            "partition_by": partition_by,
            "key": key,
            "schema": df.schema.toNullable().jsonValue(),
            "folders": [*kept, folder],
        }

    def _partition_folders(self, name: str) -> list[str]:
        partition_folders = []
        for folder in self._tables[name]["folders"]:
            if "/" in folder:
                partition_folders.append(folder)
            else:
                partitions = Location(self.spark, f"{self.root}/{name}/{folder}").names(
                    "*=*"
                )
                partition_folders += [
                    f"{folder}/{partition}" for partition in partitions
                ]
        return partition_folders

    def _count_commits(self) -> int:
        """Count commits by exponential search, relying on consecutive commit numbers."""

        def is_missing(commit_number: int) -> bool:
            return not self._commit_file(commit_number).is_file()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)

    def _commit_file(self, commit_number: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{commit_number:08d}.json")
