"""Write pages to indexed WARC archives and read selected records through the index.

The index is a Parquet table with each record's file, offset, length, URL and digest. To read, select
index rows with any filter or join. They are sorted by offset and nearby byte ranges are coalesced,
so a selective query needs only a few small reads and a full scan is one sequential pass.

Executors open the archives with PyArrow, which supports local, HDFS, S3 and GCS paths.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyrisk.llm.corpus import text_or_empty
from tallyrisk.llm.tasks import Batches, chunks, map_batches
from tallyrisk.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Page,
    format_warcinfo,
    format_page,
    parse_record,
)
from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.joins import lookup_join

# Records at most MAX_GAP_BYTES apart are coalesced into one read of up to MAX_READ_BYTES.
MAX_GAP_BYTES = 64 * 2**10
MAX_READ_BYTES = 2 * 2**20

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_LOCATION_COLUMNS = ("file", "offset", "length")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to `folder/archives` and return the index saved in `folder/index`.

    The payload is `html` encoded as UTF-8, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the lowest `page_id` is written as a response and the rest
    as revisits. Rows tied for the lowest ID are all responses, and a null ID is never referenced.
    `folder` must be an absolute path or URI with no existing index.

    Each task attempt writes its own files, and only the attempt that Spark commits is indexed.
    A lost executor may therefore leave an orphaned file, but no record is indexed twice.
    """
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        *alias_columns(
            url=F.make_valid_utf8("url"),
            payload=payload,
            payload_digest=F.sha2(payload, 256),
        ),
    )
    first_page = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url")))
    originals = (
        records.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(first_page.alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original = F.when(
        ~F.col("first.page_id").eqNullSafe(F.col("page_id")), F.col("first")
    )
    with_references = lookup_join(
        records, originals, "payload_digest", "left"
    ).withColumns({"refers_to": original["page_id"], "refers_to_url": original["url"]})
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write, f"{folder}/archives", archive_bytes, date)
    index = map_batches(
        with_references.select(*Page._fields), write, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: one row per record with its page, type, digest, `file`, `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index rows as stored, without resolving revisits.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `payload_digest` and `payload`, which is
    null for a revisit. Fails if a record is corrupt or its digest does not match the index.
    """
    # Range partitioning keeps adjacent records together; `page_id` splits up hot records to limit skew.
    entries = index_rows.select("page_id", "url", "payload_digest", *_LOCATION_COLUMNS)
    partitioned = entries.repartitionByRange(
        _count_read_partitions(entries), "file", "offset", "page_id"
    )
    read = partial(_read, f"{folder}/archives")
    return map_batches(
        partitioned.sortWithinPartitions(*_LOCATION_COLUMNS),
        read,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def read_pages(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read `page_id`, `url` and `html` for the given index rows, resolving revisits to responses."""
    is_revisit = F.col("record_type") == REVISIT
    revisits = index_rows.where(is_revisit).select("page_id", "url", "payload_digest")
    responses = (
        read_index(index_rows.sparkSession, folder)
        .where(~is_revisit)
        .join(revisits.select("payload_digest").distinct(), "payload_digest")
        .groupBy("payload_digest")
        .agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("location"))
        .select("payload_digest", "location.*")
    )
    resolved = lookup_join(revisits, responses, "payload_digest")
    entries = resolved.unionByName(
        index_rows.where(~is_revisit).select(*resolved.columns)
    )
    records = read_records(entries, folder)
    return records.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _count_read_partitions(entries: DataFrame) -> int:
    """Choose a partition count from the total bytes to fetch, which Spark cannot estimate itself."""
    total_bytes = entries.agg(F.sum("length")).first()[0] or 0
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(parallelism, total_bytes // MAX_READ_BYTES),
        total_bytes // (32 * MAX_READ_BYTES),
    )


def _write(folder: str, archive_bytes: int, date: str, batches: Batches) -> Batches:
    """Write archives, rolling over at `archive_bytes`. Each has a hidden temporary name until complete."""
    fs, path = FileSystem.from_uri(folder)
    chunk_iter = iter(chunks(batches, "payload"))
    for first_chunk in chunk_iter:
        name = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/.{name}.open", compression=None) as archive:
            offset = archive.write(format_warcinfo(name, date))
            for chunk in chain([first_chunk], chunk_iter):
                entries = []
                for page in map(
                    Page, *(column.to_pylist() for column in chunk.columns)
                ):
                    length = archive.write(format_page(page, date))
                    record_type = RESPONSE if page.refers_to is None else REVISIT
                    entries.append(
                        (
                            *page[:2],
                            record_type,
                            page.payload_digest,
                            name,
                            offset,
                            length,
                        )
                    )
                    offset += length
                yield pa.record_batch(list(zip(*entries, strict=True)), _INDEX_SCHEMA)
                if offset >= archive_bytes:
                    break
        fs.move(f"{path}/.{name}.open", f"{path}/{name}")


def coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group index rows, sorted by file and offset, so that each group can be fetched in one read."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["file"] != group[0]["file"]
            or entry["offset"] - group[-1]["offset"] - group[-1]["length"]
            > MAX_GAP_BYTES
            or entry["offset"] + entry["length"] - group[0]["offset"] > MAX_READ_BYTES
            or entry["offset"] == group[-1]["offset"]
            and len(group) * entry["length"] > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _read(folder: str, batches: Batches) -> Batches:
    fs, path = FileSystem.from_uri(folder)
    for group in coalesce_ranges(
        entry for batch in batches for entry in batch.to_pylist()
    ):
        start, end = group[0]["offset"], group[-1]["offset"] + group[-1]["length"]
        with fs.open_input_file(f"{path}/{group[0]['file']}") as archive:
            buffer = memoryview(archive.read_at(end - start, start))
        records = [
            _parse_indexed_record(entry, buffer[entry["offset"] - start :])
            for entry in group
        ]
        yield pa.record_batch(list(zip(*records, strict=True)), _RECORD_SCHEMA)


def _parse_indexed_record(entry: dict, data: memoryview) -> tuple:
    try:
        record = parse_record(data[: entry["length"]])
        if record.payload_digest != entry["payload_digest"]:
            raise ValueError("its digest is not the one in the index")
    except (ValueError, KeyError, zlib.error) as error:
        raise ValueError(
            f"bad record at {entry['offset']} in {entry['file']}: {error}"
        ) from error
    return entry["page_id"], entry["url"], *record
