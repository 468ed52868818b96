"""Helpers for running this package's NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

import tallyrisk
from tallyrisk.sources.files import Location
from tallyrisk.sources.workspace import new_run_dir

# Texts are processed in chunks of this size so that worker memory usage is independent of the
# session's batch size. A larger text gets its own chunk.
CHUNK_BYTES = 2 * 2**20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]

_ship_lock = threading.Lock()
_shipped_to = weakref.WeakSet()


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe for Arrow by replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply a function to the iterator of Arrow batches in each partition."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: _release_memory_after(func(batches)), schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema,
    sizing_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a function to each chunk of rows."""
    return map_batches(
        df, lambda batches: map(func, chunks(batches, sizing_col, chunk_bytes)), schema
    )


def chunks(
    batches: Batches, sizing_col: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Rebatch rows into chunks with roughly `chunk_bytes` of data in `sizing_col`.

    Large batches are split and small ones merged, so chunk size is independent of batch size.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in _chunk_slices(batch[sizing_col], chunk_bytes):
            buffer.append(batch[row_slice])
            if sum(part.nbytes for part in buffer) >= chunk_bytes:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def apply_chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType, column: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of a text column, producing one result per row."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parts = (
            values[part]
            for values in batches
            for part in _chunk_slices(values, CHUNK_BYTES)
        )
        return _release_memory_after(map(func, parts))

    _prepare_session(SparkSession.active())
    return F.arrow_udf(process_chunks, from_arrow_type(return_type))(column)


def _chunk_slices(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(values)])


def _release_memory_after(results: Iterable) -> Iterator:
    """Yield all results, then release unused Arrow memory.

    Workers outlive their tasks and would otherwise retain their peak allocation while idle.
    """
    yield from results
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Default the Arrow batch size to `CHUNK_BYTES` and ship the package to the executors.

    The batch size is limited because the JVM buffers batches off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package once per SparkContext so executors do not need it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        package = Path(tallyrisk.__file__).parent
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zf:
            for module in sorted(package.rglob("*.py")):
                zf.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_run_dir(spark, package.name)}.zip"
        Location(spark, path).create(archive.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)
