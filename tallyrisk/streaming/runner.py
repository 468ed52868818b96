"""Helpers for starting streaming queries, with checkpoints stored alongside their output.

Every job takes a trigger `interval`. Without one, it processes the available input and stops,
which suits scheduled runs. With one, such as "1 minute", it keeps running and picks up new files.

By default there is no watermark, so late rows are always processed. State then grows with the
input, so stateful jobs keep it in RocksDB rather than on the heap. A `max_lateness` such as
"30 days" sets a watermark, which evicts older state and drops rows that arrive later than that.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyrisk.functions.dates import epoch_micros
from tallyrisk.session import default_settings
from tallyrisk.sources.store import TableStore

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def once_each(
    rows: DataFrame, key: str, time: str, max_lateness: str | None
) -> DataFrame:
    """Deduplicate a stream, assuming that rows with the same key are identical.

    Unlike an aggregation, Spark's deduplication has no map-side combine. Each task therefore
    deduplicates locally before the shuffle, so that a hot key cannot overload one partition.
    Spark cannot watermark a TIMESTAMP_NTZ column, so this adds `<time>_utc`.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key], return_index=True)[1])

    event_time_col = f"{time}_utc"
    rows = rows.mapInArrow(deduplicate_batches, rows.schema)
    rows = rows.withColumn(
        event_time_col, F.timestamp_micros(epoch_micros(F.col(time)))
    )
    if max_lateness:
        rows = rows.withWatermark(event_time_col, max_lateness)
    return rows.dropDuplicates([key, event_time_col])


def append_to_files(
    rows: DataFrame,
    output: str,
    table: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream exactly once to the Parquet table `<output>/<table>`."""
    writer = rows.writeStream.format("parquet").option("path", f"{output}/{table}")
    return _start_query(
        rows.sparkSession, writer.partitionBy(*partition_by), output, interval
    )


def commit_batches(
    rows: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, TableStore], None],
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch exactly once to the store at `output`, using `process_batch`.

    The batch ID is committed together with its writes, so replays are detected and skipped. A
    query that has lost its checkpoint would restart its batch IDs, and is therefore rejected.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, output)
        store.pin(
            stream=batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
        )
        if batch_id <= store.notes.get("batch", -1):
            # Upstream stateful operators only update their state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(batch_df, store)
        store.commit(batch=batch_id)

    writer = rows.writeStream.outputMode(mode).foreachBatch(commit_batch)
    return _start_query(rows.sparkSession, writer, output, interval)


def add_to_totals(
    store: TableStore, table: str, counts: DataFrame, keys: Sequence[str]
) -> None:
    """Add a micro-batch's counts to a small table of running totals."""
    if table in store:
        sum_exprs = [
            F.sum(name).alias(name) for name in counts.columns if name not in keys
        ]
        counts = store.read(table).unionByName(counts).groupBy(*keys).agg(*sum_exprs)
    store.replace(table, counts)


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions that a new streaming query will use."""
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        # Each partition opens its own state stores, so the default 200 is too many in local mode.
        return sc.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(
        spark,
        {
            **_STATE_SETTINGS,
            _SHUFFLE_PARTITIONS_KEY: str(get_state_partition_count(spark)),
        },
    ):
        return writer.trigger(**trigger).start(checkpointLocation=f"{output}/_progress")
