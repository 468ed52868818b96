"""Tests that UDFs receive size-bounded chunks regardless of the session's Arrow batch size."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyrisk.llm.tasks import (
    BATCH_BYTES_SETTING,
    CHUNK_BYTES,
    apply_chunked_udf,
    chunks,
)


@pytest.mark.parametrize("batch_rows", [1, 7, 1000])
def test_chunks_preserve_rows_and_stay_within_size_bounds(batch_rows):
    table = pa.table(
        {"text": [None if n % 9 == 0 else "x" * (n % 50) for n in range(1000)]}
    )
    actual = list(chunks(table.to_batches(batch_rows), chunk_bytes=1000))
    assert pa.Table.from_batches(actual) == table
    assert all(500 < chunk.nbytes < 2500 for chunk in actual[:-1])


@pytest.mark.parametrize("chosen", [None, 5 * CHUNK_BYTES])
def test_batch_size_defaults_to_chunk_size_unless_configured(spark, chosen):
    spark.conf.unset(BATCH_BYTES_SETTING)
    if chosen:
        spark.conf.set(BATCH_BYTES_SETTING, chosen)
    df = spark.range(0, 100, 1, 1).selectExpr("repeat('x', int(id) * 1000) AS text")
    lengths_df = df.select(
        apply_chunked_udf(lambda chunk: pc.utf8_length(chunk), pa.int32(), "text")
    )
    actual = [row[0] for row in lengths_df.collect()]
    setting = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert actual == list(range(0, 100_000, 1000))
    assert setting == str(chosen or CHUNK_BYTES)
