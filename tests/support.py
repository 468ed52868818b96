"""Test helpers for building small tables, running DuckDB queries and comparing results."""

import math
import os
import random
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrisk.schemas import TABLE_SCHEMAS
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.tables import create_literal_df


def data_dir(scale: str) -> str:
    """Return the directory of the generated tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, passing None through."""
    return text and datetime.fromisoformat(text)


def txn(
    transaction_id="T1",
    customer="A",
    when="2025-01-01",
    amount="-1",
    kind="debit",
    text="SHOP",
    landed="2025-01-02",
) -> tuple:
    """Build a ledger row, defaulting to a small debit."""
    decimal_amount = None if amount is None else Decimal(str(amount))
    return (
        transaction_id,
        customer,
        at(when),
        decimal_amount,
        kind,
        text,
        date.fromisoformat(landed),
    )


def update(update_id: int, row: tuple) -> tuple:
    """Convert a ledger row to an update record."""
    return (update_id, *row[:6], at("2025-03-05"))


def label_update(update_id: int, customer, label, when="2025-04-01") -> tuple:
    """Build a label update row."""
    return (update_id, customer, label, at(when))


def call(
    call_id: int,
    when="2025-03-03T10:00:00",
    latency=5.0,
    status=200,
    body='{"probability": 0.75, "prediction": 1}',
    error=None,
    caller="app",
    customer="A",
) -> tuple:
    """Build a call log row, defaulting to a successful call."""
    return (
        call_id,
        at(when),
        caller,
        customer,
        "v1",
        latency,
        1.0,
        status,
        body,
        error,
    )


def random_ledger(num_rows: int, seed: int = 0) -> list[tuple]:
    """Generate ledger rows with nulls, duplicate IDs, customer key skew and a multi-year gap."""
    rng = random.Random(seed)
    descriptions = (
        "PAYROLL,salary/7,Bonus,BET9,sherbet,RENT,amazon  prime,TESCO,".split(",")
    )

    def maybe_null(value):
        return None if rng.random() < 0.12 else value

    def sample_timestamp() -> str:
        start = rng.choice([datetime(2015, 11, 1), datetime(2021, 3, 1)])
        return (start + timedelta(seconds=rng.randrange(130 * 86_400))).isoformat()

    return [
        txn(
            maybe_null(f"{rng.choice('TTTTTTM')}{rng.randrange(num_rows)}"),
            maybe_null(f"C{rng.choice([0, rng.randrange(8), rng.randrange(60)])}"),
            maybe_null(sample_timestamp()),
            maybe_null(
                rng.choice([-1, -1, 0, 1, 1]) * Decimal(rng.randrange(100_000)) / 100
            ),
            maybe_null(rng.choice(["credit", "debit", "other"])),
            maybe_null(rng.choice(descriptions)),
            f"2025-01-{rng.randrange(1, 4):02d}",
        )
        for _ in range(num_rows)
    ]


@contextmanager
def stop_at_commit(
    number: int, raises: type[Exception] = InterruptedError
) -> Iterator[None]:
    """Inject a failure just before the given commit (1-based) and assert that the block raises."""
    original_commit = TableStore.commit
    attempts = count(1)

    def commit_or_raise(store: TableStore, **metadata) -> None:
        if next(attempts) == number:
            raise InterruptedError("stopped by the test")
        original_commit(store, **metadata)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        raises, match="stopped by the test"
    ):
        patch.setattr(TableStore, "commit", commit_or_raise)
        yield


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in get_stage_metrics(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle records its tasks wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in get_stage_metrics(spark, action)
    )


def get_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return [status_store.lastStageAttempt(stage) for stage in stages]


def pairwise_auc(scores, labels) -> float:
    """Compute ROC AUC by comparing every defaulter with every non-defaulter."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    return (
        float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def create_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return create_literal_df(spark, rows, TABLE_SCHEMAS[table_name])


def append_table_file(directory: Path, table_name: str, rows: Iterable[tuple]) -> str:
    """Append the rows to a table as a new Parquet file and return the table's path."""
    table_dir = directory / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), directory / file_name)
    (directory / file_name).rename(table_dir / file_name)
    return str(table_dir)


def write_all_tables(directory: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write every table to a data directory. Tables not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        append_table_file(directory, table_name, tables.get(table_name, []))
    return str(directory)


def run_sql(directory: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in (*TABLE_SCHEMAS, "documents", "pages"):
            path = Path(directory) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result's rows as plain tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results have the same rows in any order, within a float tolerance."""
    columns = [
        result.schema.names
        for result in (actual, expected)
        if hasattr(result, "schema")
    ]
    assert not columns or columns[0] == columns[-1], f"columns differ: {columns}"
    actual_rows, expected_rows = (
        sorted(to_tuples(result), key=_row_sort_key) for result in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(row, expected_row, strict=True)
        is_equal = row == expected_row or all(
            _values_equal(*pair, tolerance) for pair in pairs
        )
        assert is_equal, f"{row} instead of {expected_row}"


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values, then rounded numbers, so float error does not reorder rows."""
    numbers = [cell for cell in row if isinstance(cell, int | float | Decimal)]
    non_numeric = [
        repr(cell) if not isinstance(cell, int | float | Decimal) else ""
        for cell in row
    ]
    return non_numeric, [float(f"{float(number):.7g}") for number in numbers], numbers


def _values_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-2
        )
    return actual == expected
