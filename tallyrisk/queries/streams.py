"""Entry points that run each streaming job until all available input is processed.

Rerun with the same `output` to process only the files that arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.plans.upserts import LedgerTable
from tallyrisk.policy import AuditPolicy
from tallyrisk.queries import AUDIT_TIME, SERVING_VERSION
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.workspace import new_run_dir
from tallyrisk.streaming.features import read_features
from tallyrisk.streaming.ingest import COUNTS_TABLE
from tallyrisk.streaming.jobs import STREAMS, StreamSettings
from tallyrisk.streaming.scoring import read_scores
from tallyrisk.streaming.service import read_health, read_outcomes


def stream_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = SERVING_VERSION,
) -> DataFrame:
    """Score each incoming request exactly once."""
    return read_scores(
        spark, _run_stream_to_completion("scores", spark, data_dir, output, version)
    )


def stream_customer_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the eleven customer features incrementally from new ledger files."""
    return read_features(
        spark, _run_stream_to_completion("features", spark, data_dir, output)
    )


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest files as they land and return daily counts of loaded and quarantined records."""
    return TableStore(
        spark, _run_stream_to_completion("files", spark, data_dir, output)
    ).read(COUNTS_TABLE)


def stream_ledger_upserts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a stream of new and corrected transactions into the ledger table."""
    store = TableStore(
        spark, _run_stream_to_completion("upserts", spark, data_dir, output)
    )
    return LedgerTable(store).read().drop("txn_date")


def stream_quality_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run data quality checks on incoming raw transactions and count violations per delivery."""
    return TableStore(
        spark, _run_stream_to_completion("quality", spark, data_dir, output)
    ).read(COUNTS_TABLE)


def stream_service_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor errors and slow calls over sliding one-hour windows."""
    return read_health(
        spark, _run_stream_to_completion("health", spark, data_dir, output)
    )


def stream_prediction_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Join predictions to the labels that arrive in the following 90 days."""
    return read_outcomes(
        spark,
        _run_stream_to_completion("outcomes", spark, data_dir, output, salts=salts),
    )


def _run_stream_to_completion(
    job: str,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    version: str = SERVING_VERSION,
    salts: int | None = None,
) -> str:
    """Run the named stream over all available files and return its output directory."""
    output = output or new_run_dir(spark, f"stream-{job}")
    policy = AuditPolicy(AUDIT_TIME)
    settings = StreamSettings(spark, data_dir, output, version, policy, salts=salts)
    STREAMS[job](settings).awaitTermination()
    return output
