"""Registry of streaming jobs and their source tables in a data directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyrisk.plans.scoring import load_catalogue_model
from tallyrisk.policy import AuditPolicy
from tallyrisk.sources.tables import read_table, stream_parquet, table_path
from tallyrisk.streaming import features, ingest, scoring, service


@dataclass(frozen=True)
class StreamSettings:
    """Source, sink, trigger and state settings for a streaming job."""

    spark: SparkSession
    data_dir: str
    output: str
    model_version: str
    audit: AuditPolicy
    interval: str | None = None
    files_per_batch: int | None = None
    max_lateness: str | None = None
    salts: int | None = None

    def arrivals(self, table: str) -> DataFrame:
        """Read a table in the data directory as a file stream."""
        path = table_path(self.data_dir, table)
        return stream_parquet(self.spark, path, table, self.files_per_batch)


def _start_scoring_job(job: StreamSettings) -> StreamingQuery:
    catalogue_path = table_path(job.data_dir, "model_versions")
    model = load_catalogue_model(job.spark, catalogue_path, job.model_version)
    requests = job.arrivals("score_requests")
    return scoring.start_scoring(
        requests, model, job.output, job.interval, job.max_lateness
    )


def _start_features_job(job: StreamSettings) -> StreamingQuery:
    return features.start_features(job.arrivals("ledger"), job.output, job.interval)


def _start_file_ingest_job(job: StreamSettings) -> StreamingQuery:
    return ingest.start_file_ingest(
        job.arrivals("landed_files"), job.output, job.interval
    )


def _start_upsert_job(job: StreamSettings) -> StreamingQuery:
    ledger = read_table(job.spark, job.data_dir, "ledger")
    return ingest.start_upserts(
        ledger, job.arrivals("ledger_updates"), job.output, job.interval
    )


def _start_quality_job(job: StreamSettings) -> StreamingQuery:
    raw_ledger = job.arrivals("ledger_raw")
    return ingest.start_quality_checks(raw_ledger, job.output, job.audit, job.interval)


def _start_health_job(job: StreamSettings) -> StreamingQuery:
    request_log = job.arrivals("request_log")
    return service.start_health_monitoring(
        request_log, job.output, job.interval, job.max_lateness
    )


def _start_outcome_matching_job(job: StreamSettings) -> StreamingQuery:
    request_log = job.arrivals("request_log")
    label_updates = job.arrivals("label_updates")
    return service.start_outcome_matching(
        request_log,
        label_updates,
        job.output,
        job.interval,
        job.max_lateness,
        salts=job.salts,
    )


STREAMS: dict[str, Callable[[StreamSettings], StreamingQuery]] = {
    "scores": _start_scoring_job,
    "features": _start_features_job,
    "files": _start_file_ingest_job,
    "upserts": _start_upsert_job,
    "quality": _start_quality_job,
    "health": _start_health_job,
    "outcomes": _start_outcome_matching_job,
}
