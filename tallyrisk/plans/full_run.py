"""Resumable pipeline that runs the audit, preparation, exploration and scoring stages."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.plans import audit, scoring, training_set
from tallyrisk.policy import AuditPolicy
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.tables import create_literal_df, table_path

_log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a pipeline stage fails. Outputs from earlier stages are preserved."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class Inputs:
    """Paths to the pipeline's input tables."""

    ledger_raw: str
    ledger: str
    customer_labels: str
    score_requests: str
    model_versions: str

    @classmethod
    def in_folder(cls, data_dir: str) -> "Inputs":
        """Resolve input paths under `data_dir`, using the field names as table names."""
        return cls(*(table_path(data_dir, name) for name in cls.__dataclass_fields__))


class Stage(NamedTuple):
    """A pipeline stage: its name, its output table and the job that writes its output directory.

    Existing output is reused only if its commit metadata matches `parameters`.
    """

    name: str
    table: str
    job: Callable[[str], TableStore]
    parameters: dict


def run_all(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    policy: AuditPolicy | None,
    model_version: str,
) -> DataFrame:
    """Run the stages in order, each writing to its own subdirectory, and summarise their outputs.

    A stage is complete once it has committed. Reruns in the same directory skip it unless its
    audit policy or model version has changed; new inputs require a new directory. If `policy` is
    None, the audit reuses its previous reference time, falling back to the current time.

    Audit findings never block downstream stages. For monitoring, the run's `attempts` metadata
    records the duration and outcome of each stage attempt.
    """
    run_store = TableStore(spark, output)
    run_store.pin(inputs=asdict(inputs))
    if policy is None:
        audited_at = TableStore(spark, f"{output}/audit").notes.get("now")
        policy = (
            AuditPolicy(datetime.fromisoformat(audited_at))
            if audited_at
            else AuditPolicy()
        )
    results = []
    for stage_no, stage in enumerate(
        _build_stages(spark, inputs, output, policy, model_version), start=1
    ):
        try:
            store = _load_or_run_stage(stage, run_store)
            row_count = store.read(stage.table).count()
        except Exception as exc:
            raise StageFailedError(stage.name, exc) from exc
        results.append((stage_no, stage.name, row_count, store.folders(stage.table)[0]))
    schema = "stage_no int, stage string, output_rows bigint, output_path string"
    return create_literal_df(spark, results, schema)


def _build_stages(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    policy: AuditPolicy,
    model_version: str,
) -> list[Stage]:
    def run_audit(stage_dir: str) -> TableStore:
        return audit.audit(
            spark, inputs.ledger_raw, inputs.customer_labels, stage_dir, policy
        )

    def run_preparation(stage_dir: str) -> TableStore:
        return training_set.prepare(
            spark, inputs.ledger, inputs.customer_labels, stage_dir
        )

    def run_exploration(stage_dir: str) -> TableStore:
        return training_set.explore(spark, f"{output}/prepare", stage_dir)

    def run_scoring(stage_dir: str) -> TableStore:
        model = scoring.load_catalogue_model(
            spark, inputs.model_versions, model_version
        )
        return scoring.score_requests(spark, inputs.score_requests, model, stage_dir)

    return [
        Stage("audit", audit.REPORT, run_audit, audit.get_policy_metadata(policy)),
        Stage("prepare", training_set.TRAINING_SET, run_preparation, {}),
        Stage("explore", training_set.EXPLORATION, run_exploration, {}),
        Stage("score", scoring.SCORES, run_scoring, {"model_version": model_version}),
    ]


def _load_or_run_stage(stage: Stage, run_store: TableStore) -> TableStore:
    """Return the stage's committed output if it is up to date; otherwise run the stage."""
    store = TableStore(run_store.spark, f"{run_store.root}/{stage.name}")
    is_current = store.commits > 0 and stage.parameters.items() <= store.notes.items()
    _log.info(
        "stage %s: %s", stage.name, "already finished" if is_current else "starting"
    )
    if is_current:
        return store
    if store.commits:
        # Exports are overwritten before the commit, so invalidate the old parameters first.
        # Otherwise, output from a failed attempt could be treated as up to date.
        store.commit(**dict.fromkeys(stage.parameters))
    start_time, succeeded = time.monotonic(), False
    try:
        store, succeeded = stage.job(store.root), True
    finally:
        elapsed_seconds = round(time.monotonic() - start_time, 1)
        attempt = {
            "stage": stage.name,
            "seconds": elapsed_seconds,
            "succeeded": succeeded,
        }
        run_store.commit(attempts=[*run_store.notes.get("attempts", []), attempt])
    return store
