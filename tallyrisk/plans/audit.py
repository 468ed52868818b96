"""Jobs for auditing input data quality and repairing a ledger."""

import logging
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyrisk.operators.audit import Findings, find_issues, quality_report
from tallyrisk.operators.frames import alias_columns
from tallyrisk.operators.repair import repair_ledger
from tallyrisk.policy import AuditPolicy
from tallyrisk.sources import tables
from tallyrisk.sources.store import TableStore

REPORT = "report"
REPAIRED = "repaired_ledger"

_log = logging.getLogger(__name__)


def audit(
    spark: SparkSession, raw_ledger: str, labels: str, output: str, policy: AuditPolicy
) -> TableStore:
    """Write the findings for each data quality issue and a report based on the written tables."""
    store = TableStore(spark, output)
    raw_df = tables.read_raw_ledger(spark, raw_ledger, store.set_aside)
    write_issues(
        store, raw_df, tables.read_raw_labels(spark, labels, store.set_aside), policy
    )
    store.commit(**get_policy_metadata(policy))
    return store


def write_issues(
    store: TableStore,
    raw_df: DataFrame,
    labels: DataFrame,
    policy: AuditPolicy,
    labels_as_text: bool = False,
) -> None:
    """Write the `Findings` tables and their `quality_report` to the store."""
    store.replace_all(find_issues(raw_df, labels, policy)._asdict())
    stored_findings = Findings(*map(store.read, Findings._fields))
    store.replace(REPORT, quality_report(stored_findings, policy, labels_as_text))


def get_policy_metadata(policy: AuditPolicy) -> dict:
    """Serialise the audit policy for the commit metadata."""
    settings = asdict(policy).items()
    return {
        name: v.isoformat() if isinstance(v, datetime) else v for name, v in settings
    }


def repair(
    spark: SparkSession,
    ledger: str,
    output: str,
    times: str = "neighbours",
    descriptions: str = "by_type",
) -> TableStore:
    """Write the repaired ledger, with counts of dropped rows and imputed values as metadata."""
    store = TableStore(spark, output)
    input_observation = Observation()
    output_observation = Observation()
    source_df = tables.read_ledger(spark, ledger, store.set_aside)
    metric_exprs = alias_columns(
        kept_rows=F.count("*"),
        times_filled=F.count_if("time_filled"),
        types_filled=F.count_if("type_filled"),
        descriptions_filled=F.count_if("description_filled"),
    )
    repaired_df = repair_ledger(source_df, times, descriptions, input_observation)
    store.replace(REPAIRED, repaired_df.observe(output_observation, *metric_exprs))
    store.commit(
        dropped_rows=input_observation.get["rows"]
        - output_observation.get["kept_rows"],
        **output_observation.get
    )
    _log.info("repaired the ledger: %s", store.notes)
    return store
