"""Run a job or a predefined query. Each command's options map to its function's parameters."""

import argparse
import inspect
import json
import logging
import shlex
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyrisk.models.external import ExternalModel
from tallyrisk.models.families import FAMILIES
from tallyrisk.operators.features import customer_features
from tallyrisk.operators.labels import get_labelled_customers
from tallyrisk.operators.repair import DESCRIPTION_STRATEGIES, TIME_STRATEGIES
from tallyrisk.plans import (
    audit,
    datasets,
    file_audit,
    full_run,
    ingest,
    modelling,
    refresh,
    scoring,
    training_set,
    upserts,
)
from tallyrisk.policy import AuditPolicy
from tallyrisk.queries import SERVING_VERSION
from tallyrisk.queries.catalogue import QUERIES
from tallyrisk.session import create_session
from tallyrisk.sources import tables
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.versions import VersionRegistry
from tallyrisk.streaming.jobs import STREAMS, StreamSettings

_CONVERTERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}
_OPTION_HELP = {
    "ledger": "transactions, as Parquet or as a path ending in .csv",
    "labels": "default labels, as Parquet or as a path ending in .csv",
    "requests": "scoring requests, as Parquet or as a path ending in .jsonl",
    "data": "a folder that holds the tables as <name>.parquet",
    "output": "the job's own folder; it is created if need be",
    "prepared": "the output folder of `prepare`",
    "dataset": "for training, a folder of versions; for ingest, 'transactions' or 'labels'",
    "models": "a folder of model versions",
    "now": "the time against which dates are audited, like 2025-06-01T00:00:00",
    "times": f"one of {', '.join(TIME_STRATEGIES)}",
    "descriptions": f"one of {', '.join(DESCRIPTION_STRATEGIES)}",
    "family": f"one of {', '.join(FAMILIES)}",
    "job": f"one of {', '.join(STREAMS)}",
    "interval": "like '1 minute', to keep running and pick up new files",
    "files_per_batch": "the most input files to take in at a time",
    "max_lateness": "like '30 days', to bound the state by ignoring rows that come later",
    "salts": "over how many tasks the job `outcomes` spreads one customer's calls",
    "name": f"one of {', '.join(sorted(QUERIES))}",
    "parameters": "the query's own parameters, like 'top=20' or 'output=/runs/7 seed=1'",
}
_ROWS_SHOWN = 30


def _build_audit_policy(now: datetime | None) -> AuditPolicy:
    return AuditPolicy(now) if now else AuditPolicy()


def _load_scorer(
    spark: SparkSession, model: str, version: str | None
) -> scoring.Scorer:
    """Load a scorer from a coefficient table, an artifact file or a versioned model directory."""
    if model.rstrip("/").endswith(".parquet"):
        return scoring.load_catalogue_model(spark, model, version or SERVING_VERSION)
    if ExternalModel.recognises(model):
        return ExternalModel.load(spark, model)
    return modelling.load_published_model(spark, model, version)


def _resolve_choice(kind: str, name: str, choices: dict[str, Callable]) -> Callable:
    if name not in choices:
        raise LookupError(
            f"there is no {kind} {name!r}; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]


def _audit(
    spark: SparkSession,
    ledger: str,
    labels: str,
    output: str,
    now: datetime | None = None,
) -> DataFrame:
    """Profile, preview and summarise transactions and labels, and report their quality issues."""
    return file_audit.audit_files(
        spark, ledger, labels, output, _build_audit_policy(now)
    ).read(audit.REPORT)


def _prepare_audited(
    spark: SparkSession,
    ledger: str,
    labels: str,
    output: str,
    now: datetime | None = None,
) -> TableStore:
    """Build a training set from raw rows, quarantining those that fail validation."""
    return training_set.prepare_audited(
        spark, ledger, labels, output, _build_audit_policy(now)
    )


def _score(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    version: str | None = None,
) -> TableStore:
    """Score requests. MODEL is a coefficient table, an artifact or a versioned model directory."""
    return scoring.score_requests(
        spark, requests, _load_scorer(spark, model, version), output
    )


def _score_customers(
    spark: SparkSession,
    ledger: str,
    model: str,
    output: str,
    version: str | None = None,
) -> TableStore:
    """Score every customer in a ledger. MODEL accepts the same formats as in `score`."""
    return scoring.score_customers(
        spark, ledger, _load_scorer(spark, model, version), output
    )


def _run(
    spark: SparkSession,
    data: str,
    output: str,
    version: str = SERVING_VERSION,
    now: datetime | None = None,
) -> DataFrame:
    """Run the audit, prepare, explore and score stages. A rerun skips completed stages."""
    policy = AuditPolicy(now) if now else None
    return full_run.run_all(
        spark, full_run.Inputs.in_folder(data), output, policy, version
    )


def _publish_inputs(
    spark: SparkSession, ledger: str, labels: str, output: str
) -> tuple[str, str]:
    """Publish unscaled and standardised features of labelled customers for model training."""
    features_df = customer_features(tables.read_ledger(spark, ledger))
    labelled_df = get_labelled_customers(features_df, tables.read_labels(spark, labels))
    return datasets.publish_model_inputs(labelled_df, output)


def _rollback(spark: SparkSession, root: str, version: str) -> str:
    """Roll back a dataset or model to an earlier version."""
    VersionRegistry(spark, root).roll_back(version)
    return version


def _stream(
    spark: SparkSession,
    job: str,
    data: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
    max_lateness: str | None = None,
    salts: int | None = None,
    version: str = SERVING_VERSION,
    now: datetime | None = None,
) -> None:
    """Run a stream over the available input, or indefinitely with an INTERVAL like "1 minute"."""
    settings = StreamSettings(
        spark,
        data,
        output,
        version,
        _build_audit_policy(now),
        interval,
        files_per_batch,
        max_lateness,
        salts,
    )
    _resolve_choice("stream", job, STREAMS)(settings).awaitTermination()


def _query(
    spark: SparkSession,
    name: str,
    data: str,
    save: str | None = None,
    parameters: str = "",
) -> DataFrame:
    """Run a predefined query on a data directory. SAVE is a new Parquet path for the full result."""
    query = _resolve_choice("query", name, QUERIES)
    kwargs = {}
    converters = {
        param.name: _CONVERTERS[param.annotation]
        for param in _get_cli_parameters(query)[1:]
    }
    for assignment in shlex.split(parameters):
        key, _, raw_value = assignment.partition("=")
        kwargs[key] = _resolve_choice("parameter", key, converters)(raw_value)
    result_df = query(spark, data, **kwargs)
    if save:
        result_df.write.parquet(save)
    return spark.read.parquet(save) if save else result_df


def _show(
    spark: SparkSession, output: str, table: str | None = None
) -> DataFrame | TableStore:
    """Describe a job's output directory, or show the first rows of one of its tables."""
    store = TableStore(spark, output)
    return store.read(table) if table else store


COMMANDS: dict[str, Callable] = {
    "audit": _audit,
    "repair": audit.repair,
    "prepare": training_set.prepare,
    "prepare-audited": _prepare_audited,
    "inspect": training_set.inspect_export,
    "explore": training_set.explore,
    "score": _score,
    "score-customers": _score_customers,
    "run": _run,
    "ingest": ingest.ingest,
    "ingest-evolving": ingest.evolve,
    "merge-ledger": upserts.merge_ledger,
    "merge-labels": upserts.merge_labels,
    "history": upserts.record_history,
    "ledger-as-of": upserts.ledger_as_of,
    "refresh-init": refresh.initialise,
    "refresh": refresh.refresh,
    "backfill": datasets.backfill,
    "publish-quarters": datasets.publish_quarters,
    "publish-inputs": _publish_inputs,
    "roll-back": _rollback,
    "train": modelling.train,
    "train-logistic": modelling.fit_logistic,
    "train-serving": modelling.retrain_serving,
    "train-categories": modelling.train_categories,
    "tune": modelling.tune,
    "stream": _stream,
    "query": _query,
    "show": _show,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per `COMMANDS` entry and an option per CLI parameter."""
    parser = argparse.ArgumentParser(prog="tallyrisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in COMMANDS.items():
        docstring = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for param in _get_cli_parameters(func):
            required = param.default is param.empty
            default_help = (
                ""
                if required or param.default in (None, "")
                else " (default: %(default)s)"
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=_CONVERTERS[param.annotation],
                required=required,
                default=param.default,
                help=_OPTION_HELP.get(param.name, "") + default_help,
            )
    return parser


def _get_cli_parameters(func: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters whose types can be parsed from command-line strings."""
    parameters = inspect.signature(func).parameters.values()
    return [param for param in parameters if param.annotation in _CONVERTERS]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyrisk").setLevel(logging.INFO)
    command = options.pop("command")
    try:
        result = COMMANDS[command](create_session(), **options)
        if isinstance(result, DataFrame):
            result.show(_ROWS_SHOWN, truncate=120)
        elif result is not None:
            print(
                json.dumps(
                    result.describe() if isinstance(result, TableStore) else result,
                    indent=2,
                )
            )
    except (
        full_run.StageFailedError,
        LookupError,
        ValueError,
        OSError,
        PySparkException,
    ) as error:
        print(f"tallyrisk {command}: {error}", file=sys.stderr)
        return 1
    return 0
