"""Training jobs. Each publishes a model version with its date, metrics and feature schema."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.models.categories import CategoryModel, learn_categories
from tallyrisk.models.selection import CANDIDATES, Candidate, cross_validate
from tallyrisk.models.training import (
    TrainedModel,
    fit_model,
    load_model,
    load_scalings,
    with_holdout,
)
from tallyrisk.operators.evaluation import classification_metrics
from tallyrisk.operators.features import scoring_features
from tallyrisk.operators.labels import is_valid_label, get_labelled_customers
from tallyrisk.operators.scoring import require_request_fields
from tallyrisk.plans import datasets
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, FEATURES, LABEL_COLUMN, REQUEST_FIELDS
from tallyrisk.session import run_concurrently
from tallyrisk.sources import tables
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.versions import VersionRegistry
from tallyrisk.sources.workspace import materialise

PREDICTIONS = "predictions"
TRIALS = "candidates"
STOCK_WORDS = "stock_words"
TEMPLATES = "templates"

_PREDICTION_COLUMNS = (
    CUSTOMER_ID_COLUMN,
    LABEL_COLUMN,
    "held_out",
    "probability",
    "prediction",
)


def train(
    spark: SparkSession,
    dataset: str,
    models: str,
    family: str,
    dataset_version: str | None = None,
    seed: int = 0,
    settings: Mapping[str, object] | None = None,
) -> TableStore:
    """Fit a model on an unscaled, versioned training set with an 80/20 train/validation split.

    Returns the new version, whose `predictions` table holds a score for every customer.
    """
    source = VersionRegistry(spark, dataset).open(dataset_version)
    df = with_holdout(_read_unscaled_customers(source), seed)
    model = fit_model(df.filter("NOT held_out"), family, FEATURES, seed, settings)
    return _publish_validated(model, df, models, seed=seed, dataset=source.root)


def _read_unscaled_customers(version: TableStore) -> DataFrame:
    """Read the deduplicated customers of a training set that have a consistent label."""
    if "scaling" in version.notes:
        raise ValueError(
            f"{version.root} is standardised, but an unscaled training set is needed"
        )
    df = version.read(datasets.ROWS).filter(is_valid_label())
    quality = version.notes["quality"]
    if quality["row_count"] == quality["customers"]:
        return df
    return materialise(get_labelled_customers(df.drop(LABEL_COLUMN).distinct(), df))


def _publish_validated(
    model: TrainedModel, df: DataFrame, models: str, **metadata
) -> TableStore:
    registry = VersionRegistry(df.sparkSession, models)
    draft = registry.draft()

    def evaluate_holdout() -> dict:
        draft.replace(PREDICTIONS, model.score(df).select(*_PREDICTION_COLUMNS))
        return (
            classification_metrics(draft.read(PREDICTIONS).filter("held_out"))
            .first()
            .asDict()
        )

    model_metadata, metrics = run_concurrently(
        draft.spark, [lambda: model.save(draft), evaluate_holdout]
    )
    registry.publish(draft, metrics=metrics, **model_metadata, **metadata)
    return draft


def fit_logistic(
    spark: SparkSession,
    dataset: str,
    models: str,
    dataset_version: str | None = None,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit L2-regularised logistic regression on a full standardised dataset; return coefficients.

    The saved model includes the dataset's scaling, so it scores unscaled features. Unless both
    classes are present, no model is published and the result is empty.
    """
    source = VersionRegistry(spark, dataset).open(dataset_version)
    if "scaling" not in source.notes:
        raise ValueError(
            f"{source.root} is unscaled, but a standardised training set is needed"
        )
    df = source.read(datasets.ROWS)
    schema = "term string, coefficient double"
    if df.select(LABEL_COLUMN).distinct().count() < 2:
        return tables.create_literal_df(spark, [], schema)
    model = fit_model(
        df, "logistic_regression", settings={"penalty": penalty}, scalings={}
    )
    metrics = classification_metrics(model.score(df)).first().asDict()
    registry = VersionRegistry(spark, models)
    draft = registry.draft()
    model_metadata = replace(model, scalings=load_scalings(source)).save(draft)
    registry.publish(draft, metrics=metrics, dataset=source.root, **model_metadata)
    intercept, weights = model.classifier
    return tables.create_literal_df(
        spark, [("intercept", intercept), *zip(FEATURES, weights)], schema
    )


def tune(
    spark: SparkSession,
    dataset: str,
    models: str,
    dataset_version: str | None = None,
    candidates: Sequence[Candidate] = CANDIDATES,
    folds: int = 3,
    seed: int = 0,
) -> TableStore:
    """Cross-validate the candidates, refit the best on all customers and publish it.

    Returns the new version, whose `candidates` table holds each one's hyperparameters and score.
    """
    source = VersionRegistry(spark, dataset).open(dataset_version)
    df = _read_unscaled_customers(source)
    customer_count = df.count()
    scores = cross_validate(df, candidates, folds, seed)
    best_index = scores.index(max(scores))
    model = fit_model(
        df,
        candidates[best_index].family,
        seed=seed,
        settings=candidates[best_index].settings,
    )
    trials = tables.create_literal_df(
        spark,
        (
            (
                family,
                customer_count,
                json.dumps(settings),
                scores[index],
                index == best_index,
            )
            for index, (family, settings) in enumerate(candidates)
        ),
        "family string, customers bigint, settings string, mean_auc double, selected boolean",
    )
    registry = VersionRegistry(spark, models)
    draft = registry.draft()
    draft.replace(TRIALS, trials)
    metrics = {
        "mean_auc": scores[best_index],
        "folds": folds,
        "customers": customer_count,
    }
    registry.publish(draft, metrics=metrics, dataset=source.root, **model.save(draft))
    return draft


def get_best_per_family(trials: DataFrame) -> DataFrame:
    """Return each model family's candidate count and best candidate from the `candidates` table."""
    best = F.max(F.struct("mean_auc", "selected", "settings"))
    return trials.groupBy("family", "customers").agg(
        F.count("*").cast("int").alias("candidates"),
        best["settings"].alias("best_settings"),
        best["mean_auc"].alias("mean_auc"),
        best["selected"].alias("selected"),
    )


def retrain_serving(
    spark: SparkSession,
    ledger: str,
    labels: str,
    models: str,
    family: str = "random_forest",
    seed: int = 0,
) -> DataFrame:
    """Train and publish a nine-feature serving model, then reload it and score the customers."""
    features = scoring_features(tables.read_ledger(spark, ledger)).filter(
        "avg_amount IS NOT NULL"
    )
    labelled = get_labelled_customers(features, tables.read_labels(spark, labels))
    df = with_holdout(materialise(labelled), seed)
    model = fit_model(df.filter("NOT held_out"), family, REQUEST_FIELDS, seed)
    version = _publish_validated(model, df, models, seed=seed).notes["version"]
    return (
        load_published_model(spark, models, version)
        .score(df)
        .select(*_PREDICTION_COLUMNS)
    )


def load_published_model(
    spark: SparkSession, models: str, version: str | None = None
) -> TrainedModel:
    """Load a published model and validate that its features are the nine request fields, in order."""
    model = load_model(spark, models, version)
    require_request_fields(model.version, model.feature_names)
    return model


def train_categories(
    spark: SparkSession, ledger: str, models: str, purposes: int = 24, seed: int = 0
) -> TableStore:
    """Learn spending categories from transaction descriptions and publish them as a version."""
    model = learn_categories(tables.read_ledger(spark, ledger), purposes, seed=seed)
    registry = VersionRegistry(spark, models)
    draft = registry.draft()
    draft.replace_all({STOCK_WORDS: model.stock_words, TEMPLATES: model.templates})
    registry.publish(draft, purposes=purposes, seed=seed)
    return draft


def load_category_model(
    spark: SparkSession, models: str, version: str | None = None
) -> CategoryModel:
    """Load a published spending category model, defaulting to the current version."""
    store = VersionRegistry(spark, models).open(version)
    return CategoryModel(store.read(STOCK_WORDS), store.read(TEMPLATES))
