"""Training, saving and loading of versioned default-risk models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.models.families import FAMILIES, MllibClassifier
from tallyrisk.models.logistic import Coefficients
from tallyrisk.operators.preprocessing import ScalingParams, fit_standard_scaling
from tallyrisk.operators.scoring import with_prediction
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, FEATURES, NUMERIC_FEATURES
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.versions import VersionRegistry

# For tree models, fill null ratios with a sentinel below the valid range so a split can isolate them.
TREE_FILLS = {
    "avg_amount": ScalingParams(fill=0.0),
    "debit_to_credit_ratio": ScalingParams(fill=-1.0),
    "days_since_last_credit": ScalingParams(fill=-1.0),
    "income_stability_ratio": ScalingParams(fill=-1.0),
}


@dataclass(frozen=True)
class TrainedModel:
    """A fitted classifier and its preprocessing parameters."""

    family: str
    settings: Mapping[str, object]
    feature_names: tuple[str, ...]
    scalings: Mapping[str, ScalingParams]
    classifier: MllibClassifier | Coefficients
    version: str = "unpublished"

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction`; both are null if a null input has no fill value."""
        inputs = _inputs(self.feature_names, self.scalings)
        return with_prediction(self.classifier.with_probability(df, inputs))

    def save(self, draft: TableStore) -> dict:
        """Save the classifier to a draft version and return the metadata needed to load it."""
        return {
            "family": self.family,
            "settings": dict(self.settings),
            "feature_schema": list(self.feature_names),
            "scaling": {
                name: scaling._asdict() for name, scaling in self.scalings.items()
            },
            "classifier": self.classifier.save(draft),
        }


def assign_fold(num_folds: int, seed: int) -> Column:
    """Assign each customer a deterministic fold by hashing the customer id and seed."""
    return F.pmod(F.xxhash64(CUSTOMER_ID_COLUMN, F.lit(seed)), num_folds)


def with_holdout(df: DataFrame, seed: int) -> DataFrame:
    """Flag a random sample of about 20% of customers as `held_out`."""
    return df.withColumn("held_out", assign_fold(5, seed) == 0)


def fit_model(
    train_df: DataFrame,
    family: str,
    feature_names: Sequence[str] = FEATURES,
    seed: int = 0,
    settings: Mapping[str, object] | None = None,
    scalings: Mapping[str, ScalingParams] | None = None,
) -> TrainedModel:
    """Fit a model to labelled customers. Unless given, fills and scales come from these rows."""
    if family not in FAMILIES:
        raise ValueError(f"choose a model family from {list(FAMILIES)}")
    if train_df.isEmpty():
        raise ValueError("there are no labelled customers to learn from")
    if scalings is None and FAMILIES[family].scaled:
        scalings = fit_standard_scaling(
            train_df, [n for n in feature_names if n in NUMERIC_FEATURES]
        )
    elif scalings is None:
        scalings = {
            name: TREE_FILLS[name] for name in feature_names if name in TREE_FILLS
        }
    settings = {**FAMILIES[family].settings, **(settings or {})}
    classifier = FAMILIES[family].fit(
        train_df, _inputs(feature_names, scalings), seed, settings
    )
    return TrainedModel(family, settings, tuple(feature_names), scalings, classifier)


def load_model(
    spark: SparkSession, root: str, version: str | None = None
) -> TrainedModel:
    """Load a model version from `root`, defaulting to the current version."""
    store = VersionRegistry(spark, root).open(version)
    metadata = store.notes
    return TrainedModel(
        metadata["family"],
        metadata["settings"],
        tuple(metadata["feature_schema"]),
        load_scalings(store),
        FAMILIES[metadata["family"]].load(store, metadata["classifier"]),
        metadata["version"],
    )


def load_scalings(store: TableStore) -> dict[str, ScalingParams]:
    """Load fill and scaling parameters from the metadata of a model or standardised dataset."""
    return {
        name: ScalingParams(**scaling)
        for name, scaling in store.notes["scaling"].items()
    }


def _inputs(
    feature_names: Sequence[str], scalings: Mapping[str, ScalingParams]
) -> list[Column]:
    return [
        scalings[n].apply(F.col(n)) if n in scalings else F.col(n)
        for n in feature_names
    ]
