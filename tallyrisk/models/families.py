"""Supported classifier families and their default hyperparameters."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.ml import Model
from pyspark.ml import classification as ml
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrisk.models.logistic import Coefficients, fit_logistic
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN
from tallyrisk.sources.store import TableStore
from tallyrisk.sources.workspace import new_run_dir

_ROWS_PER_PARTITION = 250_000
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class MllibClassifier:
    """A fitted MLlib classifier."""

    model: Model

    def with_probability(self, df: DataFrame, inputs: Sequence[Column]) -> DataFrame:
        """Add the `probability` of default, which is null if any input is null."""
        is_complete = F.array_size(F.array_compact("_inputs")) == len(inputs)
        vector = array_to_vector(
            F.when(is_complete, F.col("_inputs")).otherwise(_zeros(len(inputs)))
        )
        vectors_df = df.withColumn("_inputs", _to_double_array(inputs)).withColumn(
            "_vector", vector
        )
        probability = F.when(is_complete, vector_to_array(F.col("_classes"))[1])
        return self.model.transform(vectors_df).select(
            *df.columns, probability.alias("probability")
        )

    def save(self, draft: TableStore) -> dict:
        """Save the model to a draft version and return its relative path as metadata."""
        folder = f"classifier/{draft.new_folder()}"
        self.model.save(f"{draft.root}/{folder}")
        return {"folder": folder}


@dataclass(frozen=True)
class MllibFamily:
    """An MLlib estimator with its model class, default settings and input scaling flag."""

    estimator: type
    model: type
    settings: Mapping[str, object]
    scaled: bool = False

    def fit(
        self,
        df: DataFrame,
        inputs: Sequence[Column],
        seed: int,
        settings: Mapping[str, object],
    ) -> MllibClassifier:
        """Fit a classifier to labelled customers."""
        params = dict(settings)
        if "hiddenLayers" in params:
            params["layers"] = [len(inputs), *params.pop("hiddenLayers"), 2]
        estimator = self.estimator(
            featuresCol="_vector", predictionCol="_class", **params
        )
        train_df = repartition_deterministically(df, CUSTOMER_ID_COLUMN).select(
            array_to_vector(_to_double_array(inputs)).alias("_vector"),
            F.col(LABEL_COLUMN)
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA),
        )
        model = estimator.setProbabilityCol("_classes").setSeed(seed).fit(train_df)
        return MllibClassifier(without_summary(model, df.sparkSession))

    def load(self, version: TableStore, metadata: dict) -> MllibClassifier:
        """Load the classifier from a version using the metadata returned by `save`."""
        return MllibClassifier(self.model.load(f"{version.root}/{metadata['folder']}"))


@dataclass(frozen=True)
class LogisticFamily:
    """Logistic regression, which has interpretable coefficients."""

    settings: Mapping[str, object]
    scaled: bool = True

    def fit(
        self,
        df: DataFrame,
        inputs: Sequence[Column],
        seed: int,
        settings: Mapping[str, object],
    ) -> Coefficients:
        """Fit a classifier to labelled customers. The minimum is unique, so the seed is unused."""
        return fit_logistic(df, inputs, **settings)

    def load(self, version: TableStore, metadata: dict) -> Coefficients:
        """Rebuild the classifier from the metadata returned by `save`."""
        return Coefficients(**metadata)


FAMILIES = {
    "logistic_regression": LogisticFamily({"penalty": 0.01}),
    "random_forest": MllibFamily(
        ml.RandomForestClassifier,
        ml.RandomForestClassificationModel,
        {"numTrees": 60, "maxDepth": 6, "minInstancesPerNode": 10},
    ),
    "boosted_trees": MllibFamily(
        ml.GBTClassifier,
        ml.GBTClassificationModel,
        {"maxIter": 20, "maxDepth": 3, "stepSize": 0.15, "minInstancesPerNode": 20},
    ),
    "neural_network": MllibFamily(
        ml.MultilayerPerceptronClassifier,
        ml.MultilayerPerceptronClassificationModel,
        {"hiddenLayers": (6,), "maxIter": 40},
        scaled=True,
    ),
}


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by a unique key, deriving the partition count from the row count only.

    MLlib samples per partition, so this is required for the same data and seed to produce the same
    model on any cluster. Small datasets get few partitions to limit task overhead per iteration.
    """
    row_count = df.count()
    num_partitions = max(
        1, min(row_count // 10_000, 8), math.ceil(row_count / _ROWS_PER_PARTITION)
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def without_summary(model: Model, spark: SparkSession) -> Model:
    """Drop MLlib's training summary.

    The summary references the session, which would be sent with every scoring task, and which
    Spark 4.1 cannot serialise once any job has used an `Observation`. The setter is not public, so
    this falls back to a slower save and reload on Spark versions that lack it.
    """
    if not getattr(model, "hasSummary", False):
        return model
    try:
        model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    except (AttributeError, Py4JError):
        path = new_run_dir(spark, "model")
        model.save(path)
        return type(model).load(path)
    return model


def _to_double_array(inputs: Sequence[Column]) -> Column:
    return F.array(*inputs).cast("array<double>")


def _zeros(length: int) -> Column:
    return F.array_repeat(F.lit(0.0), length)
