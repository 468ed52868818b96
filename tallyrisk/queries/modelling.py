"""Queries for training default risk models from the ledger and labels."""

from pyspark.sql import DataFrame, SparkSession

from tallyrisk.models.categories import purpose_signals
from tallyrisk.models.selection import permutation_importance
from tallyrisk.models.training import fit_model, with_holdout
from tallyrisk.operators.features import customer_features
from tallyrisk.operators.labels import get_labelled_customers
from tallyrisk.plans import datasets, modelling
from tallyrisk.sources.tables import read_table, read_tables, table_paths
from tallyrisk.sources.workspace import materialise, new_run_dir


def regression_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish standardised and unscaled training sets, and return the standardised one."""
    output = output or new_run_dir(spark, "inputs")
    datasets.publish_model_inputs(_build_labelled_features(spark, data_dir), output)
    return datasets.read_version(spark, f"{output}/{datasets.REGRESSION_SET}")


def fit_logistic_regression(
    spark: SparkSession, data_dir: str, output: str | None = None, penalty: float = 0.01
) -> DataFrame:
    """Fit a logistic regression on the standardised training set, and return its coefficients."""
    output = output or new_run_dir(spark, "training")
    datasets.publish_model_inputs(_build_labelled_features(spark, data_dir), output)
    dataset_dir = f"{output}/{datasets.REGRESSION_SET}"
    return modelling.fit_logistic(
        spark, dataset_dir, f"{output}/models", penalty=penalty
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Train, validate and publish a random forest, and score the labelled customers."""
    return _train(spark, data_dir, output, "random_forest", seed)


def train_boosted_trees(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Train, validate and publish gradient-boosted trees, and score the labelled customers."""
    return _train(spark, data_dir, output, "boosted_trees", seed)


def train_neural_network(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Train, validate and publish a small neural network, and score the labelled customers."""
    return _train(spark, data_dir, output, "neural_network", seed)


def tune_default_model(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Cross-validate forests and boosted trees, publish the best, and compare model families."""
    version = modelling.tune(
        spark, *_prepare_training_paths(spark, data_dir, output), seed=seed
    )
    return modelling.get_best_per_family(version.read(modelling.TRIALS))


def retrain_serving_model(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Retrain and publish the nine-feature serving model, and score the labelled customers."""
    input_paths = table_paths(data_dir, "ledger", "customer_labels")
    models_dir = f"{output or new_run_dir(spark, 'serving')}/models"
    return modelling.retrain_serving(spark, *input_paths, models_dir, seed=seed)


def feature_importance(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Rank features by permutation importance, using a random forest's holdout ROC AUC."""
    split_df = with_holdout(
        materialise(_build_labelled_features(spark, data_dir)), seed
    )
    model = fit_model(split_df.filter("NOT held_out"), "random_forest", seed=seed)
    return permutation_importance(model, split_df.filter("held_out"), seed)


def learn_spending_categories(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Learn payment types, merchant categories and purposes, and tag every transaction."""
    models_dir = f"{output or new_run_dir(spark, 'categories')}/models"
    modelling.train_categories(
        spark, *table_paths(data_dir, "ledger"), models_dir, seed=seed
    )
    ledger = read_table(spark, data_dir, "ledger").drop(
        "txn_timestamp", "txn_type", "landed_on"
    )
    return modelling.load_category_model(spark, models_dir).categorise(ledger)


def spending_purpose_signals(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Aggregate income and spending by customer and predicted purpose as candidate features."""
    return purpose_signals(learn_spending_categories(spark, data_dir, output, seed))


def _build_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger, labels = read_tables(spark, data_dir, "ledger", "customer_labels")
    return get_labelled_customers(customer_features(ledger), labels)


def _prepare_training_paths(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[str, str]:
    """Publish the unscaled training set, and return the dataset and model directories."""
    output = output or new_run_dir(spark, "training")
    dataset_dir = f"{output}/{datasets.TREE_SET}"
    datasets.publish(_build_labelled_features(spark, data_dir), dataset_dir)
    return dataset_dir, f"{output}/models"


def _train(
    spark: SparkSession, data_dir: str, output: str | None, family: str, seed: int
) -> DataFrame:
    dataset_dir, models_dir = _prepare_training_paths(spark, data_dir, output)
    return modelling.train(spark, dataset_dir, models_dir, family, seed=seed).read(
        modelling.PREDICTIONS
    )
