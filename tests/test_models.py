"""Tests for trained models: holdout performance, reproducibility and versioned artifacts."""

import random
import string
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyrisk.models import selection
from tallyrisk.models.categories import learn_categories, purpose_signals
from tallyrisk.models.logistic import fit_logistic
from tallyrisk.models.training import fit_model, load_model, with_holdout
from tallyrisk.operators.features import customer_features
from tallyrisk.operators.labels import get_labelled_customers
from tallyrisk.operators.scoring import ModelError
from tallyrisk.plans import datasets, modelling
from tallyrisk.queries import features_sql, modelling_sql
from tallyrisk.queries import modelling as queries
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, FEATURES, LABEL_COLUMN, REQUEST_FIELDS
from tallyrisk.sources.tables import create_literal_df, read_tables
from tallyrisk.sources.versions import VersionRegistry
from tests.support import (
    assert_same_rows,
    data_dir,
    create_df,
    pairwise_auc,
    run_sql,
    to_tuples,
    txn,
)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    ledger_df, labels_df = read_tables(
        spark, data_dir("sf0.1"), "ledger", "customer_labels"
    )
    root = str(tmp_path_factory.mktemp("dataset"))
    datasets.publish(
        get_labelled_customers(customer_features(ledger_df), labels_df), root
    )
    return root


def best_single_feature_auc(pdf: pd.DataFrame, features=FEATURES) -> float:
    aucs = [
        pairwise_auc(pdf[name].fillna(pdf[name].median()), pdf[LABEL_COLUMN])
        for name in features
    ]
    return max(max(aucs), 1 - min(aucs))


@pytest.mark.parametrize(
    "family",
    ["random_forest", "boosted_trees", "neural_network", "logistic_regression"],
)
def test_model_beats_single_feature_baseline_and_reloads_unchanged(
    spark, dataset, tmp_path, family
):
    version = modelling.train(spark, dataset, str(tmp_path), family)
    df = datasets.read_version(spark, dataset)
    predictions_df = version.read(modelling.PREDICTIONS)
    scored_pdf = df.toPandas().merge(predictions_df.drop(LABEL_COLUMN).toPandas())
    holdout_pdf = scored_pdf[scored_pdf.held_out]

    assert len(scored_pdf) == df.count() and scored_pdf.probability.between(0, 1).all()
    assert 0.15 < scored_pdf.held_out.mean() < 0.25
    auc = pairwise_auc(holdout_pdf.probability, holdout_pdf[LABEL_COLUMN])
    assert auc > best_single_feature_auc(holdout_pdf)
    assert version.notes["metrics"]["roc_auc"] == pytest.approx(auc)
    assert (
        version.notes["feature_schema"] == list(FEATURES)
        and version.notes["created_at"]
    )
    rescored_df = load_model(spark, str(tmp_path), "v1.0").score(df)
    assert_same_rows(
        *(
            scores_df.select(CUSTOMER_ID_COLUMN, "probability")
            for scores_df in (rescored_df, predictions_df)
        )
    )
    with pytest.raises(ModelError):
        modelling.load_published_model(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("family", "settings"),
    [("random_forest", {"numTrees": 5}), ("boosted_trees", {"maxIter": 3})],
)
def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, dataset, tmp_path, family, settings
):
    flipped_label = F.when(F.col("held_out"), 1 - F.col(LABEL_COLUMN)).otherwise(
        F.col(LABEL_COLUMN)
    )
    flipped_df = with_holdout(datasets.read_version(spark, dataset), seed=0).withColumn(
        LABEL_COLUMN, flipped_label
    )
    datasets.publish(
        flipped_df.drop("held_out").repartition(5), str(tmp_path / "flipped")
    )
    original_scores_df, flipped_scores_df = (
        modelling.train(
            spark, root, str(tmp_path / "models"), family, settings=settings
        )
        .read(modelling.PREDICTIONS)
        .select(CUSTOMER_ID_COLUMN, "probability")
        for root in (dataset, str(tmp_path / "flipped"))
    )
    assert sorted(to_tuples(original_scores_df)) == sorted(to_tuples(flipped_scores_df))


def test_logistic_fit_converges_and_scores_unscaled_features(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    coefficients = dict(
        to_tuples(queries.fit_logistic_regression(spark, input_dir, str(tmp_path)))
    )
    training_pdf = run_sql(input_dir, modelling_sql.REGRESSION_TRAINING_SET).to_pandas()
    features = training_pdf[list(FEATURES)].to_numpy()
    weights = np.array([coefficients[name] for name in FEATURES])
    probability = 1 / (1 + np.exp(-coefficients["intercept"] - features @ weights))
    residuals = probability - training_pdf[LABEL_COLUMN].to_numpy()
    assert abs(residuals.mean()) < 1e-10
    assert (
        np.abs(features.T @ residuals / len(training_pdf) + 0.01 * weights).max()
        < 1e-10
    )

    unscaled_df = datasets.read_version(spark, str(tmp_path / datasets.TREE_SET))
    scored_df = load_model(spark, str(tmp_path / "models")).score(unscaled_df)
    assert_same_rows(
        scored_df.select(CUSTOMER_ID_COLUMN, "probability"),
        zip(training_pdf[CUSTOMER_ID_COLUMN], probability),
    )


def test_logistic_fit_handles_separable_and_constant_features(spark):
    rows = [(x, 1.0, int(x > 0)) for x in (-300.0, -2.0, -1.0, -0.5, 1.0, 50.0)]
    df = create_literal_df(
        spark, rows, f"x double, constant double, {LABEL_COLUMN} int"
    )
    model = fit_logistic(df, [F.col("x"), F.col("constant")], penalty=0.01)
    assert model.weights[0] > 1 and model.weights[1] == 0


def test_random_forest_trains_on_single_class(spark, dataset):
    df = datasets.read_version(spark, dataset).where(F.col(LABEL_COLUMN) == 0)
    model = fit_model(df, "random_forest", settings={"numTrees": 2})
    assert to_tuples(model.score(df).select("probability").distinct()) == [(0.0,)]


def test_training_deduplicates_customers_and_drops_conflicting_labels(
    spark, dataset, tmp_path
):
    clean_df = datasets.read_version(spark, dataset)
    conflicting_df = clean_df.withColumn(
        CUSTOMER_ID_COLUMN, F.concat(CUSTOMER_ID_COLUMN, F.lit("?"))
    )
    labels = F.explode(F.lit([0, 1, 2, None]))
    input_df = clean_df.union(clean_df).union(
        conflicting_df.withColumn(LABEL_COLUMN, labels)
    )
    datasets.publish(input_df, str(tmp_path / "set"))
    version = modelling.train(
        spark, str(tmp_path / "set"), str(tmp_path / "models"), "logistic_regression"
    )
    scored_df = version.read(modelling.PREDICTIONS)
    assert_same_rows(
        scored_df.select(CUSTOMER_ID_COLUMN, LABEL_COLUMN),
        clean_df.select(CUSTOMER_ID_COLUMN, LABEL_COLUMN),
    )


def test_training_rejects_dataset_with_wrong_scaling(spark, dataset, tmp_path):
    datasets.publish_model_inputs(datasets.read_version(spark, dataset), str(tmp_path))
    models_dir = str(tmp_path / "models")
    with pytest.raises(ValueError, match="is standardised"):
        modelling.train(
            spark, str(tmp_path / datasets.REGRESSION_SET), models_dir, "random_forest"
        )
    with pytest.raises(ValueError, match="is unscaled"):
        modelling.fit_logistic(spark, str(tmp_path / datasets.TREE_SET), models_dir)


def test_tuning_publishes_best_candidate(spark, dataset, tmp_path):
    version = modelling.tune(spark, dataset, str(tmp_path))
    trials_df = version.read(modelling.TRIALS)
    best_per_family = (
        modelling.get_best_per_family(trials_df).orderBy(F.desc("mean_auc")).collect()
    )
    assert trials_df.count() == len(selection.CANDIDATES)
    assert [(row.candidates, row.selected) for row in best_per_family] == [
        (2, True),
        (2, False),
    ]
    customers_pdf = datasets.read_version(spark, dataset).toPandas()
    assert best_per_family[0].mean_auc > best_single_feature_auc(customers_pdf)
    assert load_model(spark, str(tmp_path)).family == best_per_family[0].family


def test_retraining_adds_serving_version_and_retains_previous_version(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    models_dir = str(tmp_path / "models")
    queries.retrain_serving_model(spark, data_dir("sf0.001"), str(tmp_path))
    scored_pdf = queries.retrain_serving_model(
        spark, input_dir, str(tmp_path)
    ).toPandas()
    features_pdf = run_sql(input_dir, features_sql.SCORING_FEATURES).to_pandas()
    holdout_pdf = scored_pdf[scored_pdf.held_out].merge(features_pdf)
    auc = pairwise_auc(holdout_pdf.probability, holdout_pdf[LABEL_COLUMN])
    assert auc >= best_single_feature_auc(holdout_pdf, REQUEST_FIELDS) - 0.03

    VersionRegistry(spark, models_dir).roll_back("v1.0")
    model = modelling.load_published_model(spark, models_dir)
    schema = ", ".join(f"{name} double" for name in REQUEST_FIELDS)
    requests_df = create_literal_df(spark, [(1.0,) * 9, (None, *(1.0,) * 8)], schema)
    assert model.version == "v1.0"
    assert [row.probability is None for row in model.score(requests_df).collect()] == [
        False,
        True,
    ]


def test_permutation_importance_ranks_predictive_features_first(spark, dataset):
    df = datasets.read_version(spark, dataset).withColumn("flag_subscription", F.lit(1))
    model = fit_model(df, "random_forest", settings={"numTrees": 10})
    ranking_pdf = (
        selection.permutation_importance(model, df).toPandas().set_index("feature")
    )
    scored_pdf = model.score(df).toPandas()
    assert ranking_pdf.baseline_auc.unique() == pytest.approx(
        [pairwise_auc(scored_pdf.probability, scored_pdf[LABEL_COLUMN])]
    )
    assert (
        ranking_pdf.importance["flag_subscription"] == 0
        and ranking_pdf.importance.iloc[0] > 0.02
    )
    assert ranking_pdf.importance.is_monotonic_decreasing
    assert list(ranking_pdf.importance_rank) == list(range(1, 12))


def test_random_ranks_are_a_permutation(spark, either_ranking):
    customers_df = spark.range(5000).select(
        F.col("id").cast("string").alias(CUSTOMER_ID_COLUMN)
    )
    ranks = [
        rank
        for (rank,) in to_tuples(
            selection._random_ranks(customers_df, 1).select("before")
        )
    ]
    assert sorted(ranks) == list(range(5000))


def test_categories_generalise_to_unseen_counterparties(spark):
    templates = {
        "SO {} LETTINGS RENT": ("housing", -700),
        "SO {} LANDLORD": ("housing", -700),
        "POS {} BAKERY": ("shops", -8),
        "CONTACTLESS {} BAKERY 0042": ("shops", -8),
        "POS {} GROCER": ("shops", -12),
        "{} WORKS SALARY": ("pay", 2000),
        "BGC {} WAGES": ("pay", 1800),
    }

    def generate_ledger(seed):
        """Generate a synthetic ledger with random letters as counterparty names."""
        rng = random.Random(seed)
        rows = []
        for n in range(700):
            template, (purpose, base_amount) = rng.choice(list(templates.items()))
            counterparty = "".join(rng.choices(string.ascii_uppercase, k=7))
            amount = f"{base_amount * rng.uniform(0.7, 1.3):.2f}"
            rows.append(
                txn(
                    purpose,
                    f"C{n % 50}",
                    amount=amount,
                    text=template.format(counterparty),
                )
            )
        return create_df(spark, "ledger", [*rows, txn("blank", text=None)])

    tagged_df = learn_categories(generate_ledger(1), purposes=3).categorise(
        generate_ledger(2)
    )
    tagged_pdf = tagged_df.toPandas()
    purpose_ids = tagged_pdf.groupby("transaction_id").purpose_id
    assert purpose_ids.nunique().to_dict() == {
        "blank": 0,
        "housing": 1,
        "pay": 1,
        "shops": 1,
    }
    assert purpose_ids.first().nunique() == 3 and tagged_pdf.purpose.count() == 700
    explicit_types = {"so", "pos", "contactless", "bgc"}
    assert set(tagged_pdf.payment_type.dropna()) == {
        *explicit_types,
        "scheduled credit",
    }
    assert {"landlord", "bakery", "works salary"} < set(tagged_pdf.merchant_category)
    shares = (
        purpose_signals(tagged_df)
        .groupBy(CUSTOMER_ID_COLUMN)
        .sum("spend_share")
        .collect()
    )
    assert [share for _, share in shares] == pytest.approx([1] * 51)


def test_categories_separate_income_from_spending_with_many_equally_frequent_templates(
    spark,
):
    """Use 2,100 synthetic description templates, each with a unique word and four counterparties."""
    unique_words = (
        "".join(letters) for letters in product(string.ascii_lowercase, repeat=4)
    )
    rows = [
        txn(word, amount=[2000, "-8.50"][n % 2], text=f"BY {next(unique_words)} {word}")
        for n, word in enumerate([next(unique_words) for _ in range(2100)])
        for _ in range(4)
    ]
    ledger_df = create_df(spark, "ledger", rows)
    model = learn_categories(ledger_df, purposes=4)
    tagged_pdf = model.categorise(ledger_df).toPandas()
    assert model.stock_words.count() == 2101
    assert list(tagged_pdf.merchant_category) == list(tagged_pdf.transaction_id)
    assert tagged_pdf.purpose_id.notna().all()
    assert tagged_pdf.groupby("purpose_id").amount.nunique().max() == 1


def test_category_word_before_counterparty_is_not_treated_as_payment_type(spark):
    templates = ["SO {} RENT", "RENT UNIT {} COURT", "{} BAKERY"]
    rows = [
        txn(when="2025-01-01T12:00:00", text=template.format(f"{letter}{'xyz'[n]}"))
        for n, template in enumerate(templates)
        for letter in "abc"
    ]
    ledger_df = create_df(spark, "ledger", rows)
    categories_df = (
        learn_categories(ledger_df)
        .categorise(ledger_df)
        .select("payment_type", "merchant_category")
    )
    expected = [
        ("so", "rent"),
        ("other debit", "rent unit court"),
        ("other debit", "bakery"),
    ]
    assert_same_rows(categories_df.distinct(), expected)
