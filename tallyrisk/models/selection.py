"""Model selection by cross-validation and feature selection by permutation importance."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrisk.models.training import TrainedModel, fit_model, assign_fold
from tallyrisk.operators.evaluation import roc_auc
from tallyrisk.operators.frames import union_all
from tallyrisk.operators.ranks import with_running_totals
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, LABEL_COLUMN
from tallyrisk.session import run_concurrently
from tallyrisk.sources.tables import create_literal_df
from tallyrisk.sources.workspace import materialise


class Candidate(NamedTuple):
    """A model family and its hyperparameter overrides."""

    family: str
    settings: Mapping[str, object]


CANDIDATES = (
    Candidate("random_forest", {"numTrees": 40, "maxDepth": 4}),
    Candidate("random_forest", {"numTrees": 40, "maxDepth": 7}),
    Candidate("boosted_trees", {"maxIter": 15, "maxDepth": 2, "stepSize": 0.25}),
    Candidate("boosted_trees", {"maxIter": 10, "maxDepth": 3, "stepSize": 0.25}),
)


def cross_validate(
    labelled_df: DataFrame,
    candidates: Sequence[Candidate],
    num_folds: int = 3,
    seed: int = 0,
) -> list[float]:
    """Return each candidate's mean validation ROC AUC on the same folds. Fits run concurrently."""
    folds_df = labelled_df.withColumn("fold", assign_fold(num_folds, seed))

    def fit_and_score(candidate_index: int, fold: int) -> DataFrame:
        family, settings = candidates[candidate_index]
        model = fit_model(
            folds_df.filter(F.col("fold") != fold), family, seed=seed, settings=settings
        )
        scored_df = model.score(folds_df.filter(F.col("fold") == fold))
        return materialise(
            scored_df.select(
                F.lit(candidate_index).alias("place"),
                "fold",
                "probability",
                LABEL_COLUMN,
            )
        )

    trials = product(range(len(candidates)), range(num_folds))
    scored_dfs = run_concurrently(
        folds_df.sparkSession, (partial(fit_and_score, *t) for t in trials)
    )
    mean_aucs = (
        roc_auc(union_all(scored_dfs), ["place", "fold"])
        .groupBy("place")
        .avg("roc_auc")
        .collect()
    )
    if any(auc is None for _, auc in mean_aucs):
        raise ValueError("no fold has both defaulters and non-defaulters")
    return [auc for _, auc in sorted(mean_aucs)]


def permutation_importance(
    model: TrainedModel, holdout_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Compute the drop in ROC AUC when each feature is permuted across the holdout set.

    Ranking the customers in two random orders and joining on the rank gives a true permutation
    without collecting the data on one node. All features are then scored in a single pass.
    """
    feature_names = model.feature_names
    donors_df = _random_ranks(holdout_df, seed + 1).select(
        "before", F.struct(*feature_names).alias("donor")
    )
    permuted_df = (
        _random_ranks(holdout_df, seed + 2)
        .join(donors_df, "before")
        .withColumn("feature", F.explode(F.lit([None, *feature_names])))
        .selectExpr(
            "feature",
            LABEL_COLUMN,
            *(f"if(feature = '{n}', donor.{n}, {n}) AS {n}" for n in feature_names),
        )
    )
    scored_df = materialise(
        model.score(permuted_df).select("feature", "probability", LABEL_COLUMN)
    )
    aucs = dict(roc_auc(scored_df, ["feature"]).collect())
    baseline_auc = aucs.pop(None, None)
    if baseline_auc is None:
        raise ValueError(
            "the held-out customers need both defaulters and non-defaulters"
        )
    ranked_features = sorted(
        feature_names, key=lambda name: (aucs[name] - baseline_auc, name)
    )
    return create_literal_df(
        holdout_df.sparkSession,
        (
            (name, baseline_auc, aucs[name], baseline_auc - aucs[name], rank)
            for rank, name in enumerate(ranked_features, start=1)
        ),
        "feature string, baseline_auc double, shuffled_auc double, importance double, "
        "importance_rank int",
    )


def _random_ranks(customers_df: DataFrame, seed: int) -> DataFrame:
    """Add `before`, each customer's zero-based rank in a seeded random order."""
    hashed_df = customers_df.withColumns(
        {"draw": F.xxhash64(CUSTOMER_ID_COLUMN, F.lit(seed)), "one": F.lit(1)}
    )
    return with_running_totals(hashed_df, [], ["draw", CUSTOMER_ID_COLUMN], "one")
