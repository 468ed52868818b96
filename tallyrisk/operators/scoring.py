"""Scoring with stored logistic regression models, using native column expressions."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyrisk.operators.frames import union_all
from tallyrisk.operators.joins import lookup_join
from tallyrisk.operators.preprocessing import compute_column_quantiles
from tallyrisk.policy import DECISION_THRESHOLD
from tallyrisk.schemas import CUSTOMER_ID_COLUMN, REQUEST_FIELDS
from tallyrisk.sources.tables import create_literal_df
from tallyrisk.sources.workspace import materialise

MAX_MODELS = 1000

_PAIRS_PER_PASS = 45
_COMPARISON_SCHEMA = (
    "version_a string, version_b string, requests bigint, only_a_flags bigint, "
    "only_b_flags bigint, both_flag bigint, mean_abs_change double"
)


class ModelError(LookupError):
    """Raised when a model is missing or its features do not match the input schema."""


def require_request_fields(version: str, feature_names: Sequence[str]) -> None:
    """Raise `ModelError` unless the model's features are the nine request fields, in order."""
    if tuple(feature_names) != REQUEST_FIELDS:
        raise ModelError(
            f"model {version} expects {list(feature_names)}, not the request fields"
        )


def with_prediction(
    scored_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add `prediction`: 1 if `probability` is at least the threshold, 0 if below, null if null."""
    return scored_df.withColumn(
        "prediction", (F.col("probability") >= threshold).cast("int")
    )


def _logistic(
    intercept: str, weights: Sequence[str], feature_names: Sequence[str]
) -> Column:
    """Apply the logistic function to a weighted sum, with coefficients given as SQL expressions.

    Very large inputs can overflow to opposite infinities, whose sum is NaN. In that case the sum
    is recomputed at a smaller scale to recover its sign.
    """

    def build_logit_sql(scale_sql: str = "") -> str:
        pairs = zip(weights, feature_names, strict=True)
        terms = (f"{weight}{scale_sql} * `{name}`" for weight, name in pairs)
        return " + ".join([f"{intercept}{scale_sql}", *terms])

    return F.expr(
        f"1 / (1 + exp(-nanvl({build_logit_sql()}, ({build_logit_sql(' * 1e-300')}) * 1e300)))"
    )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model, defined by the coefficients in one model catalogue row."""

    version: str
    intercept: float
    feature_names: tuple[str, ...]
    weights: tuple[float, ...]

    @classmethod
    def from_row(cls, row: Row) -> "LogisticModel":
        """Create a model from a catalogue row."""
        return cls(
            row.model_version,
            row.intercept,
            tuple(row.feature_names),
            tuple(row.weights),
        )

    def probability(self) -> Column:
        """Return the probability of default, or null if any feature is null."""
        weights = [f"{float(weight)!r}D" for weight in self.weights]
        return _logistic(f"{float(self.intercept)!r}D", weights, self.feature_names)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction`."""
        return with_prediction(df.withColumn("probability", self.probability()))


def explain_scores(
    features_df: DataFrame, model: LogisticModel, top_n: int = 3
) -> DataFrame:
    """Return the top contributing features for each customer predicted to default.

    A feature's `effect` is its contribution to the log-odds relative to its median value. Only
    positive effects are listed, with the largest at `reason_rank` 1.
    """
    features_df = materialise(features_df)
    medians = compute_column_quantiles(features_df, model.feature_names, 0.5)
    effects = (
        F.struct(
            ((F.col(name) - medians.get(name, 0.0)) * weight).alias("effect"),
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("value"),
        )
        for name, weight in zip(model.feature_names, model.weights, strict=True)
    )
    top_effects = F.slice(F.sort_array(F.array(*effects), asc=False), 1, top_n)
    return (
        model.score(features_df)
        .filter("prediction = 1")
        .select(
            CUSTOMER_ID_COLUMN,
            "probability",
            F.posexplode(top_effects).alias("place", "reason"),
        )
        .filter("reason.effect > 0")
        .selectExpr(
            CUSTOMER_ID_COLUMN, "probability", "place + 1 AS reason_rank", "reason.*"
        )
        .select(
            CUSTOMER_ID_COLUMN,
            "probability",
            "reason_rank",
            "feature",
            "value",
            "effect",
        )
    )


def load_serving_model(catalogue_df: DataFrame, version: str) -> LogisticModel:
    """Load a model version, failing fast if it is missing or does not match the request fields."""
    row = catalogue_df.filter(F.col("model_version") == version).first()
    if row is None:
        raise ModelError(f"there is no model {version}")
    require_request_fields(version, row.feature_names)
    return LogisticModel.from_row(row)


def load_servable_models(catalogue_df: DataFrame) -> list[LogisticModel]:
    """Load the released models that match the request fields, sorted by version.

    Each model has only ten coefficients to collect to the driver.
    """
    rows = catalogue_df.filter(_is_servable()).take(MAX_MODELS + 1)
    if len(rows) > MAX_MODELS:
        raise ModelError(
            f"there are over {MAX_MODELS} servable models; select some of them first"
        )
    return sorted(map(LogisticModel.from_row, rows), key=lambda model: model.version)


def _is_servable() -> Column:
    return F.col("feature_names") == F.lit(list(REQUEST_FIELDS))


def score_routed_requests(
    validated_df: DataFrame, catalogue_df: DataFrame
) -> DataFrame:
    """Score each validated request with its `model_version`, recording any failure in `outcome`."""
    outcome = (
        F.when(~F.col("valid"), "rejected")
        .when(F.col("servable").isNull(), "unknown_model")
        .when(~F.col("servable"), "schema_mismatch")
        .otherwise("scored")
    )
    weights = [f"weights[{index}]" for index in range(len(REQUEST_FIELDS))]
    probability = F.when(
        outcome == "scored", _logistic("intercept", weights, REQUEST_FIELDS)
    )
    models_df = catalogue_df.withColumn("servable", _is_servable())
    return with_prediction(
        lookup_join(validated_df, models_df, "model_version", "left")
        .withColumns({"outcome": outcome, "probability": probability})
        .select("request_id", "model_version", "outcome", "probability")
    )


def compare_models(
    requests_df: DataFrame, models: Sequence[LogisticModel]
) -> DataFrame:
    """Count prediction disagreements on the valid requests for each pair of models.

    Each model adds a column rather than rows, and one aggregation compares up to ten models.
    """
    scored_df = requests_df.select(
        *(model.probability().alias(f"p{index}") for index, model in enumerate(models))
    )

    def compare_pair(a: int, b: int) -> Column:
        flagged_by_a, flagged_by_b = (
            F.col(f"p{index}") >= DECISION_THRESHOLD for index in (a, b)
        )
        return F.struct(
            F.lit(models[a].version).alias("version_a"),
            F.lit(models[b].version).alias("version_b"),
            F.count("*").alias("requests"),
            F.count_if(flagged_by_a & ~flagged_by_b).alias("only_a_flags"),
            F.count_if(~flagged_by_a & flagged_by_b).alias("only_b_flags"),
            F.count_if(flagged_by_a & flagged_by_b).alias("both_flag"),
            F.expr(f"avg(abs(p{a} - p{b}))").alias("mean_abs_change"),
        )

    pairs = itertools.combinations(range(len(models)), 2)
    comparison_dfs = [
        scored_df.agg(
            F.array(*itertools.starmap(compare_pair, batch)).alias("all")
        ).select(F.inline("all"))
        for batch in itertools.batched(pairs, _PAIRS_PER_PASS)
    ]
    return union_all(
        comparison_dfs
        or [create_literal_df(requests_df.sparkSession, [], _COMPARISON_SCHEMA)]
    )
