"""L2-regularised logistic regression fitted with Newton's method.

With about a dozen terms the Hessian is small, so each iteration needs only one Spark aggregation.
This converges to machine precision in under ten passes over the data, whereas L-BFGS takes
several dozen and stalls at about seven digits.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.schemas import LABEL_COLUMN
from tallyrisk.sources.store import TableStore

_MAX_ITERATIONS = 100
# Convergence is quadratic, so the remaining error is about the square of this tolerance.
_STEP_TOLERANCE = 1e-6


class Coefficients(NamedTuple):
    """A fitted logistic regression classifier."""

    intercept: float
    weights: Sequence[float]

    def with_probability(self, rows: DataFrame, inputs: Sequence[Column]) -> DataFrame:
        """Add the `probability` of default."""
        logit = sum(
            (value * weight for value, weight in zip(inputs, self.weights)),
            self.intercept,
        )
        return rows.withColumn("probability", 1 / (1 + F.exp(-logit)))

    def save(self, draft: TableStore) -> dict:
        """Return the coefficients as a dict, which is small enough to store in version metadata."""
        return self._asdict()


def fit_logistic(
    rows: DataFrame, inputs: Sequence[Column], penalty: float
) -> Coefficients:
    """Minimise mean log loss + penalty / 2 * ||weights||^2. The intercept is not penalised."""
    terms = [F.lit(1.0), *inputs]
    design_df = rows.select(
        LABEL_COLUMN, *(x.cast("double").alias(f"x{i}") for i, x in enumerate(terms))
    )
    ridge = np.diag([0.0] + [penalty] * len(inputs))
    coefs = np.zeros(len(terms))
    step = np.zeros(len(terms))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        trial_coefs = coefs - step
        loss, gradient, hessian = _loss_and_derivatives(design_df, trial_coefs)
        loss += trial_coefs @ ridge @ trial_coefs / 2
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        coefs, best_loss = trial_coefs, loss
        step = np.linalg.lstsq(hessian + ridge, gradient + ridge @ coefs)[0]
        if np.abs(step).max() < _STEP_TOLERANCE:
            intercept, *weights = (np.round(coefs - step, 13) + 0.0).tolist()
            return Coefficients(intercept, weights)
    raise ValueError(
        "the fit does not converge; it needs both labels and a positive penalty"
    )


def _loss_and_derivatives(
    design_df: DataFrame, coefs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the mean log loss, gradient and Hessian at the given coefficients."""
    num_terms = len(coefs)
    upper_indices = np.triu_indices(num_terms)
    logit_sql = " + ".join(
        f"{weight!r}D * x{i}" for i, weight in enumerate(coefs.tolist())
    )
    sum_exprs = [
        f"sum(greatest(z, 0) + log1p(exp(-abs(z))) - {LABEL_COLUMN} * z)",
        *(f"sum((p - {LABEL_COLUMN}) * x{i})" for i in range(num_terms)),
        *(f"sum(p * (1 - p) * x{i} * x{j})" for i, j in zip(*upper_indices)),
    ]
    row_count, totals = (
        design_df.withColumn("z", F.expr(logit_sql))
        .withColumn("p", F.expr("1 / (1 + exp(-z))"))
        .selectExpr("count(*)", f"array({', '.join(sum_exprs)}) AS totals")
        .first()
    )
    means = np.array(totals) / row_count
    hessian = np.zeros((num_terms, num_terms))
    hessian[upper_indices] = hessian.T[upper_indices] = means[num_terms + 1 :]
    return means[0], means[1 : num_terms + 1], hessian
