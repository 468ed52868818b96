"""A linear-chain conditional random field (CRF) with binary labels (Lafferty et al., 2001).

A label sequence's score is the sum of `features @ weights` over items labelled 1, minus
`switch_cost` per label change. With binary labels each message is a single log-odds value, so
message passing is vectorised across sequences.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_STEPS, _HISTORY, _TOLERANCE = 200, 10, 1e-6


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters. Input arrays hold concatenated sequences delimited by `offsets`."""

    weights: np.ndarray
    switch_cost: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        unary = features @ self.weights
        forward, backward = self._sweeps(unary, offsets)
        return _sigmoid(forward + backward - unary)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient w.r.t. weights and switch cost."""
        unary = features @ self.weights
        cost = self.switch_cost
        forward, backward = self._sweeps(unary, offsets)
        is_last = np.zeros(len(unary), bool)
        is_last[offsets[1:] - 1] = True
        left_idx = np.flatnonzero(~is_last)
        left = forward[left_idx]
        right = backward[left_idx + 1]
        log_partition = (
            np.logaddexp(0, left - cost).sum() + np.logaddexp(0, forward[is_last]).sum()
        )
        num_switches = np.count_nonzero(labels[left_idx] != labels[left_idx + 1])
        switch_probs = _sigmoid(
            np.logaddexp(left, right) - cost - np.logaddexp(0, left + right)
        )
        weight_gradient = (_sigmoid(forward + backward - unary) - labels) @ features
        nll = log_partition - unary @ labels + cost * num_switches
        return nll, np.append(weight_gradient, num_switches - switch_probs.sum())

    def _sweeps(
        self, unary: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's forward and backward log-odds, both including its unary score."""
        forward = unary.astype(float)
        backward = unary.astype(float)
        starts, ends = offsets[:-1], offsets[1:] - 1
        for step in range(1, np.diff(offsets).max(initial=0)):
            is_active = ends - starts >= step
            starts, ends = starts[is_active], ends[is_active]
            forward[starts + step] += self._message(forward[starts + step - 1])
            backward[ends - step] += self._message(backward[ends - step + 1])
        return forward, backward

    def _message(self, logits: np.ndarray) -> np.ndarray:
        return np.logaddexp(logits, -self.switch_cost) - np.logaddexp(
            logits - self.switch_cost, 0
        )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with L2 regularisation."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = LinearChainCRF(params[:-1], params[-1]).loss(
            features, labels, offsets
        )
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    best_params = _minimise_lbfgs(objective, np.zeros(features.shape[1] + 1))
    return LinearChainCRF(best_params[:-1], float(best_params[-1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimise_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Run backtracking L-BFGS on a strictly convex objective that returns `(loss, gradient)`."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * abs(loss):
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ result) / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - (grad_diff @ result) / (step @ grad_diff)) * step
    return result
