"""Statistical routines for counts that Spark has already aggregated to a bounded size."""

import numpy as np

BISECTION_STEPS = 50
NEWTON_STEPS = 100


def binomial_upper_bound(failures: int, trials: int, significance: float) -> float:
    """Return the exact (Clopper-Pearson) failure rate upper bound at the given `significance`."""
    if failures >= trials:
        return 1.0
    counts = np.arange(failures + 1)
    log_binom_coeffs = np.append(
        0.0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = failures / trials, 1.0
    for _ in range(BISECTION_STEPS):
        rate = (low + high) / 2
        log_pmf = (
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        )
        if np.logaddexp.reduce(log_pmf) > np.log(significance):
            low = rate
        else:
            high = rate
    return high


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert `log_odds` to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    soft_labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> np.ndarray:
    """Fit logistic regression to `soft_labels`, P(label = 1), with `counts` as sample weights.

    An L2 penalty of strength `pull` shrinks the weights towards `prior`. Empty input returns
    the prior weights.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        log_loss = counts @ (np.logaddexp(0.0, log_odds) - soft_labels * log_odds)
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(NEWTON_STEPS):
        fitted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (fitted - soft_labels)) + pull * (
            weights - prior
        )
        hessian = (features.T * (counts * fitted * (1 - fitted))) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights
