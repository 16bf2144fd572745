"""Brute-force reference implementations of statistics that are not expressed in SQL."""

import numpy as np


def pairwise_auc(rows):
    """Compute ROC AUC from (label, score) `rows` by comparing all positive-negative pairs."""
    scored = [(label, score) for label, score in rows if score is not None]
    positives = np.array([score for label, score in scored if label == 1])[:, None]
    negatives = np.array([score for label, score in scored if label == 0])
    if not positives.size or not negatives.size:
        return None
    return np.mean(positives > negatives) + np.mean(positives == negatives) / 2


def fit_logistic_newton(features, labels, penalty):
    """Fit L2-regularised logistic regression using Newton's method.

    Return the intercept and weights that minimise mean log loss plus `penalty * sum(weights**2)`.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = 2 * penalty * np.diag([0.0] + [1.0] * features.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (probabilities - labels) / len(labels) + ridge @ coefficients
        )
        hessian = (design.T * probabilities * (1 - probabilities)) @ design / len(
            labels
        ) + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def population_stability_index(values, baseline):
    """Compute the population stability index of `values` over the deciles of `baseline`."""
    sorted_baseline = np.sort(baseline)
    bin_edges = [
        sorted_baseline[(k * len(sorted_baseline) + 9) // 10 - 1] for k in range(1, 10)
    ]
    actual, expected = (
        np.maximum(
            np.bincount(np.searchsorted(bin_edges, sample), minlength=10) / len(sample),
            0.0001,
        )
        for sample in (values, baseline)
    )
    return np.sum((actual - expected) * np.log(actual / expected))
