"""Brute-force reference implementations of the library's computations, written without Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np


def histogram(
    values: Sequence[float], lo: float, hi: float, bins: int = 10
) -> list[int]:
    bin_indices = [
        sum(lo + (hi - lo) * i / bins < value for i in range(1, bins))
        for value in values
    ]
    return [bin_indices.count(bin_index) for bin_index in range(bins)]


def psi_of_histograms(baseline: Sequence[int], candidate: Sequence[int]) -> float:
    proportions = (
        [count / sum(counts) or 0.0001 for count in counts]
        for counts in (baseline, candidate)
    )
    return sum((p - q) * math.log(p / q) for p, q in zip(*proportions))


def pooled_histograms(
    baseline: Sequence[float], candidate: Sequence[float]
) -> list[list[int]]:
    pooled = [*baseline, *candidate]
    return [
        histogram(sample, min(pooled), max(pooled)) for sample in (baseline, candidate)
    ]


def psi(baseline: Sequence[float], candidate: Sequence[float]) -> float:
    return psi_of_histograms(*pooled_histograms(baseline, candidate))


def roc_auc(margins: Sequence[float], churned: Sequence[bool]) -> float | None:
    margins = np.asarray(margins)
    churned = np.asarray(churned, dtype=bool)
    concordance = (np.sign(margins[churned][:, None] - margins[~churned]) + 1) / 2
    return float(concordance.mean()) if concordance.size else None


def svm_objective(
    x: np.ndarray,
    churned: np.ndarray,
    weights: Sequence[float],
    intercept: float,
    cost=1.0,
) -> float:
    hinge_losses = np.maximum(
        0, 1 - np.where(churned, 1, -1) * (x @ weights + intercept)
    )
    return float(np.dot(weights, weights) / 2 + cost * hinge_losses.sum())


def fit_reference_svm(
    x: np.ndarray, churned: np.ndarray, cost: float = 1.0
) -> tuple[np.ndarray, float, float]:
    """Solve the exact quadratic programme with an interior-point method. Return weights, intercept and objective."""
    signed_x = np.c_[x, np.ones(len(x))] * np.where(churned, 1, -1)[:, None]
    ridge = np.diag([*np.ones(x.shape[1]), 0])
    coefs = np.zeros(len(ridge))
    alpha, mu, surplus, slack = (
        np.full(len(x), initial) for initial in (cost / 2, cost / 2, 1.0, 2.0)
    )
    iterates = []
    for _ in range(200):
        barrier = (alpha @ surplus + mu @ slack) / (10 * len(x))
        weight = 1 / (slack / mu + surplus / alpha)
        residual = 1 - signed_x @ coefs - barrier / mu + barrier / alpha
        matrix = ridge + signed_x.T @ (signed_x * weight[:, None])
        d_coefs = _solve_linear_system(
            matrix, signed_x.T @ (alpha + weight * residual) - ridge @ coefs
        )
        d_alpha = weight * (residual - signed_x @ d_coefs)
        values = np.array([alpha, mu, surplus, slack])
        d_surplus = (barrier - surplus * (alpha + d_alpha)) / alpha
        d_slack = (barrier - slack * (mu - d_alpha)) / mu
        directions = np.array([d_alpha, -d_alpha, d_surplus, d_slack])
        step_size = 1 / max(1, (-directions / values).max() / 0.99)
        coefs = coefs + step_size * d_coefs
        alpha, mu, surplus, slack = values + step_size * directions
        iterates.append(
            (
                coefs[:-1],
                coefs[-1],
                svm_objective(x, churned, coefs[:-1], coefs[-1], cost),
            )
        )
        if barrier * len(x) < 1e-10 * iterates[-1][2]:
            break
    return min(iterates, key=lambda fit: fit[2])


def cross_entropy(log_odds: np.ndarray, targets: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, log_odds) - targets * log_odds))


def fit_reference_logistic(x: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit by iteratively reweighted least squares. Return the unpenalised weights followed by the intercept."""
    design = np.c_[x, np.ones(len(x))]
    coefs = np.zeros(design.shape[1])
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        coefs += _solve_linear_system(
            design.T @ (design * (probs * (1 - probs))[:, None]),
            design.T @ (targets - probs),
        )
    return coefs


def platt_churn_targets(churned: np.ndarray) -> np.ndarray:
    """Return the Platt scaling targets as churn probabilities."""
    n_churned = churned.sum()
    n_retained = (~churned).sum()
    return 1 - np.where(
        churned, 1 / (n_churned + 2), (n_retained + 1) / (n_retained + 2)
    )


def _solve_linear_system(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    scale = np.sqrt(np.diag(matrix) + (np.diag(matrix) == 0))
    return (
        np.linalg.pinv(matrix / np.outer(scale, scale), hermitian=True)
        @ (rhs / scale)
        / scale
    )


def parse_csv_line(line: str) -> list[str] | None:
    """Return the line's unquoted fields, or None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "plain"
    return None if state == "quoted" else fields
