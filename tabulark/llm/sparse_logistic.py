"""L2-regularised logistic regression whose memory use scales with the number of nonzero entries."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator
from typing import NamedTuple

import numpy as np

_L2_PENALTY = 0.3
_CONVERGENCE_TOLERANCE = 1e-3
# An inexact Newton step is sufficient because the next iteration corrects it.
_RESIDUAL_TOLERANCE = 1e-4
_LBFGS_HISTORY_SIZE = 10


class TrainingExamples(NamedTuple):
    """Weighted training rows with sparse feature columns followed by dense ones.

    Attributes:
        rows, places: The row and column indices of the nonzero sparse entries.
        scales: The value shared by all nonzero entries in each sparse column.
    """

    rows: np.ndarray
    places: np.ndarray
    scales: np.ndarray
    dense: np.ndarray
    targets: np.ndarray
    weights: np.ndarray

    def scores(self, coefficients: np.ndarray) -> np.ndarray:
        sparse, dense = np.split(coefficients, [len(self.scales)])
        sparse_scores = np.bincount(
            self.rows, (sparse * self.scales)[self.places], len(self.dense)
        )
        return sparse_scores + np.einsum("ij,j", self.dense, dense)

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        sparse = np.bincount(self.places, row_weights[self.rows], len(self.scales))
        dense = np.einsum(
            "i,ij", row_weights, self.dense if power == 1 else self.dense**power
        )
        return np.append(sparse * self.scales**power, dense)

    def loss(self, coefficients: np.ndarray) -> np.ndarray:
        """Return the loss, gradient and Hessian diagonal concatenated into one array."""
        scores = self.scores(coefficients)
        probabilities = sigmoid(scores)
        log_loss = (
            self.weights * (np.logaddexp(0, scores) - self.targets * scores)
        ).sum()
        gradient = self.column_sums(self.weights * (probabilities - self.targets))
        hessian_diag = self.column_sums(
            self.weights * probabilities * (1 - probabilities), power=2
        )
        return np.concatenate([[log_loss], gradient, hessian_diag])


def fit(examples: TrainingExamples) -> np.ndarray:
    """Fit the coefficients by Newton's method with step halving."""
    solution = np.zeros(len(examples.scales) + examples.dense.shape[1])
    loss, gradient, hessian_diag = _add_l2_penalty(examples.loss(solution), solution)
    while (
        gradient @ (step := _newton_step(examples, solution, gradient, hessian_diag))
        > _CONVERGENCE_TOLERANCE
    ):
        while (
            trial := _add_l2_penalty(examples.loss(solution - step), solution - step)
        )[0] > loss:
            step /= 2
        solution, (loss, gradient, hessian_diag) = solution - step, trial
    return solution


def fit_with_remote_rows(
    local_examples: dict, remote_loss_fn: Callable[[dict], dict]
) -> dict:
    """Fit several regressions on their local and remote rows, and return coefficients by key.

    Args:
        local_examples: The ``TrainingExamples`` for each key.
        remote_loss_fn: Takes coefficients by key and returns ``TrainingExamples.loss`` over each
            regression's remote rows.
    """
    solvers = {
        key: _minimize_lbfgs(examples) for key, examples in local_examples.items()
    }
    points = {key: next(solver) for key, solver in solvers.items()}
    solutions = {}
    while points:
        for key, loss in remote_loss_fn(points).items():
            try:
                points[key] = solvers[key].send(loss)
            except StopIteration:
                solutions[key] = points.pop(key)
    return solutions


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _add_l2_penalty(
    loss: np.ndarray, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    gradient, hessian_diag = np.split(loss[1:], 2)
    l2_gradient = _L2_PENALTY * coefficients
    return (
        loss[0] + l2_gradient @ coefficients / 2,
        gradient + l2_gradient,
        hessian_diag + _L2_PENALTY,
    )


def _minimize_lbfgs(
    examples: TrainingExamples,
) -> Generator[np.ndarray, np.ndarray, None]:
    """Run L-BFGS, using the local rows' Hessian as the initial approximation for all rows.

    Yields candidate coefficients and receives the remote loss of each through ``send``. The last
    coefficients yielded are the solution.
    """
    solution = fit(examples)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient, hessian_diag = _add_l2_penalty(
        examples.loss(solution) + (yield solution), solution
    )
    while True:
        residual, alphas = gradient, []
        for past_step, gradient_delta in reversed(history):
            alphas.append(past_step @ residual / (past_step @ gradient_delta))
            residual = residual - alphas[-1] * gradient_delta
        local_hessian_diag = _add_l2_penalty(examples.loss(solution), solution)[2]
        scale = np.sqrt(local_hessian_diag / hessian_diag)
        step = scale * _newton_step(
            examples, solution, scale * residual, local_hessian_diag
        )
        for (past_step, gradient_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - gradient_delta @ step / (past_step @ gradient_delta)
            ) * past_step
        if gradient @ step <= _CONVERGENCE_TOLERANCE:
            return
        while True:
            candidate = solution - step
            trial = _add_l2_penalty(
                examples.loss(candidate) + (yield candidate), candidate
            )
            if trial[0] <= loss:
                break
            step /= 2
        history.append((step, gradient - trial[1]))
        solution, (loss, gradient, hessian_diag) = candidate, trial


def _newton_step(
    examples: TrainingExamples,
    coefficients: np.ndarray,
    gradient: np.ndarray,
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Compute the Newton step by preconditioned conjugate gradients, never forming the Hessian."""
    probabilities = sigmoid(examples.scores(coefficients))
    hessian_weights = examples.weights * probabilities * (1 - probabilities)
    step = np.zeros(len(coefficients))
    residual = gradient
    direction = gradient / hessian_diag
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > _RESIDUAL_TOLERANCE * initial_norm_sq:
        hessian_product = (
            examples.column_sums(hessian_weights * examples.scores(direction))
            + _L2_PENALTY * direction
        )
        step_size = norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_norm_sq = norm_sq
        norm_sq = residual @ (residual / hessian_diag)
        direction = residual / hessian_diag + norm_sq / previous_norm_sq * direction
    return step
