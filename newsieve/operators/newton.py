"""Fit L2-regularised logistic regression to convergence with Newton's method.

Raw counts and encoder vectors are poorly scaled, so a first-order solver needs hundreds of passes
over the data. With at most a few hundred features the Hessian is small, and Newton's method
converges to high precision in about ten passes. Multiple weight decay values share the same passes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsieve.constants import WEIGHT_DECAY
from newsieve.functions.vectors import to_matrix
from newsieve.networks.base import cross_entropy, sigmoid
from newsieve.operators.partial_sums import Sums, sum_over_partitions
from newsieve.session import cached

TOLERANCE = 1e-8
MAX_PASSES = 60

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """The best parameters found (weights followed by the bias) and convergence diagnostics."""

    decay: float
    parameters: np.ndarray
    objective: float
    max_gradient: float
    n_rows: int
    passes: int

    @property
    def converged(self) -> bool:
        """Whether the largest absolute gradient component is within `TOLERANCE`."""
        return self.max_gradient <= TOLERANCE


def fit_logistic(
    train: DataFrame,
    width: int,
    decays: Sequence[float] = (WEIGHT_DECAY,),
    max_passes: int = MAX_PASSES,
) -> list[FitResult]:
    """Minimise mean cross-entropy plus decay/2 times the squared parameter norm, for each decay.

    `train` must have `label` and non-null `features` of length `width`. The bias is regularised too.
    """
    fits: dict[float, FitResult] = {}
    candidates = {decay: np.zeros(width + 1) for decay in decays}
    with cached(train.select("label", "features")) as train_df:
        n_partitions = train_df.rdd.getNumPartitions()
        for n_passes in range(1, max_passes + 1):
            sums = _compute_derivatives(
                train_df, np.array(list(candidates.values())), n_partitions
            )
            n_rows, scale = int(sums["n"]), 1 / max(sums["n"], 1)
            for index, (decay, params) in enumerate(list(candidates.items())):
                objective = float(
                    scale * sums["loss"][index] + decay / 2 * params @ params
                )
                if decay in fits and objective > fits[decay].objective * (1 + 1e-12):
                    candidates[decay] = (params + fits[decay].parameters) / 2
                    continue
                gradient = scale * sums["gradient"][index] + decay * params
                hessian = scale * sums["hessian"][index] + decay * np.eye(width + 1)
                max_gradient = float(np.abs(gradient).max())
                fits[decay] = FitResult(
                    decay, params, objective, max_gradient, n_rows, n_passes
                )
                candidates[decay] = params - np.linalg.solve(hessian, gradient)
            candidates = {
                decay: params
                for decay, params in candidates.items()
                if not fits[decay].converged
            }
            if not candidates:
                break
    for decay in candidates:
        _log.warning(
            "the fit with decay %g has not converged in %d passes", decay, max_passes
        )
    return [fits[decay] for decay in decays]


def _compute_derivatives(
    train_df: DataFrame, candidates: np.ndarray, n_partitions: int
) -> Sums:
    """Compute the row count and each candidate's summed loss, gradient and Hessian in one pass."""
    n_candidates, n_params = candidates.shape
    shapes = {
        "n": (),
        "loss": (n_candidates,),
        "gradient": (n_candidates, n_params),
        "hessian": (n_candidates, n_params, n_params),
    }

    def sum_derivatives(batches: Iterator[pa.RecordBatch]) -> Sums:
        sums = {name: np.zeros(shape) for name, shape in shapes.items()}
        for batch in batches:
            labels = batch["label"].to_numpy()
            inputs = np.column_stack(
                [to_matrix(batch["features"], n_params - 1), np.ones(len(labels))]
            )
            sums["n"] += len(labels)
            for index, logits in enumerate(candidates @ inputs.T):
                probs = sigmoid(logits)
                weighted_inputs = inputs * np.sqrt(probs * (1 - probs))[:, None]
                sums["loss"][index] += cross_entropy(logits, labels).sum()
                sums["gradient"][index] += (probs - labels) @ inputs
                sums["hessian"][index] += weighted_inputs.T @ weighted_inputs
        return sums

    return sum_over_partitions(train_df, sum_derivatives, shapes, n_partitions)
