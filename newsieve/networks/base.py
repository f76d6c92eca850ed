"""The classifier interface used by the distributed scoring, gradient and training operators."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

from newsieve.constants import BATCH_SIZE, PAD

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray, Weights], None]


class Network:
    """A binary classifier with named tensors of fixed shapes."""

    name: str
    shapes: dict[str, tuple[int, ...]]
    input_width: int
    input_dtype: type = np.float32
    training_dtype: type = np.float32
    embedding: str | None = None
    scoring_rows: int = BATCH_SIZE
    gradient_rows: int = BATCH_SIZE

    def forward(
        self, weights: Weights, inputs: np.ndarray
    ) -> tuple[np.ndarray, BackwardFn]:
        """Return each row's logit and a function for the backward pass.

        The function takes the gradient of the objective with respect to the logits and a dict of
        gradient tensors, into which it accumulates this batch's gradients. Call it at most once.
        """
        raise NotImplementedError

    def logits(self, weights: Weights, inputs: np.ndarray) -> np.ndarray:
        """Return each row's logit, for inference without a backward pass."""
        return self.forward(weights, inputs)[0]

    def initial(self, rng: np.random.Generator) -> Weights:
        """Initialize with zero biases, fan-in scaled weights and small embedding values.

        Adam moves a parameter by about the learning rate per step, so an embedding initialized
        at unit scale would still be mostly noise when training ends.
        """
        weights = {}
        for name, shape in self.shapes.items():
            if name == self.embedding:
                std = 0.01
            elif name.endswith(".bias"):
                std = 0.0
            else:
                std = math.prod(shape[1:]) ** -0.5
            weights[name] = std * rng.standard_normal(shape)
        return weights

    @property
    def layer_shapes(self) -> dict[str, tuple[int, ...]]:
        """The shapes of all tensors except the embedding."""
        return {
            name: shape for name, shape in self.shapes.items() if name != self.embedding
        }


def flatten(shapes: dict[str, tuple[int, ...]], weights: Weights) -> np.ndarray:
    """Concatenate the tensors named in `shapes` into a flat vector."""
    return np.concatenate([np.ravel(weights[name]) for name in shapes])


def tensor_views(
    shapes: dict[str, tuple[int, ...]], flat_params: np.ndarray
) -> Weights:
    """Split a flat vector into named tensor views without copying."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes.values()])
    parts = np.split(flat_params, end_offsets[:-1])
    return {
        name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts)
    }


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Compute a numerically stable sigmoid that is exactly 0.5 at zero."""
    odds = np.exp(-np.abs(z))
    return np.where(z >= 0, 1, odds) / (1 + odds)


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute binary cross-entropy from logits, without clipping."""
    return np.logaddexp(0, np.where(labels == 1, -logits, logits))


def unpadded_lengths(sequences: np.ndarray) -> np.ndarray:
    """Return the length of each sequence, excluding trailing padding."""
    return sequences.shape[1] - (sequences[:, ::-1] != PAD).argmax(axis=1)


def unique_token_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the inverse indices that reconstruct `ids` from them."""
    counts = np.bincount(ids.ravel())
    unique_ids = np.flatnonzero(counts > 0)
    counts[unique_ids] = np.arange(len(unique_ids))
    return unique_ids, counts.take(ids)


def affine(weights: Weights, layer: str, inputs: np.ndarray) -> np.ndarray:
    """Apply an affine layer whose weight has shape (out_features, in_features)."""
    return inputs @ weights[f"{layer}.weight"].T + weights[f"{layer}.bias"]


def affine_backward(
    weights: Weights,
    gradients: Weights,
    layer: str,
    inputs: np.ndarray,
    grad_output: np.ndarray,
) -> np.ndarray:
    """Accumulate an affine layer's gradients and return the gradient with respect to its inputs."""
    gradients[f"{layer}.weight"] += grad_output.T @ inputs
    gradients[f"{layer}.bias"] += grad_output.sum(axis=0)
    return grad_output @ weights[f"{layer}.weight"]


def segment_sum(
    rows: np.ndarray, segment_ids: np.ndarray, n_segments: int
) -> np.ndarray:
    """Sum rows by segment id. Segments of equal size are summed in one vectorized operation."""
    order = np.argsort(segment_ids, kind="stable")
    sizes = np.bincount(segment_ids, minlength=n_segments)
    starts = np.cumsum(sizes) - sizes
    sums = np.empty((n_segments, rows.shape[1]), rows.dtype)
    for size in np.unique(sizes):
        segments = np.flatnonzero(sizes == size)
        sums[segments] = rows[order[starts[segments] + np.arange(size)[:, None]]].sum(
            axis=0
        )
    return sums
