"""Compute the exact full-batch gradient of the regularised mean loss."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.constants import WEIGHT_DECAY
from newsieve.functions.vectors import to_matrix
from newsieve.networks.base import Network, Weights, sigmoid
from newsieve.operators.partial_sums import Sums, sum_over_partitions
from newsieve.operators.scoring import batch_by_length, to_float64
from newsieve.sources.tables import create_small_df


def mean_gradient(
    examples_df: DataFrame,
    network: Network,
    weights: Weights,
    weight_decay: float = WEIGHT_DECAY,
) -> tuple[Weights, int]:
    """Return the gradient of the mean unclipped loss plus weight decay, and the example count.

    `examples_df` must have `label` and non-null `features`. The embedding, if any, is frozen. Each
    task streams its rows through the network and emits one partial sum.
    """
    shapes = network.layer_shapes
    weights_bc = examples_df.sparkSession.sparkContext.broadcast(weights)

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Sums:
        weights_f64 = to_float64(weights_bc.value)
        gradients = {name: np.zeros(shape) for name, shape in shapes.items()}
        n_rows = 0
        for batch in batches:
            inputs = to_matrix(batch["features"], network.input_width)
            labels = batch["label"].to_numpy()
            n_rows += len(labels)
            for indices in batch_by_length(network, inputs, network.gradient_rows):
                logits, backward = network.forward(weights_f64, inputs[indices])
                backward(sigmoid(logits) - labels[indices], gradients)
        return {**gradients, "n": np.float64(n_rows)}

    sums = sum_over_partitions(
        examples_df.select("label", "features"), sum_gradients, {**shapes, "n": ()}
    )
    weights_bc.unpersist()
    n_rows = int(sums["n"])
    weights_f64 = to_float64(weights)
    return {
        name: sums[name] / max(n_rows, 1) + weight_decay * weights_f64[name]
        for name in shapes
    }, n_rows


def gradient_entries(
    examples_df: DataFrame, network: Network, weights: Weights
) -> DataFrame:
    """Return :func:`mean_gradient` as one row per `tensor` and `idx`; empty for empty input."""
    gradients, n_rows = mean_gradient(examples_df, network, weights)
    columns = (
        [list(gradients), [tensor.ravel() for tensor in gradients.values()]]
        if n_rows
        else []
    )
    tensors_df = create_small_df(
        examples_df.sparkSession, "tensor string, entries array<double>", *columns
    )
    return tensors_df.select("tensor", F.posexplode("entries").alias("idx", "gradient"))
