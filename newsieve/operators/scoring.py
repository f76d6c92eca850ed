"""Run batch inference with a network over the rows of a DataFrame."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import BATCH_SIZE
from newsieve.functions.decisions import is_predicted_positive, sigmoid
from newsieve.functions.vectors import to_matrix
from newsieve.networks.base import Network, Weights, unpadded_lengths

# Floating-point error in a matrix product depends on a row's position in its batch. Round the logits
# so that identical inputs get identical scores.
LOGIT_DECIMALS = 10


def network_logits(
    spark: SparkSession,
    network: Network,
    weights: Weights,
    features_col: Column | str = "features",
) -> Column:
    """Return the logit for each row's features, or null where the features are null.

    The weights are broadcast, since their size is fixed by the network. Logits are computed in double
    precision.
    """
    weights_bc = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def predict_logits(features: pa.Array) -> pa.Array:
        logits = batched_logits(
            network,
            to_float64(weights_bc.value),
            to_matrix(features, network.input_width),
        )
        rounded = pa.array(logits.round(LOGIT_DECIMALS))
        return pc.replace_with_mask(
            pa.nulls(len(features), pa.float64()), features.is_valid(), rounded
        )

    return predict_logits(features_col)


def with_predictions(df: DataFrame, logits: Column) -> DataFrame:
    """Add the logit `z`, its sigmoid `score` and the `predicted` label."""
    scored_df = df.withColumn("z", logits).withColumn("score", sigmoid(F.col("z")))
    return scored_df.withColumn("predicted", is_predicted_positive().cast("int"))


def batched_logits(
    network: Network, weights: Weights, inputs: np.ndarray
) -> np.ndarray:
    """Compute logits for any number of rows in mini-batches. Runs inside a Spark task."""
    logits = np.empty(len(inputs))
    for indices in batch_by_length(network, inputs, network.scoring_rows):
        logits[indices] = network.logits(weights, inputs[indices])
    return logits


def batch_by_length(
    network: Network, inputs: np.ndarray, batch_size: int = BATCH_SIZE
) -> list[np.ndarray]:
    """Split row indices into mini-batches, grouping sequences by length to minimise padding."""
    if network.embedding:
        return mini_batches(np.argsort(unpadded_lengths(inputs)), batch_size)
    return mini_batches(np.arange(len(inputs)), batch_size)


def mini_batches(indices: np.ndarray, batch_size: int = BATCH_SIZE) -> list[np.ndarray]:
    """Split row indices into consecutive batches of `batch_size`; the last may be smaller."""
    return [
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    ]


def to_float64(weights: Weights) -> Weights:
    """Cast all weight tensors to double precision."""
    return {name: np.asarray(tensor, np.float64) for name, tensor in weights.items()}
