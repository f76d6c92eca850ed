"""Full-batch gradients of the saved models, as computed in each synchronous training step."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from newsieve.constants import BIAS_TERM, LEARNING_RATE
from newsieve.models.neural import SequenceModel
from newsieve.models.word_count import WordCountModel
from newsieve.networks.adam import adam_step
from newsieve.networks.base import Network, flatten, tensor_views
from newsieve.networks.convolutional import Convolutional
from newsieve.networks.dense import Logistic
from newsieve.networks.recurrent import Recurrent
from newsieve.operators.gradients import gradient_entries, mean_gradient
from newsieve.plans.inputs import read_split, train_texts
from newsieve.sources.tables import create_small_df


def gradient_step(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved word-count model's gradient on the train split and the first Adam step."""
    model = WordCountModel.load(spark, model_dir or data_dir)
    network = Logistic(model.width)
    examples = model.with_features(train_texts(read_split(spark, data_dir)))
    parameters = np.zeros(model.width + 1)
    parameters[model.indices] = model.parameters
    gradients, _ = mean_gradient(
        examples, network, tensor_views(network.shapes, parameters)
    )
    gradient = flatten(network.shapes, gradients)[model.indices]

    state = np.zeros((3, len(gradient)))
    state[0] = model.parameters
    adam_step(state, gradient.copy(), 1, LEARNING_RATE, decay=0.0)
    schema = "term string, gradient double, next_weight double"
    return create_small_df(spark, schema, [*model.terms, BIAS_TERM], gradient, state[0])


def cnn_gradient(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved CNN's per-parameter gradient on the full train split."""
    return _sequence_gradient(spark, data_dir, model_dir, Convolutional())


def rnn_gradient(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved RNN's per-parameter gradient on the full train split.

    Scores, maxima and the sum over batches use float64. Backpropagation within a batch uses
    float32, which gives an error of a few parts per million relative to the largest derivative.
    """
    return _sequence_gradient(
        spark, data_dir, model_dir, Recurrent(backward_dtype=np.float32)
    )


def _sequence_gradient(
    spark: SparkSession, data_dir: str, model_dir: str | None, network: Network
) -> DataFrame:
    model = SequenceModel.load(spark, model_dir or data_dir, network)
    examples = model.with_features(train_texts(read_split(spark, data_dir)))
    return gradient_entries(examples, network, model.weights)
