"""Classifiers over fixed-width feature vectors."""

from __future__ import annotations

import numpy as np

from newsieve.constants import ENCODER_DIM
from newsieve.networks.base import Network, affine, affine_backward


class Logistic(Network):
    """Logistic regression: the logit is a weighted sum of the features plus a bias."""

    name = "logistic"
    training_dtype = np.float64

    def __init__(self, width: int):
        self.input_width = width
        self.shapes = {"logistic.out.weight": (1, width), "logistic.out.bias": (1,)}

    def initial(self, rng):
        return {name: np.zeros(shape) for name, shape in self.shapes.items()}

    def forward(self, weights, inputs):
        def backward(grad_logits, gradients):
            gradients["logistic.out.weight"] += grad_logits @ inputs
            gradients["logistic.out.bias"] += grad_logits.sum()

        return affine(weights, "logistic.out", inputs)[:, 0], backward


class EncoderHead(Network):
    """Two affine layers on a frozen encoder's output, with no activation between them."""

    name = "head"
    input_width = ENCODER_DIM
    shapes = {
        "head.hidden.weight": (128, ENCODER_DIM),
        "head.hidden.bias": (128,),
        "head.out.weight": (1, 128),
        "head.out.bias": (1,),
    }

    def forward(self, weights, inputs):
        hidden = affine(weights, "head.hidden", inputs)

        def backward(grad_logits, gradients):
            grad_hidden = affine_backward(
                weights, gradients, "head.out", hidden, grad_logits[:, None]
            )
            gradients["head.hidden.weight"] += grad_hidden.T @ inputs
            gradients["head.hidden.bias"] += grad_hidden.sum(axis=0)

        return affine(weights, "head.out", hidden)[:, 0], backward
