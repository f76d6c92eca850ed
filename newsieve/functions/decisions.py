"""Predictions and losses from logits and scores. Label 1 is positive; all others are negative."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsieve.constants import GENUINE, MAX_LOSS, THRESHOLD


def sigmoid(z: Column) -> Column:
    """Convert a logit to a probability. Extreme logits saturate to 0 or 1 rather than NaN."""
    return 1 / (1 + F.exp(-z))


def is_positive(label: str = "label") -> Column:
    """Check whether the label is the positive class."""
    return F.col(label) == GENUINE


def is_predicted_positive(score: str = "score", threshold: float = THRESHOLD) -> Column:
    """Check whether a score meets the threshold, excluding NaN, which Spark orders highest."""
    return (F.col(score) >= threshold) & ~F.isnan(score)


def is_correct(label: str = "label", score: str = "score") -> Column:
    """Check whether the prediction at the default threshold matches the label."""
    return is_positive(label) == is_predicted_positive(score)


def is_finite(value: Column) -> Column:
    """Check whether a number is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def loss_from_score(label: str = "label", score: str = "score") -> Column:
    """Compute capped binary cross-entropy from a probability; null if NaN or outside [0, 1]."""
    likelihood = F.when(is_positive(label), F.col(score)).otherwise(1 - F.col(score))
    # log(0) is null in Spark and `least` skips nulls, so a zero likelihood yields MAX_LOSS.
    return F.when(
        F.col(score).between(0, 1), F.least(0 - F.log(likelihood), F.lit(MAX_LOSS))
    )


def loss_from_logit(label: str = "label", z: str = "z") -> Column:
    """Compute capped binary cross-entropy from a logit, exact even when the sigmoid saturates."""
    negative_margin = F.when(is_positive(label), -F.col(z)).otherwise(F.col(z))
    return F.when(
        F.col(z).isNotNull(), F.least(F.log1p(F.exp(negative_margin)), F.lit(MAX_LOSS))
    )
