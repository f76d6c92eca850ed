"""Deterministic pseudo-random ordering based on a seeded hash of the row key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsieve.constants import SEED

_UNIFORM_HEX_DIGITS = 13


def shuffle_key(*key_cols: Column | str, seed: int = SEED) -> Column:
    """Return the hex MD5 of the colon-joined seed and key columns, for use as a random sort key."""
    return F.md5(F.concat_ws(":", F.lit(seed), *key_cols))


def uniform_draw(*key_cols: Column | str, seed: int = SEED) -> Column:
    """Hash the key columns to a deterministic, uniformly distributed value in [0, 1)."""
    digits = F.substring(shuffle_key(*key_cols, seed=seed), 1, _UNIFORM_HEX_DIGITS)
    return F.conv(digits, 16, 10).cast("double") / float(16**_UNIFORM_HEX_DIGITS)
