"""Shared helpers for text operators: id and text normalisation, and Arrow UDFs over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from newsieve.llm.arrays import RaggedArray

Model = TypeVar("Model")

MAX_ORDER_ID = 2**63 - 1

# Kernels need tens of bytes of memory per byte of text, so Arrow batches are processed in slices.
SLICE_BYTES = 2**20


def text_or_empty(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_keys() -> tuple[Column, Column]:
    """Return the key columns that identify a row even when ids are null or duplicated.

    ``order_id`` is the id used to order documents; null ids sort last.
    ``text_key`` is a hash of the text that distinguishes rows with the same id.
    """
    order_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ORDER_ID))
    return order_id.alias("order_id"), F.xxhash64(F.col("text").cast("string")).alias(
        "text_key"
    )


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes` bytes. A longer text gets its own slice."""
    bounds = RaggedArray.from_bytes(texts).bounds
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        start = end


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Return a column that applies `kernel` to ``text`` one slice at a time, without a shuffle."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, iter_slices(texts, slice_bytes))

    return F.arrow_udf(apply_kernel, result_type)(text_or_empty())


def broadcast_model(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a dataclass of bounded size and return a function that tasks call to get it.

    Only the fields are broadcast, so executors can deserialise them without this package installed.
    """
    model_cls, fields = type(model), spark.sparkContext.broadcast(dict(vars(model)))
    return lambda: model_cls(**fields.value)


def unpack_struct(struct_col: Column, *names: str) -> dict[str, Column]:
    """Return the named fields of a struct for ``withColumns``. Spark evaluates the struct once."""
    return {name: struct_col[name] for name in names}
