"""Fit an inherently sequential online learner on a bounded sample of labelled texts."""

from __future__ import annotations

import gzip
import io
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from newsieve.llm.texts import Model, row_keys, text_or_empty
from newsieve.sources.tables import create_small_df

# The Spark driver copies each collected value several times, so models are collected in chunks.
CHUNK_BYTES = 2**16


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of documents and bytes of text in a sample, split among the classes.

    Texts are never truncated. If every sampled text of a class exceeds the class's byte quota, only
    the shortest is kept, so that the class is still represented. Any number of classes is allowed,
    but more classes mean smaller quotas. At most `documents` classes are sampled, the most frequent
    first.
    """

    documents: int
    text_bytes: int


def fit_on_sample(
    docs: DataFrame,
    labelled: DataFrame,
    limits: SampleLimits,
    fit: Callable[[pa.Array, list[str]], Model],
    model_cls: type[Model],
) -> Model:
    """Run `fit` in one task on full texts and their labels, in random order, and collect the model.

    `labelled` is `select_row_metadata` of `docs` with a ``label`` column; rows with a null label
    are excluded. Sampling uses only this metadata, so only the sampled texts are shuffled. The
    sample depends only on the rows, not on their partitioning.
    """
    sampled_keys = _draw_stratified_sample(labelled, limits)
    schema = "order_id long, text_key long, label string, draw double"
    keys_df = create_small_df(docs.sparkSession, schema, *zip(*sampled_keys))
    texts = docs.select(*row_keys(), text_or_empty().alias("text"))
    sample = texts.join(F.broadcast(keys_df), ["order_id", "text_key"]).distinct()

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        rows = rows.sort_by([("draw", "ascending"), ("label", "ascending")])
        model = fit(rows["text"].combine_chunks(), rows["label"].to_pylist())
        yield pa.record_batch({"piece": _serialize_fields(vars(model))})

    if not sampled_keys:
        return fit(pa.array([], pa.string()), [])
    chunk_rows = (
        sample.repartition(1).mapInArrow(fit_partition, "piece binary").collect()
    )
    return model_cls(**_deserialize_fields([row.piece for row in chunk_rows]))


def select_row_metadata(docs: DataFrame, *columns) -> DataFrame:
    """Select the row keys, the text's ``size`` in bytes, and the given columns."""
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0))
    return docs.select(*row_keys(), size.alias("size"), *columns)


def _draw_stratified_sample(labelled: DataFrame, limits: SampleLimits) -> list[tuple]:
    """Return the keys, label and random sort key of each sampled row within its class's quota."""
    label = F.col("label").cast("string").alias("label")
    rows = labelled.select("order_id", "text_key", label, "size").where(
        "label IS NOT NULL"
    )
    sizes = rows.groupBy("label").agg(F.count("*").alias("class_size"))
    classes = (
        sizes.orderBy(F.desc("class_size"), "label").limit(limits.documents).toArrow()
    )
    if not len(classes):
        return []

    # Scale a uniform value by the class size, so each class averages one row per unit of "turn".
    sizes = create_small_df(
        rows.sparkSession, "label string, class_size long", *classes.columns
    )
    uniform = F.xxhash64("order_id", "text_key") / 2.0**64 + 0.5
    rows = rows.join(F.broadcast(sizes), "label").withColumn(
        "turn", uniform * F.col("class_size")
    )
    prefiltered = rows.where(
        F.col("turn") <= limits.documents / len(classes)
    ).distinct()
    candidates = prefiltered.orderBy("turn", "label").limit(limits.documents)

    rows_by_class = defaultdict(list)
    for row in candidates.withColumn(
        "draw", F.xxhash64("turn").cast("double")
    ).collect():
        rows_by_class[row.label].append(row)
    return [
        (row.order_id, row.text_key, row.label, row.draw)
        for class_rows in rows_by_class.values()
        for row in _take_within_quota(class_rows, limits.text_bytes // len(classes))
    ]


def _take_within_quota(rows: list[Row], quota_bytes: int) -> list[Row]:
    """Greedily select rows that fit the quota. If they hold no text, add the shortest oversized row."""
    selected, remaining_bytes = [], quota_bytes
    for row in rows:
        if row.size <= remaining_bytes:
            remaining_bytes -= row.size
            selected.append(row)
    oversized = [row for row in rows if row.size > quota_bytes]
    if remaining_bytes == quota_bytes and oversized:
        selected.append(min(oversized, key=lambda row: row.size))
    return selected


def _serialize_fields(fields: dict) -> list[bytes]:
    """Pickle, gzip and chunk the fields. Hashed weight tables are zero for all unseen features."""
    compressed = gzip.compress(
        pickle.dumps(fields, pickle.HIGHEST_PROTOCOL), compresslevel=1
    )
    return [
        compressed[start : start + CHUNK_BYTES]
        for start in range(0, len(compressed), CHUNK_BYTES)
    ]


def _deserialize_fields(chunks: list[bytes]) -> dict:
    """Unpickle the fields, streaming arrays into their own buffers to avoid a second full copy."""
    with gzip.open(io.BytesIO(b"".join(chunks))) as stream:
        return pickle.load(stream)
