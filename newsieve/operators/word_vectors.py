"""Word vectors from co-occurrence counts.

Skip-gram training implicitly factorises the pointwise mutual information (PMI) matrix of terms
and their contexts (Levy and Goldberg, 2014). Factorising it explicitly needs only counts and one
small eigendecomposition, so the vocabulary is never collected and the result is reproducible.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.constants import EMBEDDING_DIM
from newsieve.functions.vectors import to_lists
from newsieve.operators.partial_sums import Sums, sum_over_partitions
from newsieve.sources.files import checkpoint

# Tokens within CONTEXT_WINDOW positions are hashed into NUM_CONTEXTS buckets to bound profile size.
CONTEXT_WINDOW = 2
NUM_CONTEXTS = 1_024

# Additive smoothing for both observed and expected counts. It shrinks low-count PMI estimates, so
# a rare term's vector stays near zero instead of being noise.
PSEUDO_COUNT = 5

# Positions outside the text map to an extra context, so every token adds the same number of pairs.
_OUT_OF_BOUNDS_CONTEXT = NUM_CONTEXTS

_BLOCK_ROWS = 256
_BLOCK_TOKENS = 2**20


def context_profiles(texts: DataFrame) -> DataFrame:
    """Return each `term` with its count `n` and its `profile` of context co-occurrence counts.

    `texts` must have an array column `tokens` of words or ids. Counts are pre-aggregated per block
    of texts, so the shuffle has one row per term and block instead of one per (term, context) pair.
    """
    context_ids = F.transform(
        "tokens", lambda token: F.pmod(F.hash(token), F.lit(NUM_CONTEXTS))
    )
    term_type = texts.schema["tokens"].dataType.elementType.simpleString()
    partial_counts = texts.select("tokens", context_ids.alias("contexts")).mapInArrow(
        _count_contexts, f"term {term_type}, context array<int>, count array<int>"
    )
    sorted_counts = partial_counts.repartition("term").sortWithinPartitions("term")
    profile_type = "array<struct<context: int, count: bigint>>"
    return sorted_counts.mapInArrow(
        _merge_counts, f"term {term_type}, n bigint, profile {profile_type}"
    )


def learn_vectors(texts: DataFrame, embedding_dim: int = EMBEDDING_DIM) -> DataFrame:
    """Compute each term's `vector` by projecting its PMI row onto the top singular vectors."""
    profiles = checkpoint(context_profiles(texts))
    context_counts = (
        profiles.select(F.inline("profile")).groupBy("context").agg(F.sum("count"))
    )
    totals = np.zeros(NUM_CONTEXTS)
    for context, total in context_counts.collect():
        totals[context] = total
    context_probs = totals / max(totals.sum(), 1)

    def compute_partition_gram(batches: Iterator[pa.RecordBatch]) -> Sums:
        gram = np.zeros((NUM_CONTEXTS, NUM_CONTEXTS))
        for batch in batches:
            for block in _iter_mutual_information(batch["profile"], context_probs):
                gram += block.T @ block
        return {"gram": gram}

    shapes = {"gram": (NUM_CONTEXTS, NUM_CONTEXTS)}
    gram = sum_over_partitions(
        profiles.select("profile"), compute_partition_gram, shapes
    )["gram"]
    components = np.linalg.eigh(gram).eigenvectors[:, ::-1][:, :embedding_dim]
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(embedding_dim)]
    )

    @F.arrow_udf("array<float>")
    def project(profile: pa.Array) -> pa.Array:
        vectors = np.vstack(
            [
                block @ components
                for block in _iter_mutual_information(profile, context_probs)
            ]
        )
        return to_lists(vectors.astype(np.float32))

    return profiles.select("term", "n", project("profile").alias("vector"))


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial co-occurrence counts for each block of texts, with one row per term."""
    for batch in batches:
        lengths = pc.list_value_length(batch["tokens"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(np.cumsum(lengths) // _BLOCK_TOKENS, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield _count_block(batch[start:end], lengths[start:end])


def _count_block(texts: pa.RecordBatch, lengths: np.ndarray) -> pa.RecordBatch:
    terms = texts["tokens"].flatten().dictionary_encode(null_encoding="encode")
    # Concatenate the texts with padding so that no context window crosses a text boundary.
    positions = np.arange(len(terms)) + CONTEXT_WINDOW * np.repeat(
        np.arange(1, len(texts) + 1), lengths
    )
    contexts = np.full(
        len(terms) + CONTEXT_WINDOW * (len(texts) + 1), _OUT_OF_BOUNDS_CONTEXT, np.int32
    )
    contexts[positions] = texts["contexts"].flatten().to_numpy()
    stride = _OUT_OF_BOUNDS_CONTEXT + 1
    term_starts = np.arange(len(terms.dictionary) + 1) * stride
    pairs = np.empty(
        (2 * CONTEXT_WINDOW, len(terms)), np.min_scalar_type(term_starts[-1] + stride)
    )
    for row, offset in zip(
        pairs, [*range(-CONTEXT_WINDOW, 0), *range(1, CONTEXT_WINDOW + 1)]
    ):
        row[:] = term_starts[terms.indices.to_numpy()] + contexts[positions + offset]
    pairs, counts = np.unique(pairs, return_counts=True)
    offsets = np.searchsorted(pairs, term_starts).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, x.astype(np.int32))
        for x in (pairs % stride, counts)
    ]
    return pa.record_batch(
        [terms.dictionary, *list_arrays], ["term", "context", "count"]
    )


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum partial counts sorted by term, buffering one block since a term may span blocks."""
    blocks = (
        batch[start : start + _BLOCK_ROWS]
        for batch in batches
        for start in range(0, len(batch), _BLOCK_ROWS)
    )
    pending = None
    for block in blocks:
        terms = block["term"].dictionary_encode(null_encoding="encode")
        counts = np.zeros((len(terms.dictionary), _OUT_OF_BOUNDS_CONTEXT + 1), np.int64)
        rows = np.repeat(
            terms.indices.to_numpy(), pc.list_value_length(block["context"])
        )
        flat_indices = rows * counts.shape[1] + block["context"].flatten().to_numpy()
        np.add.at(
            counts.reshape(-1),
            flat_indices,
            block["count"].flatten().to_numpy().astype(np.int64),
        )
        if pending:
            prev_terms, prev_counts = pending
            if prev_terms[-1:].equals(terms.dictionary[:1]):
                counts[0] += prev_counts[-1]
                prev_terms = prev_terms[:-1]
                prev_counts = prev_counts[:-1]
            yield _to_profile_batch(prev_terms, prev_counts)
        pending = terms.dictionary, counts
    if pending:
        yield _to_profile_batch(*pending)


def _to_profile_batch(terms: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    rows, contexts = np.nonzero(counts[:, :_OUT_OF_BOUNDS_CONTEXT])
    fields = [contexts.astype(np.int32), counts[rows, contexts]]
    entries = pa.StructArray.from_arrays(fields, ["context", "count"])
    offsets = np.searchsorted(rows, np.arange(len(terms) + 1)).astype(np.int32)
    n = counts.sum(axis=1) // (2 * CONTEXT_WINDOW)
    profiles = pa.ListArray.from_arrays(offsets, entries)
    return pa.record_batch({"term": terms, "n": n, "profile": profiles})


def _iter_mutual_information(
    profiles: pa.Array, context_probs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield blocks of the smoothed PMI matrix, with a row per term and a column per context."""
    for start in range(0, len(profiles), _BLOCK_ROWS):
        block = profiles[start : start + _BLOCK_ROWS]
        rows = np.repeat(np.arange(len(block)), pc.list_value_length(block))
        contexts, counts = (field.to_numpy() for field in block.flatten().flatten())
        observed = np.zeros((len(block), NUM_CONTEXTS))
        observed[rows, contexts] = counts
        expected = observed.sum(axis=1, keepdims=True) * context_probs
        yield np.log((observed + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))
