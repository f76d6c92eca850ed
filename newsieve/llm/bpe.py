"""Byte-level BPE encoding and decoding of DataFrames, without a shuffle.

Each task streams its texts through the `bpe_stream` encoder or decoder in fixed-size chunks, so
its working memory doesn't depend on text length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.llm.arrays import RaggedArray
from newsieve.llm.bpe_pieces import END_OF_TEXT
from newsieve.llm.bpe_stream import END_ID, StreamDecoder, StreamEncoder
from newsieve.llm.bpe_vocabulary import Vocabulary
from newsieve.llm.texts import broadcast_model, map_texts, unpack_struct

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Pieces are deduplicated per chunk before merging, so larger chunks save more work.
CHUNK_BYTES = 2**22


def resolve_tokenizer_path(path: str | None = None) -> Path:
    """Return the local `path`, defaulting to the 50k byte-level tokenizer in ``$TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary from the tokenizer file given by `resolve_tokenizer_path`."""
    return Vocabulary.from_json(resolve_tokenizer_path(path).read_bytes())


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``.

    No special tokens are inserted, but any that appear literally in a text map to their ids. Null
    and empty texts produce no tokens. Each row, including duplicates, is encoded independently of
    its other columns. Those are preserved, except that an existing ``ids`` is overwritten. Empty
    input produces empty output.
    """
    get_vocabulary = broadcast_model(docs.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, get_vocabulary()).to_lists()

    return docs.withColumn("ids", map_texts(encode_batch, "array<int>", CHUNK_BYTES))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    becomes U+FFFD. All rows, including duplicates, and all columns are preserved, except that an
    existing ``decoded`` is overwritten. Empty input produces empty output.
    """
    get_vocabulary = broadcast_model(df.sparkSession, vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            decode_texts(RaggedArray.from_lists(ids), get_vocabulary())
            for ids in batches
        )

    ids = F.array_compact(F.coalesce("ids", F.array()))
    return df.withColumn("decoded", F.arrow_udf(decode_batches, "string")(ids))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and `decode` in a single pass, to verify that tokenisation is lossless."""
    get_vocabulary = broadcast_model(docs.sparkSession, vocabulary)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, get_vocabulary())
        columns = [ids.to_lists(), decode_texts(ids, get_vocabulary())]
        return pa.StructArray.from_arrays(columns, ["ids", "decoded"])

    result = map_texts(round_trip_batch, "ids array<int>, decoded string", CHUNK_BYTES)
    return docs.withColumns(unpack_struct(result, "ids", "decoded"))


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, chunk_bytes: int = CHUNK_BYTES
) -> RaggedArray:
    """Encode each text in an Arrow column to token ids."""
    utf8 = RaggedArray.from_bytes(texts)
    encoder = StreamEncoder(vocabulary)
    stream = np.insert(utf8.values, utf8.bounds[1:], END_OF_TEXT)
    ids = np.concatenate(
        [encoder.feed(chunk) for chunk in _iter_chunks(stream, chunk_bytes)]
    )
    ends = np.flatnonzero(ids == END_ID)
    return RaggedArray(ids[ids != END_ID], np.append(0, ends - np.arange(len(ends))))


def decode_texts(
    ids: RaggedArray, vocabulary: Vocabulary, chunk_ids: int = 2**18
) -> pa.Array:
    """Decode each row of token ids to text."""
    decoder = StreamDecoder(vocabulary)
    texts = [
        "".join(map(decoder.feed, _iter_chunks(row, chunk_ids))) + decoder.finish()
        for row in ids
    ]
    return pa.array(texts, pa.string())


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
