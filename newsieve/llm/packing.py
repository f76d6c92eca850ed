"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of bounded size, and each group is packed independently.
A random group has the corpus's length distribution, so it packs about as efficiently as the full
corpus would.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from newsieve.llm import bpe, copies
from newsieve.llm.arrays import RaggedArray, lengths_to_bounds, concat_ranges
from newsieve.llm.bpe_vocabulary import Vocabulary
from newsieve.llm.texts import broadcast_model, map_texts, text_or_empty

SEQUENCE_TOKENS = 1024
GROUP_DOCUMENTS = 8192
GROUP_BYTES = 2**25

_ID_BYTES = 4


class TournamentTree:
    """Tracks the remaining capacity of each bin. Internal nodes hold the max of their children."""

    def __init__(self, n_bins: int, capacity: int):
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits in. Returns the bin index and the item's offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"no sequence has room for a piece of {size} tokens")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append `separator_id`, and split after every `capacity` tokens.

    Returns ``doc_id``, ``doc_key``, ``start``, ``length``, ``doc_tokens`` and ``ids``, which holds
    little-endian uint32 token ids. A document that fits in one sequence is not split. A null or
    empty text yields only the separator. Every row is treated as a document, even with a null or
    duplicate id, and ``doc_key`` is a hash that distinguishes such rows. Other columns are ignored.
    """
    get_vocabulary = broadcast_model(docs.sparkSession, vocabulary)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        tokens = bpe.encode_texts(texts, get_vocabulary())
        ids = np.insert(tokens.values, tokens.bounds[1:], separator_id).astype("<u4")
        doc_tokens = tokens.lengths + 1
        n_pieces = -(-doc_tokens // capacity)
        starts = np.repeat(
            lengths_to_bounds(doc_tokens)[:-1], n_pieces
        ) + capacity * concat_ranges(0, n_pieces)
        pieces = RaggedArray(ids, np.append(starts, len(ids))).to_bytes()
        pieces_by_doc = pa.ListArray.from_arrays(
            pa.array(lengths_to_bounds(n_pieces), pa.int32()), pieces
        )
        return pa.StructArray.from_arrays(
            [doc_tokens, pieces_by_doc], ["doc_tokens", "pieces"]
        )

    tokenized = map_texts(
        tokenize_batch, "doc_tokens long, pieces array<binary>", bpe.CHUNK_BYTES
    )
    texts = copies.number_duplicates(
        docs.select("doc_id", text_or_empty().alias("text")), "doc_id"
    )
    doc_key = F.xxhash64("doc_id", "text", "copy").alias("doc_key")
    documents = texts.select("doc_id", doc_key, tokenized.alias("cut"))
    # With a non-outer explode, Spark would tokenize twice, once just to filter out empty arrays.
    exploded_pieces = F.posexplode_outer("cut.pieces").alias("number", "ids")
    return documents.select(
        "doc_id", "doc_key", "cut.doc_tokens", exploded_pieces
    ).select(
        "doc_id",
        "doc_key",
        (F.col("number").cast("long") * capacity).alias("start"),
        (F.length("ids") / _ID_BYTES).cast("long").alias("length"),
        "doc_tokens",
        "ids",
    )


def assign_sequences(
    pieces: DataFrame, n_groups: int, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Pieces are laid out contiguously from 0.

    All columns of `pieces` are shuffled once. The upper 32 bits of a sequence id hold its group.
    Ties in length are broken by id, start and key, so the result depends only on the rows and the
    seed.
    """
    piece_structs = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece")
    )
    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    tiebreakers = [
        (f"piece.{name}", "ascending") for name in ("doc_id", "start", "doc_key")
    ]

    def first_fit_decreasing(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            group.flatten(), [("piece.length", "descending"), *tiebreakers]
        )
        lengths = group.flatten()["piece.length"].take(order).to_pylist()
        bins, offsets = np.array(
            list(map(TournamentTree(len(lengths), capacity).place, lengths))
        ).T
        sequence_ids = (group["group"][0].as_py() << 32) + bins
        sorted_pieces = group["piece"].take(order)
        return pa.table(
            {"piece": sorted_pieces, "sequence_id": sequence_ids, "offset": offsets}
        )

    # Full-length pieces fill a sequence alone, so a very long document can be spread across groups.
    piece_hash = F.xxhash64(F.lit(seed), "piece.doc_key", "piece.start")
    groups = piece_structs.withColumn(
        "group", F.pmod(piece_hash, F.lit(n_groups))
    ).groupBy("group")
    placed = groups.applyInArrow(
        first_fit_decreasing, StructType([*piece_structs.schema, *placement_fields])
    )
    return placed.select("piece.*", "sequence_id", "offset")


def compute_group_count(
    docs: DataFrame,
    group_documents: int = GROUP_DOCUMENTS,
    group_bytes: int = GROUP_BYTES,
) -> int:
    """Return how many groups `assign_sequences` needs to bound documents and text bytes per group.

    Each token covers at least one byte, so this also bounds a group's token count, even when every
    document is very long.
    """
    text_bytes = F.octet_length(F.col("text").cast("string"))
    n_documents, n_bytes = docs.select(F.count("*"), F.sum(text_bytes)).first()
    return math.ceil(
        max(n_documents / group_documents, (n_bytes or 0) / group_bytes, 1)
    )


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Run `tokenize_and_split` and then `assign_sequences`. Empty input yields no pieces."""
    pieces = tokenize_and_split(docs, vocabulary, capacity)
    return assign_sequences(
        pieces, compute_group_count(docs, group_documents, group_bytes), capacity, seed
    )


def sequences(
    placed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate placed pieces into one row per sequence: ``ids``, ``n_tokens`` and ``offsets``.

    A sequence is padded to `capacity`, unless its length is already a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    grouped = placed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return grouped.select(
        "sequence_id",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )
