"""A request/response shuffle that looks up corpus-wide fingerprint data for each block of texts.

Shuffling one row per word position would move many times more data than the text itself. Instead,
texts are partitioned into blocks of bounded size, and fingerprints into the same number of buckets.
A block sends each bucket one packed row of its distinct fingerprints and receives one packed row of
responses in the same order, so positions are never shuffled.

Each sender writes to at most `FAN_OUT` receivers; otherwise packets would shrink as the corpus
grows. Additional buckets are reached through relays, with each hop resolving one digit of the
bucket number. Relays combine requests for the same fingerprint, so even a fingerprint that occurs
in every block contributes at most `FAN_OUT` entries to any one receiver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.llm.arrays import RaggedArray, run_start_mask
from newsieve.session import core_count

BLOCK_BYTES = 6 * 2**20

# One hop supports 192 GiB of text, and two hops support 6 PiB.
FAN_OUT = 2**15

_ROW_BYTES = 64
_REPLY_SCHEMA = "sender int, receiver int, packed binary"
_PACKET_SCHEMA = f"{_REPLY_SCHEMA}, buckets binary"

# The bucket is derived from a fingerprint's upper 32 bits, so only the lower 32 bits are sent.
_FINGERPRINT_COUNT_DTYPE = np.dtype([("fingerprint", "<u4"), ("count", "u1")])
_TOTAL_COUNT_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class ExchangeProtocol:
    """The callbacks of an exchange, and its request (question) and response (answer) dtypes.

    `ask` returns a block's distinct 64-bit fingerprints in ascending order, and a request for each.
    `answer` returns one response for each request in a bucket. `conclude` builds a block's result
    rows from the responses to its requests.

    At a relay, `pool` takes the requests' buckets and the requests. It returns one combined request
    per fingerprint, sorted by bucket, and the index of the combined request for each original.
    `share` takes the original requests and their combined responses, and returns a response for each.
    """

    question_type: np.dtype
    answer_type: np.dtype
    ask: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    pool: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    answer: Callable[[np.ndarray], np.ndarray]
    share: Callable[[np.ndarray, np.ndarray], np.ndarray]
    conclude: Callable[[pa.Table, np.ndarray], pa.Table]


def run_exchange(
    texts_df: DataFrame, inquiry: ExchangeProtocol, schema: str, block_bytes: int
) -> DataFrame:
    """Run an exchange over rows with ``order_id``, ``text_key`` and a non-null ``text``.

    Rows that match on both keys go to the same block, unless a ``copy`` column distinguishes them.
    """
    total_bytes = texts_df.select(
        F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)
    ).first()[0]
    n_blocks = max(
        core_count(texts_df.sparkSession), math.ceil((total_bytes or 0) / block_bytes)
    )
    n_buckets, *strides = plan_hops(n_blocks)

    def build_requests(block: pa.Table) -> pa.Table:
        fingerprints, requests = inquiry.ask(block)
        buckets = ((fingerprints >> 32) * n_buckets >> 32).astype(np.int32)
        return _build_packets(block["block"][0], buckets, requests, strides[0])

    def finalize_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        return inquiry.conclude(block, _unpack_responses(replies, inquiry.answer_type))

    partition_keys = [
        name for name in ("order_id", "text_key", "copy") if name in texts_df.columns
    ]
    block_id = F.pmod(F.xxhash64(*partition_keys), F.lit(n_buckets)).cast("int")
    blocks = texts_df.withColumn("block", block_id).groupBy("block")
    replies_df = _replies(
        blocks.applyInArrow(build_requests, _PACKET_SCHEMA), inquiry, strides[1:]
    )
    return blocks.cogroup(replies_df.groupBy("sender")).applyInArrow(
        finalize_block, schema
    )


def plan_hops(n_blocks: int) -> list[int]:
    """Return the number of possible destination buckets for a request, initially and after each hop."""
    n_hops = max(math.ceil(math.log(n_blocks, FAN_OUT)), 1)
    fan_out = math.ceil(n_blocks ** (1 / n_hops))
    return [fan_out**hops_left for hops_left in range(n_hops, -1, -1)]


def count_fingerprints(
    texts_df: DataFrame,
    get_fingerprints: Callable[[pa.Table], RaggedArray],
    build_result: Callable[[pa.Table, RaggedArray, np.ndarray], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Call `build_result` with each block, its fingerprints and their corpus-wide counts.

    The counts are approximate and intended for filtering and sorting. Equal fingerprints get equal
    counts, and a count of 1 guarantees that a fingerprint is unique. About one in 4,000 collides
    with another, regardless of corpus size, and each block or relay adds at most 255 to a count.
    """

    def count_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        distinct, counts = np.unique(get_fingerprints(block).values, return_counts=True)
        return distinct, _pack_counts(distinct, counts)

    def combine_counts(
        buckets: np.ndarray, partial_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        composite_keys = buckets.astype(np.uint64) << 32 | partial_counts["fingerprint"]
        distinct, inverse = np.unique(composite_keys, return_inverse=True)
        return (
            _pack_counts(distinct, np.bincount(inverse, partial_counts["count"])),
            inverse,
        )

    def sum_counts(partial_counts: np.ndarray) -> np.ndarray:
        _, inverse = np.unique(partial_counts["fingerprint"], return_inverse=True)
        return np.minimum(
            np.bincount(inverse, partial_counts["count"]),
            np.iinfo(_TOTAL_COUNT_DTYPE).max,
        )[inverse]

    def forward_totals(_: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return totals

    def finalize_block(block: pa.Table, totals: np.ndarray) -> pa.Table:
        fingerprints = get_fingerprints(block)
        _, inverse = np.unique(fingerprints.values, return_inverse=True)
        return build_result(block, fingerprints, totals[inverse])

    protocol = ExchangeProtocol(
        _FINGERPRINT_COUNT_DTYPE,
        _TOTAL_COUNT_DTYPE,
        count_block,
        combine_counts,
        sum_counts,
        forward_totals,
        finalize_block,
    )
    return run_exchange(texts_df, protocol, schema, block_bytes)


def _replies(
    packets: DataFrame, inquiry: ExchangeProtocol, strides: Sequence[int]
) -> DataFrame:
    """Return one reply per packet, from its bucket or, if `strides` is non-empty, from its relay."""

    def unpack_requests(received: pa.Table) -> RaggedArray:
        return RaggedArray.from_bytes(received["packed"], inquiry.question_type)

    def combine_requests(
        received: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        buckets = RaggedArray.from_bytes(received["buckets"], np.int32).values
        requests, inverse = inquiry.pool(buckets, unpack_requests(received).values)
        target_buckets = np.empty(len(requests), np.int32)
        target_buckets[inverse] = buckets
        return target_buckets, requests, inverse

    def build_replies(received: pa.Table, responses: np.ndarray) -> pa.Table:
        packed = RaggedArray(
            responses.astype(inquiry.answer_type), unpack_requests(received).bounds
        )
        return received.select(["sender", "receiver"]).append_column(
            "packed", packed.to_bytes()
        )

    def handle_requests(received: pa.Table) -> pa.Table:
        return build_replies(received, inquiry.answer(unpack_requests(received).values))

    def relay_requests(received: pa.Table) -> pa.Table:
        buckets, requests, _ = combine_requests(received)
        return _build_packets(received["receiver"][0], buckets, requests, strides[0])

    def relay_responses(received: pa.Table, replies: pa.Table) -> pa.Table:
        *_, inverse = combine_requests(received)
        responses = _unpack_responses(replies, inquiry.answer_type)[inverse]
        return build_replies(
            received, inquiry.share(unpack_requests(received).values, responses)
        )

    by_receiver = packets.groupBy("receiver")
    if not strides:
        return by_receiver.applyInArrow(handle_requests, _REPLY_SCHEMA)
    next_hop_replies_df = _replies(
        by_receiver.applyInArrow(relay_requests, _PACKET_SCHEMA), inquiry, strides[1:]
    )
    return by_receiver.cogroup(next_hop_replies_df.groupBy("sender")).applyInArrow(
        relay_responses, _REPLY_SCHEMA
    )


def _build_packets(
    sender: pa.Scalar, buckets: np.ndarray, requests: np.ndarray, stride: int
) -> pa.Table:
    """Pack requests into one row per range of `stride` buckets. Only relays need the bucket ids."""
    receivers = buckets - buckets % stride + sender.as_py() % stride
    starts = np.flatnonzero(run_start_mask(receivers))
    bounds = np.append(starts, len(requests))
    packed_buckets = (
        RaggedArray(buckets, bounds).to_bytes()
        if stride > 1
        else pa.nulls(len(starts), pa.binary())
    )
    columns = [
        pa.repeat(sender, len(starts)),
        receivers[starts],
        RaggedArray(requests, bounds).to_bytes(),
    ]
    return pa.table(
        [*columns, packed_buckets], ["sender", "receiver", "packed", "buckets"]
    )


def _unpack_responses(replies: pa.Table, response_dtype: np.dtype) -> np.ndarray:
    """Return the responses for one sender, in request order."""
    return np.frombuffer(
        b"".join(replies.sort_by("receiver")["packed"].to_pylist()), response_dtype
    )


def _pack_counts(fingerprints: np.ndarray, counts: np.ndarray) -> np.ndarray:
    records = np.empty(len(fingerprints), _FINGERPRINT_COUNT_DTYPE)
    records["fingerprint"], records["count"] = fingerprints, np.minimum(counts, 255)
    return records
