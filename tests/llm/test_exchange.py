import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from newsieve.llm import copies, exchange
from newsieve.llm.arrays import RaggedArray
from newsieve.llm.texts import row_keys
from newsieve.llm.words import WordSpans
from tests.llm.corpora import documents, random_text


def words_of(block):
    return WordSpans.of(RaggedArray.from_bytes(block["text"])).hashes()


def compute_word_counts(spark, rows, block_bytes):
    """Map each document id to the corpus-wide frequency of each word in its text."""

    def build_counts_table(block, word_hashes, counts):
        counts = RaggedArray(counts.astype(np.int64), word_hashes.bounds).to_lists()
        return pa.table({"doc_id": block["order_id"], "counts": counts})

    texts_df = documents(spark, rows).select(*row_keys(), "text")
    schema = "doc_id long, counts array<long>"
    return dict(
        exchange.count_fingerprints(
            texts_df, words_of, build_counts_table, schema, block_bytes
        ).collect()
    )


@pytest.mark.parametrize("fan_out", [exchange.FAN_OUT, 6, 3])
def test_counts_are_independent_of_hop_count(spark, monkeypatch, fan_out):
    monkeypatch.setattr(exchange, "FAN_OUT", fan_out)
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, rng.randrange(40), vocabulary=900))
        for doc_id in range(150)
    ]
    corpus_counts = Counter(word for _, text in rows for word in text.split())
    expected = {
        doc_id: [corpus_counts[word] for word in text.split()] for doc_id, text in rows
    }
    assert compute_word_counts(spark, rows, block_bytes=1000) == expected


def test_hot_key_does_not_skew_relays_or_buckets(spark, monkeypatch):
    original_replies = exchange._replies
    max_loads = []

    def spy_replies(packets, lookup, strides):
        sizes_df = packets.selectExpr("receiver", "length(packed) AS size")
        loads = [load for _, load in sizes_df.groupBy("receiver").sum("size").collect()]
        max_loads.append(max(loads) // lookup.question_type.itemsize)
        return original_replies(packets, lookup, strides)

    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    monkeypatch.setattr(exchange, "_replies", spy_replies)
    actual = compute_word_counts(
        spark, [(doc_id, "the") for doc_id in range(200)], block_bytes=500
    )
    assert actual == dict.fromkeys(range(200), [200])
    assert len(max_loads) >= 3 and max(max_loads) == 3


def test_numbered_duplicates_are_distributed_across_blocks(spark):
    def count_block_rows(block, word_hashes, counts):
        return pa.table({"n_rows": [len(block)]})

    texts_df = documents(spark, [(7, "the same row")] * 800).select(*row_keys(), "text")
    texts_df = copies.number_duplicates(texts_df, "order_id")
    block_sizes = exchange.count_fingerprints(
        texts_df, words_of, count_block_rows, "n_rows long", 7600
    ).collect()
    assert (
        sum(n_rows for (n_rows,) in block_sizes) == 800
        and max(block_sizes).n_rows < 140
    )


@pytest.mark.parametrize(
    "size, n_hops", [(1, 1), (10**11, 1), (10**12, 2), (10**14, 2)]
)
def test_hop_plan_covers_all_buckets_within_fan_out_limit(size, n_hops):
    n_blocks = -(-size // exchange.BLOCK_BYTES)
    strides = exchange.plan_hops(n_blocks)
    assert len(strides) == n_hops + 1 and strides[-1] == 1
    assert n_blocks <= strides[0] <= 1.01 * n_blocks
    assert all(
        stride <= next_stride * exchange.FAN_OUT
        for stride, next_stride in pairwise(strides)
    )
