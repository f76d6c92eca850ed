import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsieve.llm.packing import TournamentTree, pack, sequences
from tests.llm.corpora import (
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)


def unpack_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_tournament_tree_matches_linear_first_fit():
    rng = random.Random(1)
    tree = TournamentTree(300, 100)
    bin_loads = [0] * 300
    for size in (rng.randint(1, 100) for _ in range(300)):
        first_fit = next(i for i, load in enumerate(bin_loads) if load + size <= 100)
        assert tree.place(size) == (first_fit, bin_loads[first_fit])
        bin_loads[first_fit] += size
    with pytest.raises(ValueError, match="no sequence has room"):
        tree.place(101)


def test_every_token_is_packed_exactly_once_without_gaps(spark, vocabulary, tokenizer):
    rng = random.Random(2)
    rows = [(doc_id, random_text(rng, rng.randrange(40))) for doc_id in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (302, " a" * 63),
        (303, " a" * 64),
        (304, random_text(rng, 20_000)),
    ]
    rows += [(None, "no id"), (305, "twice"), (305, "twice")]
    docs = with_conflicting_columns(documents(spark, rows))
    pieces = pack(docs, vocabulary, capacity=64, group_documents=100).collect()

    tokens = [
        (i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
        for i, t in rows
    ]
    expected = [
        (i, start, ids[start : start + 64], len(ids))
        for i, ids in tokens
        for start in range(0, len(ids), 64)
    ]
    actual = [
        (piece.doc_id, piece.start, unpack_ids(piece.ids), piece.doc_tokens)
        for piece in pieces
    ]
    assert sort_rows(actual) == sort_rows(expected)

    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.length) == (
            seq_lengths[piece.sequence_id],
            len(piece.ids) // 4,
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) == 64 and sum(
        seq_lengths.values()
    ) > 0.99 * 64 * len(seq_lengths)
    assert len({sequence_id >> 32 for sequence_id in seq_lengths}) == 4

    repacked = pack(
        documents(spark, rows, 1), vocabulary, capacity=64, group_documents=100
    )
    assert sort_rows(repacked.collect()) == sort_rows(pieces)


def test_packs_longest_pieces_first_and_pads_only_odd_lengths(spark, vocabulary):
    docs = documents(spark, [(n, " a" * (n - 1)) for n in (2, 4, 5)])
    sequences_df = sequences(
        pack(docs, vocabulary, capacity=8), capacity=8, pad_id=9
    ).sort("sequence_id")
    assert [
        (unpack_ids(row.ids), row.n_tokens, row.offsets)
        for row in sequences_df.collect()
    ] == [
        ([257, 257, 257, 257, 0, 257, 0, 9], 7, [0, 5]),
        ([257, 257, 257, 0], 4, [0]),
    ]


@pytest.mark.parametrize(
    "rows, bound",
    [
        ([(7, "the same row")] * 400, {"group_documents": 50}),
        ([(None, f"row {i}") for i in range(400)], {"group_documents": 50}),
        ([(1, " a" * 1599), (2, " b" * 1599)], {"group_bytes": 800}),
    ],
    ids=["one row repeated", "no ids", "two long texts"],
)
def test_groups_stay_balanced_on_skewed_input(spark, vocabulary, rows, bound):
    pieces = pack(documents(spark, rows), vocabulary, capacity=8, **bound).collect()
    group_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len({(piece.doc_key, piece.start) for piece in pieces}) == len(pieces) == 400
    assert len(group_sizes) == 8 and max(group_sizes.values()) < 75


def test_empty_table(spark, vocabulary):
    assert pack(documents(spark, []), vocabulary).collect() == []
