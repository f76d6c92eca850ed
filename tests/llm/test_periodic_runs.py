"""Test periodic run detection against a brute-force search of every period at every word.

All texts are synthetic.
"""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsieve.llm import periodic_runs, staging
from newsieve.llm.periodic_runs import (
    RunCriteria,
    TilingConfig,
    collapse_runs,
    find_runs,
)
from newsieve.llm.run_tiles import z_function
from tests.llm import by_hand
from tests.llm.corpora import (
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)

    def generate_nested_repeats(depth):
        if not depth:
            return rng.choices("abc", k=rng.randrange(1, 4))
        parts = [generate_nested_repeats(depth - 1) for _ in range(2)]
        return (parts[0] * 6)[: rng.randrange(1, 6 * len(parts[0]))] + parts[1][:9]

    previous, fibonacci = ["a"], ["a", "b"]
    while len(fibonacci) < 300:
        previous, fibonacci = fibonacci, fibonacci + previous
    texts = [" ".join(generate_nested_repeats(rng.randrange(1, 5))) for _ in range(150)]
    texts += [random_text(rng, 200, vocab_size) for vocab_size in (1, 2, 2, 2, 3, 5000)]
    texts += [
        " ".join(fibonacci),
        ("a " * 20 + "b ") * 5,
        "a " * 5,
        "a " * 6,
        "a b " * 4,
    ]
    texts += [
        None,
        "",
        " \t\n",
        "é\x0bé\x0cé\ré\né\té",
        "a\x1ca " * 6,
        "a\xa0" * 9,
        "A a " * 3,
    ]
    return [
        *enumerate(texts),
        (None, texts[0]),
        (None, "x " * 8),
        (0, texts[0]),
        (0, "y " * 9),
    ]


@pytest.mark.parametrize(
    "rule, tiling",
    [
        (RunCriteria(), TilingConfig()),
        (RunCriteria(), TilingConfig(words=1, spread=True)),
        (RunCriteria(min_words=1, min_repeats=3), TilingConfig(words=17)),
        (RunCriteria(min_words=25, min_repeats=5), TilingConfig(words=1)),
    ],
)
def test_runs_match_brute_force_regardless_of_tiling(spark, rows, rule, tiling):
    actual = find_runs(documents(spark, rows), rule, tiling).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    for row in actual:
        expected = by_hand.find_periodic_runs(
            words(row.text), rule.min_words, rule.min_repeats
        )
        assert list(map(tuple, row.runs)) == expected, row.text


@pytest.mark.parametrize("broadcast_bound", [0, 2**20])
def test_collapse_keeps_first_period(spark, rows, monkeypatch, broadcast_bound):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ENTRIES", broadcast_bound)
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "text AS was", "1 AS runs"
    )
    collapsed = collapse_runs(docs)
    assert collapsed.columns == docs.columns
    for row in collapsed.collect():
        runs = by_hand.find_periodic_runs(words(row.was))
        dropped = {
            pos
            for start, period, length in runs
            for pos in range(start + period, start + length)
        }
        assert words(row.text) == [
            w for pos, w in enumerate(words(row.was)) if pos not in dropped
        ]
        assert row.start == "mine" and (runs or row.text == row.was)


def test_collapse_preserves_surrounding_whitespace(spark):
    docs = documents(spark, [(1, " Buy\n" + "now  here " * 5 + "\nplease.\n")])
    assert collapse_runs(docs).first().text == " Buy\nnow  here please.\n"


def test_long_runs_are_merged_across_tiles(spark, monkeypatch):
    original_stitch = periodic_runs._stitch
    fragment_counts = []

    def spy_stitch(fragments, rule):
        fragment_counts.append(fragments.count())
        return original_stitch(fragments, rule)

    monkeypatch.setattr(periodic_runs, "_stitch", spy_stitch)
    long_period = " ".join(map(str, range(50_000)))
    text = "first " + "la " * 300_000 + f"{long_period} " * 4 + "0 1 last"
    (row,) = find_runs(documents(spark, [(1, text)])).collect()
    assert list(map(tuple, row.runs)) == [(1, 1, 300_000), (300_001, 50_000, 200_002)]
    assert fragment_counts[0] > 30


def test_empty_table(spark):
    assert collapse_runs(documents(spark, [])).collect() == []


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three times"):
        RunCriteria(min_repeats=2)


@given(st.lists(st.integers(0, 1), min_size=1, max_size=90))
def test_z_function(values):
    def common_prefix_length(shift):
        matches = [a == b for a, b in zip(values, values[shift:])]
        return [*matches, False].index(False)

    assert z_function(np.array(values), 64)[1:].tolist() == list(
        map(common_prefix_length, range(1, 64))
    )
