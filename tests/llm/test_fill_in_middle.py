"""Test fill-in-middle against a reference implementation, and its index at every rank.

All texts are synthetic.
"""

import hashlib
import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from newsieve.llm import rank_index
from newsieve.llm.fill_in_middle import (
    INDEX_COLUMN,
    FimRates,
    Sentinels,
    fill_in_middle,
    index_boundaries,
    restore_text,
    transform,
)
from newsieve.llm.staging import staged
from tests.llm.corpora import documents, sort_rows, with_conflicting_columns

RESULT_COLUMNS = [
    "doc_id",
    "n_units",
    "form",
    "prefix_chars",
    "middle_chars",
    "output",
    "restored",
]


def split_into_units(text):
    return re.findall("[A-Za-z]+|[^A-Za-z]", text or "")


def reference_fill_in_middle(doc_id, text, rates=FimRates(), sentinels=Sentinels()):
    text, units = text or "", split_into_units(text)
    digest = hashlib.sha256(
        f"{rates.seed}:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels.all)
        or draws[2] % 100 >= rates.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    form = "spm" if draws[3] % 100 < rates.spm_percent else "psm"
    output = (
        "".join(context if form == "psm" else context[::-1]) + sentinels.middle + middle
    )
    return doc_id, len(units), form, len(prefix), len(middle), output, text


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    fragments = [
        "word",
        "Z",
        " ",
        "\n",
        "é",
        "😀",
        "@[`{",
        "<",
        "P",
        "S",
        "<M",
        "\x00",
        "x" * 90,
        "7",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 150))) for _ in range(200)
    ]
    texts += [
        None,
        "",
        "a",
        ".",
        "a <S> b",
        "<M>",
        "P> and <",
        f"a {'y' * 5000}.",
        "ab " * 150_000,
    ]
    return [
        *enumerate(texts, -9),
        (None, texts[0]),
        (None, texts[1]),
        (3, "same"),
        (3, "same"),
    ]


def test_output_matches_reference_and_round_trips(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("index", "low", "form", INDEX_COLUMN)}
    )
    result = restore_text(fill_in_middle(docs))
    assert sort_rows(result.select(RESULT_COLUMNS).collect()) == sort_rows(
        reference_fill_in_middle(*row) for row in rows
    )
    assert result.select(
        "index", "low", "digest", INDEX_COLUMN
    ).distinct().collect() == [("mine",) * 4]


def test_staged_index_is_reusable_across_epochs_without_udf_or_shuffle(spark, rows):
    indexed = staged(index_boundaries(documents(spark, rows), max_error=3))
    settings = FimRates(seed=7, percent=50, spm_percent=50), Sentinels(
        "<|pre|>", "<|suf|>", "〈mid〉"
    )
    result = restore_text(transform(indexed, *settings), settings[1]).select(
        RESULT_COLUMNS
    )
    assert sort_rows(result.collect()) == sort_rows(
        reference_fill_in_middle(*row, *settings) for row in rows
    )
    assert not re.search(
        "Python|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("max_error", [0, 5, 127])
def test_predicted_offsets_are_within_max_error_and_lookups_are_exact(
    spark, rows, max_error
):
    indexed = index_boundaries(documents(spark, rows[170:208]), max_error)
    index, rank = F.col(INDEX_COLUMN), F.col("rank")
    ranks = F.explode(F.sequence(F.lit(0), rank_index.last_rank(index)))
    offsets = rank_index.exact_offset(index, rank), rank_index.predicted_offset(
        index, rank
    )
    actual = sorted(
        indexed.withColumn("rank", ranks).select("doc_id", rank, *offsets).collect()
    )
    assert [row[:3] for row in actual] == [
        (doc_id, *boundary)
        for doc_id, text in rows[170:208]
        for boundary in enumerate(
            accumulate(map(len, split_into_units(text)), initial=0)
        )
    ]
    assert max_error / 2 <= max(abs(row[2] - row[3]) for row in actual) <= max_error


def test_evenly_spaced_boundaries_need_one_segment(spark):
    indexed = index_boundaries(documents(spark, [(1, "even text " * 10_000)]))
    assert len(indexed.first()[INDEX_COLUMN].segments) == 1


def test_malformed_outputs_restore_to_null(spark):
    malformed = [
        ("<S>a<P>b<M>c", "psm"),
        ("<P>a<S>b", "psm"),
        (None, "spm"),
        ("a", None),
        ("a", "?"),
    ]
    restored = restore_text(
        spark.createDataFrame(malformed, "output string, form string")
    )
    assert [row.restored for row in restored.collect()] == [None] * 5


@pytest.mark.parametrize(
    "marks", [("#", "##", "m"), ("ab", "bc", "m"), ("||", "s", "m"), ("",)]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="ambiguous"):
        Sentinels(*marks)


def test_empty_table(spark):
    assert restore_text(fill_in_middle(documents(spark, []))).collect() == []
