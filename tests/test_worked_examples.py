"""Test jobs against hand-computed results on small synthetic tables."""

import hashlib
import math

import pytest

from newsieve.constants import SPECIAL_TOKENS
from newsieve.plans import corpus, gradients, run_reports, sequences, splits, words
from tests.awkward_rows import NAN, at
from tests.support import assert_rows, read_rows

PIECES = [
    *((token_id, piece) for piece, token_id in SPECIAL_TOKENS.items()),
    (1000, "ab"),
    (1001, "##c"),
]


def md5(*parts):
    return hashlib.md5(":".join(map(str, (229, *parts))).encode()).hexdigest()


# Sorted by shuffle hash: with eight articles, the first six are train, then one dev and one test.
IDS = sorted(range(9), key=md5)


@pytest.fixture(scope="module")
def articles(make_data):
    genuine_texts = [
        "bb cc",
        "BB, x cc aa bb cc",
        *[None] * 4,
        "bb cc zz",
        "zz yy",
        "unused words",
    ]
    fake_texts = ["", *[None] * 5, "!", None]
    fake_titles = ["aa"] * 6 + ["", "aa"]
    return make_data(
        genuine_articles=[(i, "Aa", text) for i, text in zip(IDS, genuine_texts)],
        fake_articles=list(zip(IDS, fake_titles, fake_texts)),
        term_weights=[("aa", 0.0), ("bb", 0.0), ("never", 2.0), ("(bias)", 0.0)],
    )


@pytest.fixture(scope="module")
def logs(make_data):
    entries = [
        ("cnn", "dev", 1, 1, 0.4),
        ("cnn", "dev", 2, 0, 0.3),
        ("cnn", "test", 1, 1, 0.35),
        ("cnn", "test", 2, 0, 0.2),
        ("cnn", "test", 3, 0, 0.9),
        ("rnn", "dev", 1, 1, 0.5),
        ("rnn", "dev", 2, 0, 0.6),
        ("rnn", "dev", 3, 7, 0.8),
        ("rnn", "test", 1, 1, 0.1),
        ("rnn", "test", 1, 1, 0.7),
        ("rnn", "test", 2, 0, NAN),
        ("rnn", "test", 3, None, 0.9),
    ]
    rows = [(score_id, 5, *entry) for score_id, entry in enumerate(entries)]
    return make_data(
        score_log=rows + rows[:3],
        genuine_articles=[(1, "Budget passes", "", None, "daily")],
        fake_articles=[
            (1, "Same id", "", None, "other"),
            (2, "Moon sold", "", None, "daily"),
        ],
    )


def test_split_counts(spark, articles):
    expected = [
        (1, "train", 6, 2, 2 / 3),
        (0, "train", 6, 1, 1 / 3),
        (1, "dev", 1, 1, 0.5),
        (0, "dev", 1, 1, 0.5),
        (1, "test", 1, 1, 1.0),
        (0, "test", 1, 0, 0.0),
        (1, "unused", 1, 1, 1.0),
        (0, "unused", 0, 0, 0.0),
    ]
    assert_rows(splits.split_counts(spark, articles), expected)


def test_epoch_batches(spark, articles):
    keys_by_split = {
        "train": [(1, IDS[0]), (1, IDS[1]), (0, IDS[0])],
        "dev": [(1, IDS[6]), (0, IDS[6])],
        "test": [(1, IDS[7])],
    }
    expected = [
        (epoch, *key, split, 0, slot)
        for split, keys in keys_by_split.items()
        for epoch in (range(1, 31) if split == "train" else [0])
        for slot, key in enumerate(sorted(keys, key=lambda key: md5(epoch, *key)))
    ]
    assert_rows(splits.epoch_batches(spark, articles), expected)


def test_vocabulary_coverage(spark, articles):
    expected = [
        ("train", 1, 2, 9, 9, 0, 0, 1.0),
        ("train", 0, 1, 1, 1, 0, 0, 1.0),
        ("dev", 1, 1, 4, 3, 1, 0, 0.75),
        ("dev", 0, 1, 0, 0, 0, 1, None),
        ("test", 1, 1, 3, 1, 2, 0, 1 / 3),
    ]
    assert_rows(words.vocab_coverage(spark, articles), expected)


def test_trigram_presence(spark, articles):
    expected = [
        (1, IDS[0], "aa bb cc", "train", 2),
        (1, IDS[1], "aa bb cc", "train", 2),
        (1, IDS[1], "bb cc aa", "train", 1),
        (1, IDS[1], "cc aa bb", "train", 1),
        (1, IDS[6], "aa bb cc", "dev", 2),
    ]
    assert_rows(words.trigram_presence(spark, articles), expected)


def test_gradient_step(spark, articles):
    """All scores are 0.5. Genuine texts have aa and bb three times each; the fake has aa once."""
    expected = [
        ("aa", (-1.5 + 0.5) / 3, 0.0001),
        ("bb", -1.5 / 3, 0.0001),
        ("never", 0.01, 1.9999),
        ("(bias)", (-1 + 0.5) / 3, 0.0001),
    ]
    assert_rows(gradients.gradient_step(spark, articles), expected)


def test_truncation_and_pooling(spark, make_data):
    data_dir = make_data(
        genuine_articles=[
            (1, "abc", "zz"),
            (2, "ab " * 254, "abc zz"),
            (3, None, "ab"),
        ],
        fake_articles=[(1, "", "")],
        word_pieces=PIECES,
    )
    expected = [(1, 2, 1, 260, 3, 251, 2, 257), (0, 1, 0, 0, 0, 254, 0, 0)]
    assert_rows(sequences.truncation_report(spark, data_dir), expected)

    vectors = {row[0]: row[2] for row in read_rows(data_dir, "token_vectors")}
    token_ids = {
        (1, 1): [101, 1000, 1001, 100, 102, 0],
        (1, 2): [101, 1000, 102],
        (0, 1): [101, 102, 0],
    }
    pooled = [
        (*key, list(map(max, *(vectors[i] for i in ids))))
        for key, ids in token_ids.items()
    ]
    assert_rows(sequences.embedding_maxpool(spark, data_dir), pooled)


def test_batch_loss(spark, make_data):
    scores = [0.5] * 32 + [NAN, 1.5, 0.25, 0.0]
    data_dir = make_data(
        score_log=[(i, 1, "cnn", "dev", i, 1, p) for i, p in enumerate(scores)]
    )
    ln2 = math.log(2)
    expected = [(0, 32, ln2, 32, ln2), (1, 2, ln2 + 50, 0, (34 * ln2 + 100) / 34)]
    assert_rows(
        run_reports.batch_loss(spark, data_dir),
        [(1, "cnn", "dev", *row) for row in expected],
    )


def test_best_threshold(spark, logs):
    """30/99 is the first threshold above 0.3, and 80/99 the first above 0.8."""
    expected = [
        (5, "cnn", 30, 30 / 99, 1.0, 1, 1, 1, 0),
        (5, "rnn", 80, 80 / 99, 2 / 3, 0, 0, 1, 2),
    ]
    assert_rows(run_reports.best_threshold_confusion(spark, logs), expected)


def test_best_model(spark, logs):
    assert_rows(run_reports.select_best_model(spark, logs), [(5, "cnn", 2, 0.5, 1 / 3)])


def test_model_disagreement(spark, logs):
    assert_rows(
        run_reports.model_disagreement(spark, logs), [(5, "cnn", "rnn", 2, 1, 0, 1, 0)]
    )


def test_accuracy_by_outlet(spark, logs):
    expected = [
        ("cnn", "daily", 2, 2, 0, 1, 0.5),
        ("cnn", "(unknown)", 1, 1, 1, 0, 0.0),
        ("rnn", "daily", 3, 2, 0, 1, 2 / 3),
    ]
    assert_rows(run_reports.accuracy_by_outlet(spark, logs), expected)


def test_worst_errors(spark, logs):
    expected = [
        (5, "cnn", "false_negative", 1, 0, 1, 0.4, "Budget passes"),
        (5, "rnn", "false_positive", 1, 7, 3, 0.8, None),
        (5, "rnn", "false_positive", 2, 6, 2, 0.6, "Moon sold"),
    ]
    assert_rows(run_reports.worst_errors(spark, logs), expected)


def test_best_epoch(spark, make_data):
    batches = [
        (1, "dev", 32, 0.6, 16),
        (2, "train", 32, 0.3, 30),
        (2, "dev", 32, 0.5, 24),
        (2, "dev", 8, 0.25, 8),
        (3, "dev", 32, 0.45, 32),
        (4, "dev", 32, NAN, 0),
    ]
    data_dir = make_data(
        batch_log=[(i, 1, "cnn", *batch) for i, batch in enumerate(batches)] * 2
    )
    assert_rows(
        run_reports.best_epoch(spark, data_dir),
        [(1, "cnn", 2, 0.45, 0.8, 0.3, 3, 0.45)],
    )


def test_merge_feed_into_corpus(spark, make_data):
    versions = [
        (10, 1, "newest", "edit", None, 7, at(2)),
        (11, 1, "undated", "edit", None, 1, None),
        (12, 2, "not", "reviewed", None, None, at(9)),
        (13, 3, "tied", "first", None, 0, at(1)),
        (14, 3, None, "last", None, 1, at(1)),
    ]
    data_dir = make_data(
        genuine_articles=[(1, "a", "b"), (2, "c", "d")],
        fake_articles=[(1, "e", "f")],
        article_feed=[(*version, at(10 + i)) for i, version in enumerate(versions)],
    )
    expected = [(0, 1, "newest edit", 10), (1, 2, "c d", None), (1, 3, None, 14)]
    assert_rows(corpus.merge_feed_into_corpus(spark, data_dir), expected)
