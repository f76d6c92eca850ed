"""Tests for the language and toxicity classifiers, using synthetic languages and toxic phrases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsieve.llm import language, toxicity
from newsieve.llm.sampling import SampleLimits, select_row_metadata, fit_on_sample
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    sort_rows,
    random_text,
    random_language_text,
    with_conflicting_columns,
)

FAST_SGD = language.SgdConfig(steps=4000)


def make_comment(rng, is_toxic):
    """Build a comment with a toxic unigram, bigram or skip-gram, or a benign counterpart."""
    filler = random_text(rng, 1, 300)
    toxic_phrases = ["“Blockhead!”", "get lost", f"shut {filler} up"]
    benign_phrases = [filler, "lost get", f"up {filler} shut"]
    return f"{random_text(rng, 20, 300)} {rng.choice(toxic_phrases if is_toxic else benign_phrases)} {random_text(rng, 9, 300)}"


@pytest.fixture(scope="module")
def spoken(spark):
    rng = random.Random(1)
    rows = [
        (i, random_language_text(rng, lang, 150), lang)
        for i, lang in enumerate(list(SYLLABLES) * 60)
    ]
    rows += [
        (900, None, "dd"),
        (901, "123", "dd"),
        (None, "kalo", "aa"),
        (902, "zzz", None),
    ]
    docs = spark.createDataFrame(
        [*rows, rows[0]], "doc_id long, text string, lang string"
    )
    return with_conflicting_columns(docs)


@pytest.fixture(scope="module")
def language_model(spoken):
    return language.fit_language_model(spoken, FAST_SGD)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(2)
    rows = [(doc_id, make_comment(rng, doc_id % 4 == 0)) for doc_id in range(1200)]
    rows += [(None, "blockhead"), (1201, None), rows[0]]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1300)]
    label_rows += [(1, None), (2, 7), (None, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    docs = documents(spark, rows)
    return toxicity.fit_toxicity_model(
        with_conflicting_columns(docs), with_conflicting_columns(labels)
    )


def test_predicts_language_of_unseen_texts(language_model):
    rng = random.Random(3)
    langs = list(SYLLABLES) * 100
    predictions = language_model.predict(
        pa.array(random_language_text(rng, lang, 8).upper() for lang in langs), 0.65
    )
    assert language_model.languages == list(SYLLABLES)
    assert predictions.field("lang_pred").to_pylist() == langs
    assert not any(predictions.field("rejected").to_pylist())


def test_confidence_is_calibrated_and_ambiguous_words_are_rejected(language_model):
    rng = random.Random(4)
    langs = np.array(["aa", "bb"] * 1500)
    predictions = language_model.predict(
        pa.array(random_language_text(rng, lang, 1) for lang in langs), 0.8
    )
    predicted_langs, scores, rejected = (
        np.array(field.to_pylist()) for field in predictions.flatten()
    )
    correct = predicted_langs == langs
    assert correct.mean() < 0.97 and scores.mean() == pytest.approx(
        correct.mean(), abs=0.04
    )
    assert correct[~rejected].mean() > correct.mean() > correct[rejected].mean() + 0.2


def test_language_identification_handles_edge_cases(spark, language_model):
    mixed_language_text = "kalo mitu " * 1000 + "schöber unach " * 50_000
    rows = [(1, None), (2, ""), (3, "12 ?! 😀"), *[(None, "рано")] * 2]
    rows += [(4, mixed_language_text), (5, "未知の文字 ka")]
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = language.identify_languages(docs, language_model).collect()
    assert sort_rows(
        (r.doc_id, r.lang_pred, r.score > 0, r.rejected) for r in predictions
    ) == [
        *[(doc_id, "und", False, True) for doc_id in (1, 2, 3)],
        (4, "bb", True, False),
        (5, "aa", True, True),
        *[(None, "cc", True, False)] * 2,
    ]
    accepted_rows = (
        language.drop_rejected(docs, language_model)
        .select("doc_id", "rejected")
        .collect()
    )
    assert sort_rows(accepted_rows) == [(4, "mine"), (None, "mine"), (None, "mine")]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    """Each text uses a unique character, so the learned alphabet shows which were sampled."""
    rows = [
        (i, chr(0x4E00 + i) * 10, "rare" if i < 30 else "common") for i in range(1000)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    config = language.SgdConfig(
        steps=10, sample=SampleLimits(documents=100, text_bytes=1200)
    )
    model_a, model_b = (
        language.fit_language_model(docs.repartition(n), config) for n in (1, 5)
    )
    assert np.bincount(model_a.alphabet >= 0x4E00 + 30).tolist() == [20, 20]
    assert np.array_equal(model_a.embeddings, model_b.embeddings)


def test_language_with_only_oversized_texts_is_trained_on_shortest(spark):
    rows = [(1, "kalo mitu " * 20, "aa"), (2, "zyx " * 900, "aa")]
    rows += [(3, "", "cc"), (4, "рано миту " * 100, "cc"), (5, "рано ю " * 900, "cc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    config = language.SgdConfig(
        steps=200, sample=SampleLimits(documents=100, text_bytes=1000)
    )
    model = language.fit_language_model(docs, config)
    assert set(map(chr, model.alphabet)) == set("kalomitu" + "раномиту")
    predictions = model.predict(
        pa.array(["mitu kalo", rows[-1][1]]), language.MIN_CONFIDENCE
    )
    assert predictions.field("lang_pred").to_pylist() == ["aa", "cc"]
    assert not any(predictions.field("rejected").to_pylist())


def test_learns_toxic_unigrams_bigrams_and_skip_grams_with_sparse_weights(
    toxicity_model,
):
    rng = random.Random(5)
    expected = [True, False] * 200
    scores = toxicity_model.probabilities(
        pa.array(make_comment(rng, is_toxic) for is_toxic in expected)
    )
    assert (scores >= 0.5).tolist() == expected
    assert 3 <= len(toxicity_model.features) < 50


def test_ftrl_step_matches_closed_form():
    """With one example and one feature, the gradient is -x / 2, which determines the weight."""
    config = toxicity.FtrlConfig(
        alpha=2, beta=1, l1=0.01, l2=3, epochs=1, min_documents=1, dropout=0
    )
    model = toxicity.train(pa.array(["word"]), [1], config)
    x = np.log((3 / 2 + 16) / 16)
    assert model.weights == pytest.approx([x * (x / 2 - 0.01) / ((1 + x / 2) / 2 + 3)])
    assert model.bias == pytest.approx(0.5 / (1.5 / 2 + 3))


def test_toxicity_scoring_handles_edge_cases(spark, toxicity_model):
    rows = [(1, None), (2, ""), (3, "get"), (4, "lost")]
    rows += [(None, "so " * 500_000 + "get lost")] * 2
    docs = with_conflicting_columns(documents(spark, rows, 1))
    scored_df = toxicity.score_toxicity(docs, toxicity_model).select(
        "doc_id", F.round("score")
    )
    assert sort_rows(scored_df.collect()) == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 0),
        (None, 1),
        (None, 1),
    ]


def test_handles_empty_training_and_scoring_input(spark):
    empty_df = documents(spark, [])
    single_row_df = documents(spark, [(1, "word")])
    untrained_model = toxicity.fit_toxicity_model(
        empty_df, empty_df.withColumn("toxic", F.lit(1))
    )
    assert toxicity.score_toxicity(single_row_df, untrained_model).first().score == 0.5
    assert toxicity.score_toxicity(empty_df, untrained_model).collect() == []
    untrained_model = language.fit_language_model(
        empty_df.withColumn("lang", F.lit("aa"))
    )
    assert language.identify_languages(single_row_df, untrained_model).first()[2:] == (
        "und",
        0,
        True,
    )
    assert language.identify_languages(empty_df, untrained_model).collect() == []


@pytest.mark.parametrize("n_learned", [2**10, 2**18])
def test_fitted_model_is_collected_in_small_chunks(spark, monkeypatch, n_learned):
    embeddings = np.zeros((2**18, 16), np.float32)
    embeddings[:n_learned] = np.random.default_rng(0).standard_normal((n_learned, 16))
    docs = documents(spark, [(1, "word")])
    chunk_sizes = []
    original_collect = type(docs).collect

    def spy_collect(df):
        rows = original_collect(df)
        chunk_sizes.extend(
            len(value) for row in rows for value in row if isinstance(value, bytes)
        )
        return rows

    def fit(texts, labels):
        return language.LanguageModel(
            labels, np.arange(3), embeddings, np.ones((16, 1))
        )

    monkeypatch.setattr(type(docs), "collect", spy_collect)
    labelled_df = select_row_metadata(docs, F.lit("aa").alias("label"))
    model = fit_on_sample(
        docs, labelled_df, SampleLimits(1, 100), fit, language.LanguageModel
    )
    assert model.digest() == fit(None, ["aa"]).digest()
    assert max(chunk_sizes) <= 2**16
    assert sum(chunk_sizes) < embeddings[:n_learned].nbytes + 2**17
