"""Test multi-job workflows against a pure Python reference, and their error handling."""

from threading import Barrier

import numpy as np
import pytest
from newsieve.operators.splits import SplitSizes
from newsieve.plans import corpus, corpus_sql, intake, intake_sql, training, workflows
from newsieve.plans.inputs import read_corpus
from newsieve.session import SMALL_ARROW_BATCH_CONF, unless_configured
from newsieve.sources.store import read_table
from newsieve.streaming.uploads import stream_prepare_uploads
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_rows,
    collect_rows,
    run_sql,
)


def logit(weights, text):
    return weights["(bias)"] + sum(
        weights.get(token, 0) for token in by_hand.tokens(text)
    )


def report(articles, weights):
    """Return rows of split, n, n_genuine, loss, accuracy and the four confusion matrix counts."""
    rows = by_hand.compute_metrics(
        [(a.split, a.label, logit(weights, a.text)) for a in articles]
    )
    return [
        (split, n, metrics[2] + metrics[5], *metrics) for split, n, *metrics in rows
    ]


def test_training_jobs_run_concurrently_and_propagate_failures(spark, out, monkeypatch):
    barrier, observed_settings, (conf_key,) = (
        Barrier(4, timeout=20),
        [],
        SMALL_ARROW_BATCH_CONF,
    )

    def stub_train(session, data_dir, out_dir, recipe):
        with unless_configured(session, SMALL_ARROW_BATCH_CONF):
            barrier.wait()
        observed_settings.append(
            (
                session.conf.get(conf_key),
                session.sparkContext.getLocalProperty("caller"),
            )
        )
        if out_dir.endswith("cnn"):
            raise OSError("disk full")

    for name in ("logistic", "cnn", "rnn", "encoder_head"):
        monkeypatch.setattr(training, f"train_{name}", stub_train)
    spark.sparkContext.setLocalProperty("caller", "comparison")
    try:
        with pytest.raises(OSError, match="disk full"):
            workflows.compare_trained_models(spark, "no input is read", out)
    finally:
        spark.sparkContext.setLocalProperty("caller", None)
    assert observed_settings == [(SMALL_ARROW_BATCH_CONF[conf_key], "comparison")] * 4
    assert spark.conf.get(conf_key, None) is None


@pytest.mark.slow
def test_trained_models_meet_minimum_accuracy_after_reload(spark, medium):
    report_rows = workflows.compare_trained_models(spark, medium).collect()
    for name, min_accuracy in {
        "logistic": 0.7,
        "cnn": 0.6,
        "rnn": 0.6,
        "head": 0.8,
    }.items():
        held_out = [
            row for row in report_rows if row.model == name and row.split != "train"
        ]
        n_correct = sum(row.tp + row.tn for row in held_out)
        n_rows = sum(row.n for row in held_out)
        assert len(held_out) == 2 and n_correct >= min_accuracy * n_rows


def test_retraining_uses_merged_corpus(spark, make_data, tiny, out):
    _, merged_rows = run_sql(corpus_sql.MERGED_CORPUS, tiny)
    tables = {
        table: [(row[1], "", row[2]) for row in merged_rows if row[0] == label]
        for label, table in enumerate(("fake_articles", "genuine_articles"))
    }
    articles = by_hand.load_articles_with_text(make_data(**tables))
    train_articles = [a for a in articles if a.split == "train"]
    terms = by_hand.vocabulary(a.text for a in train_articles)
    x = by_hand.build_count_matrix([a.text for a in train_articles], terms)
    y = np.array([a.label for a in train_articles])
    models = {
        "saved": dict(read_rows(tiny, "term_weights")),
        "retrained": dict(
            zip([*terms, "(bias)"], by_hand.fit_logistic_regression(x, y))
        ),
    }
    upserted_keys = {row[:2] for row in merged_rows if row[3] is not None}
    expected = [
        (
            name,
            *row[:3],
            sum(a.split == row[0] and a[:2] in upserted_keys for a in articles),
            *row[3:],
        )
        for name, weights in models.items()
        for row in report(articles, weights)
    ]
    assert_rows(workflows.retrain_on_merged_corpus(spark, tiny, out), expected, 1e-5)


def test_read_corpus_accepts_stored_corpus_and_streamed_uploads(
    spark, awkward, tmp_path
):
    stored_dir, streamed_dir, shuffled_dir = (str(tmp_path / name) for name in "abc")
    written_df = corpus.labelled_corpus(spark, awkward, stored_dir)
    assert_rows(read_corpus(spark, stored_dir), collect_rows(written_df))
    stream_prepare_uploads(spark, awkward, streamed_dir)
    intake.shuffle_streamed_uploads(spark, streamed_dir, shuffled_dir)
    articles_df = read_corpus(spark, shuffled_dir).select(
        "label", "position", "article_id", "combined"
    )
    assert_matches_sql(articles_df, intake_sql.PREPARED_CORPUS, awkward)
