"""Tests for convex model fits against a reference solver, and for the resumable end-to-end run."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsieve.models.pooled import PooledModel
from newsieve.models.trigram import TrigramModel
from newsieve.models.word_count import WordCountModel
from newsieve.operators import newton
from newsieve.operators.corpus import filter_with_text
from newsieve.operators.newton import fit_logistic
from newsieve.plans import end_to_end, fitting
from newsieve.plans.inputs import read_split
from newsieve.sources.store import read_table
from newsieve.sources.tables import SchemaError, create_small_df
from tests import by_hand
from tests.support import (
    assert_rows,
    held_out_accuracy,
    read_rows,
    collect_rows,
    write_rows,
)


class WordCountProblem:
    def __init__(self, texts, labels):
        self.terms = by_hand.vocabulary(texts)
        self.x = by_hand.build_count_matrix(texts, self.terms)
        self.y = np.array(labels)

    @classmethod
    def of(cls, folder):
        train = by_hand.load_articles_with_text(folder, "train")
        return cls([a.text for a in train], [a.label for a in train])

    def logits(self, texts, decay=0.005):
        return by_hand.build_count_matrix(
            texts, self.terms
        ) @ by_hand.fit_logistic_regression(self.x, self.y, decay)


def to_probability(z):
    return float(by_hand.sigmoid(z))


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_gradient_is_zero_at_optimum(spark, request, out, data):
    folder = request.getfixturevalue(data)
    problem = WordCountProblem.of(folder)
    result_df = fitting.logistic_optimum(spark, folder, out)
    terms, indices, weights = zip(*collect_rows(result_df.sort("idx")))
    assert terms == (*problem.terms, "(bias)")
    assert indices == (*range(len(problem.terms)), 100)
    assert (
        np.abs(by_hand.gradient(problem.x, problem.y, np.array(weights))).max() <= 1e-7
    )
    assert read_table(spark, f"{out}/convergence").first().converged


def test_poorly_scaled_fit_converges_unless_max_passes_is_reached(spark):
    rng = np.random.default_rng(4)
    x = (rng.standard_cauchy((40, 6)) * 100).astype(np.float32)
    y = (x[:, 0] + x[:, 1] > 0).astype(np.int32)
    train_df = create_small_df(spark, "label int, features array<float>", y, list(x))
    (fit,) = fit_logistic(train_df, 6)
    assert fit.converged
    assert (
        np.abs(by_hand.gradient(np.c_[x, np.ones(40)], y, fit.parameters)).max() <= 1e-7
    )
    assert not fit_logistic(train_df, 6, max_passes=2)[0].converged


def test_fit_limits_arrow_batch_size_for_wide_rows(spark, monkeypatch):
    to_matrix = newton.to_matrix

    def to_matrix_with_size_check(list_array, width):
        assert list_array.nbytes < 5 * 2**20
        return to_matrix(list_array, width)

    monkeypatch.setattr(newton, "to_matrix", to_matrix_with_size_check)
    label = (F.col("id") % 2).cast("int")
    features = F.array_repeat(label.cast("float"), 768).alias("features")
    train_df = spark.range(0, 4_000, 1, 1).select(label.alias("label"), features)
    assert fit_logistic(train_df, 768, max_passes=1)[0].n_rows == 4_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_reloaded_model_produces_same_scores(spark, tiny):
    held_out = by_hand.load_articles_with_text(tiny, "dev", "test")
    logits = WordCountProblem.of(tiny).logits([a.text for a in held_out])
    result_df = fitting.model_roundtrip(spark, tiny)
    expected = [
        (*a[:2], a.split, to_probability(z), to_probability(z))
        for a, z in zip(held_out, logits)
    ]
    assert_rows(result_df, expected, 1e-5)
    assert result_df.where("score_fitted != score_reloaded").isEmpty()


def test_weight_decay_search_saves_model_with_lowest_dev_loss(spark, small, out):
    problem = WordCountProblem.of(small)
    dev = by_hand.load_articles_with_text(small, "dev")
    rows, weights_by_decay = [], {}
    for candidate, decay in enumerate(fitting.CANDIDATE_DECAYS, 1):
        weights_by_decay[decay] = by_hand.fit_logistic_regression(
            problem.x, problem.y, decay
        )
        losses = by_hand.loss(
            problem.logits([a.text for a in dev], decay), [a.label for a in dev]
        )
        min_objective = by_hand.objective(
            problem.x, problem.y, weights_by_decay[decay], decay
        )
        rows.append(
            (candidate, decay, min_objective, float(np.minimum(losses, 100).mean()))
        )
    best = min(rows, key=lambda row: row[3])
    expected = [(*row, row == best) for row in rows]
    assert_rows(fitting.weight_decay_search(spark, small, out), expected, 1e-5)
    saved_model = WordCountModel.load(spark, f"{out}/model")
    assert saved_model.parameters == pytest.approx(weights_by_decay[best[1]], abs=1e-5)


def test_weight_decay_search_selects_largest_decay_without_dev_rows(
    spark, make_data, tiny
):
    data = make_data(
        **{t: read_rows(tiny, t)[:4] for t in ("genuine_articles", "fake_articles")}
    )
    result_df = fitting.weight_decay_search(spark, data).select(
        "candidate", "dev_loss", "chosen"
    )
    assert_rows(
        result_df, [(candidate, None, candidate == 4) for candidate in range(1, 5)]
    )


@pytest.mark.parametrize("data", ["tiny", "awkward"])
def test_unlabelled_document_scores_match_reference(spark, request, data):
    folder = request.getfixturevalue(data)
    texts = {
        row[0]: row[1] for row in read_rows(folder, "documents") if row[1] is not None
    }
    labels = {
        doc_id: int(quality == 1)
        for doc_id, quality, *_ in read_rows(folder, "labels")
        if quality is not None and doc_id in texts
    }
    unlabelled_ids = sorted(texts.keys() - labels.keys())
    problem = WordCountProblem([texts[i] for i in labels], list(labels.values()))
    logits = problem.logits([texts[i] for i in unlabelled_ids])
    expected = [
        (i, to_probability(z), int(z >= 0)) for i, z in zip(unlabelled_ids, logits)
    ]
    assert_rows(fitting.score_unlabelled_documents(spark, folder), expected, 1e-4)


def test_linear_probe_scores_match_reference(spark, awkward, out):
    vectors = by_hand.load_valid_vectors(awkward)
    articles = [
        a
        for a in by_hand.load_articles(awkward)
        if a.split != "unused" and a.article_id in vectors
    ]
    x = np.array([[*vectors[a.article_id], 1] for a in articles])
    y = np.array([a.label for a in articles])
    train_mask = np.array([a.split == "train" for a in articles])
    logits = x @ by_hand.fit_logistic_regression(x[train_mask], y[train_mask])
    scores_df = fitting.linear_probe(spark, awkward, out).drop("predicted")
    assert_rows(
        scores_df,
        [(*a[:2], a.split, to_probability(z)) for a, z in zip(articles, logits)],
        1e-4,
    )
    expected = by_hand.compute_metrics(
        [(a.split, a.label, z) for a, z in zip(articles, logits)]
    )
    assert_rows(read_table(spark, f"{out}/metrics").drop("n_unscored"), expected, 1e-4)


@pytest.mark.parametrize(
    "job, kind, floor",
    [
        (fitting.trigram_classifier, TrigramModel, 0.7),
        (fitting.pooled_classifier, PooledModel, 0.6),
    ],
)
def test_learned_feature_model_generalises_and_reloads(
    spark, medium, out, job, kind, floor
):
    scores_df = job(spark, medium, out)
    assert held_out_accuracy(scores_df) >= floor
    assert read_table(spark, f"{out}/metrics").count() == 3
    rescored_df = kind.load(spark, f"{out}/model").score(
        filter_with_text(read_split(spark, medium))
    )
    assert_rows(rescored_df.select(scores_df.columns), collect_rows(scores_df))


@pytest.mark.parametrize("job", [fitting.trigram_classifier, fitting.pooled_classifier])
def test_held_out_data_does_not_leak_into_learned_features(
    spark, tiny, other_held_out, job
):
    first_df, second_df = (
        job(spark, data).where("split = 'train'") for data in (tiny, other_held_out)
    )
    assert_rows(first_df, collect_rows(second_df), 1e-6)


def test_trigram_fit_runs_to_convergence(spark, tiny, out):
    fitting.trigram_classifier(spark, tiny, out)
    (fit,) = read_table(spark, f"{out}/convergence").collect()
    assert fit.converged and fit.passes > 20


def expected_report(folder):
    articles = by_hand.load_articles_with_text(folder)
    logits = WordCountProblem.of(folder).logits([a.text for a in articles])
    rows = by_hand.compute_metrics(
        [(a.split, a.label, z) for a, z in zip(articles, logits)]
    )
    return [(split, n, rest[2] + rest[5], *rest) for split, n, *rest in rows]


def test_interrupted_run_reuses_completed_stages(
    spark, tiny, awkward, out, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    def count_attempts(stage):
        return len(list(Path(out, stage).iterdir()))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(end_to_end, "fit_logistic", interrupt)
        end_to_end.corpus_to_report(spark, tiny, out)
    # Remove the commit marker to simulate a partial write of the features stage.
    next(Path(out).glob("features/*/_COMMITTED")).unlink()

    assert_rows(
        end_to_end.corpus_to_report(spark, tiny, out), expected_report(tiny), 1e-5
    )
    assert [
        count_attempts(s) for s in ("corpus", "splits", "vocabulary", "features")
    ] == [1, 1, 1, 2]
    assert_rows(
        end_to_end.corpus_to_report(spark, awkward, out), expected_report(awkward), 1e-5
    )


def test_input_change_with_same_size_triggers_new_run(spark, tmp_path, out):
    def write_articles(table, word):
        path = tmp_path / f"{table}.parquet" / "part-0.parquet"
        write_rows(path, table, [(number, "the", word) for number in range(8)])
        return path.stat().st_size

    def compute_accuracies():
        report_df = end_to_end.corpus_to_report(spark, str(tmp_path), out)
        return {row.accuracy for row in report_df.collect()}

    write_articles("genuine_articles", "true")
    size = write_articles("fake_articles", "hoax")
    assert compute_accuracies() == {1.0}
    assert write_articles("fake_articles", "true") == size
    assert compute_accuracies() == {0.5}


def test_invalid_input_schema_fails_fast(spark, make_data, out):
    data = make_data(genuine_articles=[(1, "a", "b")])
    pq.write_table(
        pa.table({"article_id": ["1"], "title": ["a"]}), f"{data}/fake_articles.parquet"
    )
    with pytest.raises(
        SchemaError, match="article_id is string, expected bigint; text is missing"
    ):
        end_to_end.corpus_to_report(spark, data, out)
    assert not Path(out).exists()
