"""Test scoring, evaluation and gradients of saved models against a per-article reference."""

from collections import Counter
from functools import cache

import numpy as np
import pytest

from newsieve.models import saved
from newsieve.models.saved import ModelError
from newsieve.models.word_count import WordCountModel
from newsieve.operators import partial_sums
from newsieve.operators.partial_sums import sum_over_partitions
from newsieve.plans import gradients, sequences
from newsieve.sources.store import get_latest_version_path, read_table
from newsieve.streaming.feed import stream_latest_verdicts
from tests import by_hand
from tests.support import assert_rows, read_rows, collect_rows


@pytest.fixture(scope="module")
def weights(tiny):
    return by_hand.load_weights(tiny)


@pytest.fixture(scope="module")
def pieces(tiny):
    return by_hand.load_word_pieces(tiny)


@pytest.fixture(scope="module")
def logit(tiny, weights, pieces):
    term_weights = dict(read_rows(tiny, "term_weights"))

    @cache
    def compute_logit(model, text):
        if model == "logistic":
            return term_weights["(bias)"] + sum(
                term_weights.get(token, 0) for token in by_hand.tokens(text)
            )
        return getattr(by_hand, f"{model}_logit")(
            weights, by_hand.encode_padded_sequence(text, pieces)
        )

    return compute_logit


def expected_prediction(z):
    return float(by_hand.sigmoid(z)), int(z >= 0)


def test_streamed_prediction_uses_latest_article_version(spark, awkward, logit):
    distinct_events = set(read_rows(awkward, "article_feed"))
    versions = sorted(distinct_events, key=lambda v: (v[6] is not None, v[6], v[0]))
    version_counts = Counter(version[1] for version in versions)
    expected = []
    for article_id, (event_id, _, title, text, *_) in {
        v[1]: v for v in versions
    }.items():
        is_complete = title is not None and text is not None
        prediction = (
            expected_prediction(logit("cnn", f"{title} {text}"))
            if is_complete
            else (None, None)
        )
        expected.append((article_id, event_id, version_counts[article_id], *prediction))
    assert_rows(stream_latest_verdicts(spark, awkward), expected)


@pytest.mark.parametrize("model", ["cnn", "rnn"])
def test_gradient_matches_finite_differences(
    spark, make_data, tiny, weights, pieces, model
):
    data_dir = make_data(
        **{t: read_rows(tiny, t)[:4] for t in ("genuine_articles", "fake_articles")}
    )
    train_examples = [
        (by_hand.encode_padded_sequence(a.text, pieces), a.label)
        for a in by_hand.load_articles_with_text(data_dir, "train")
    ]
    tensor_names = sorted(
        n for n in weights if n.startswith(model) and not n.endswith("embedding")
    )

    def objective(w):
        losses = [
            by_hand.loss(getattr(by_hand, f"{model}_logit")(w, ids), y)
            for ids, y in train_examples
        ]
        return np.mean(losses) + 0.0025 * sum(
            np.sum(w[name] ** 2) for name in tensor_names
        )

    gradient_rows = sorted(
        collect_rows(getattr(gradients, f"{model}_gradient")(spark, data_dir))
    )
    assert [row[:2] for row in gradient_rows] == [
        (n, i) for n in tensor_names for i in range(weights[n].size)
    ]
    rng = np.random.default_rng(0)
    for name in tensor_names:
        gradient = np.array(
            [value for tensor, _, value in gradient_rows if tensor == name]
        )
        step = 1e-8 * rng.normal(size=weights[name].shape)
        loss_plus, loss_minus = (
            objective(weights | {name: weights[name] + s}) for s in (step, -step)
        )
        assert gradient @ step.ravel() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4, abs=1e-15
        )


@pytest.mark.parametrize("n_tasks", [7, None])
def test_partial_sums_match_whether_collected_or_shuffled(spark, n_tasks):
    def sum_partition(batches):
        total = sum(batch["id"].to_numpy().sum() for batch in batches)
        return {"grid": total * np.arange(3_000.0).reshape(3, -1)}

    shapes = {"absent": (2,), "grid": (3, 1_000)}
    sums = sum_over_partitions(spark.range(0, 5, 1, 7), sum_partition, shapes, n_tasks)
    assert np.array_equal(sums["grid"], 10 * np.arange(3_000.0).reshape(3, -1))
    assert not sums["absent"].any()


def test_tree_aggregation_bounds_fan_in(spark, monkeypatch):
    original_add_blocks = partial_sums._add_blocks
    max_fan_in = 16

    def add_blocks_with_size_limit(batches):
        batches = list(batches)
        n_bytes = sum(
            len(content.as_py()) for batch in batches for content in batch["content"]
        )
        if n_bytes > 8 * max_fan_in:
            raise MemoryError(f"one process was sent {n_bytes} bytes")
        return original_add_blocks(batches)

    def sum_partition(batches):
        return {
            "gradient": sum(batch["id"].to_numpy().sum() for batch in batches)
            * np.arange(6.0)
        }

    monkeypatch.setattr(partial_sums, "MAX_FAN_IN", max_fan_in)
    monkeypatch.setattr(partial_sums, "_add_blocks", add_blocks_with_size_limit)
    sums = sum_over_partitions(
        spark.range(0, 101, 1, 50), sum_partition, {"gradient": (6,)}
    )
    assert np.array_equal(sums["gradient"], 5050 * np.arange(6.0))


def test_load_rejects_model_with_missing_trailing_terms(spark, out):
    WordCountModel(("aa", "bb", "cc"), np.ones(4)).save(spark, out)
    weights_df = spark.read.parquet(
        f"{get_latest_version_path(spark, out)}/term_weights.parquet"
    )
    saved.save_model_tables({"term_weights": weights_df.where("term != 'cc'")}, out)
    with pytest.raises(ModelError, match="2 of its 3 terms"):
        WordCountModel.load(spark, out)


def test_external_embeddings_support_label_in_join_key(spark, awkward, out):
    used_articles = [a for a in by_hand.load_articles(awkward) if a.split != "unused"]
    vectors = [(a.label, a.article_id, [float(a.label)] * 768) for a in used_articles]
    schema = "label int, article_id bigint, embedding array<float>"
    spark.createDataFrame(vectors, schema).write.parquet(out)
    features_df = sequences.encoder_features(spark, awkward, vectors_dir=out)
    assert_rows(features_df.drop("split", "status"), vectors)
