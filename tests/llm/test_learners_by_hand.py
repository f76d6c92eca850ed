"""Test both online learners against dict-based reference implementations.

All texts are synthetic.
"""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from newsieve.llm import language, toxicity
from newsieve.llm.sampling import SampleLimits
from tests.llm.corpora import random_text, random_language_text

BIAS = "(bias)"


def extract_word_features(text):
    words = text.split()
    return {
        *words,
        *((a, gap, b) for gap in (1, 2, 3) for a, b in zip(words, words[gap:])),
    }


def reference_ftrl(texts, labels, config):
    """Train FTRL-Proximal, following Algorithm 1 of McMahan et al. (2013).

    Return a function mapping a text to its probability, and the number of nonzero feature weights.
    """
    doc_freq = Counter(
        feature for text in texts for feature in extract_word_features(text)
    )
    frequent_features = {
        feature for feature, n in doc_freq.items() if n >= config.min_documents
    }
    examples = [extract_word_features(text) & frequent_features for text in texts]
    class_counts = [
        Counter(f for e, y in zip(examples, labels) if y == c for f in e)
        for c in (0, 1)
    ]
    class_shares = [
        (counts.total() + 1) / (class_counts[0].total() + class_counts[1].total() + 2)
        for counts in class_counts
    ]
    x = {BIAS: 1}
    for feature in set().union(*examples):
        clean, toxic = (
            counts[feature] / share + 16
            for counts, share in zip(class_counts, class_shares)
        )
        x[feature] = abs(math.log(toxic / clean))
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(feature):
        l1 = 0 if feature == BIAS else config.l1
        if abs(z[feature]) <= l1:
            return 0
        denominator = (config.beta + math.sqrt(n[feature])) / config.alpha + config.l2
        return -(z[feature] - math.copysign(l1, z[feature])) / denominator

    def predict_proba(features):
        return 1 / (
            1
            + math.exp(-sum(compute_weight(f) * x.get(f, 0) for f in [*features, BIAS]))
        )

    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for i in rng.permutation(len(texts)):
            # Keep the RNG in sync: the learner samples a dropout mask here even when dropout is 0.
            rng.random(len(examples[i]), np.float32)
            error = predict_proba(examples[i]) - labels[i]
            for feature in [*examples[i], BIAS]:
                gradient = error * x[feature]
                sqrt_n_delta = math.sqrt(n[feature] + gradient**2) - math.sqrt(
                    n[feature]
                )
                z[feature] += gradient - sqrt_n_delta / config.alpha * compute_weight(
                    feature
                )
                n[feature] += gradient**2
    return (
        lambda text: predict_proba(extract_word_features(text)),
        sum(compute_weight(f) != 0 for f in x) - 1,
    )


def test_ftrl_matches_reference_over_multiple_epochs():
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(12), 25) for _ in range(300)]
    labels = [int(("w1" in text.split()) != (rng.random() < 0.1)) for text in texts]
    config = toxicity.FtrlConfig(
        alpha=0.7, beta=0.5, l1=0.3, l2=0.2, epochs=4, dropout=0
    )
    model = toxicity.train(pa.array(texts[:250]), labels[:250], config)
    predict_proba, n_weights = reference_ftrl(texts[:250], labels[:250], config)
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        list(map(predict_proba, texts)), abs=1e-6
    )
    assert len(model.features) == n_weights > 10


def reference_subwords(text):
    """Return the character n-grams (n <= 4) that contain a letter and have no interior spaces."""
    padded = " " + "".join(c.lower() if c.isalpha() else " " for c in text) + " "
    n = len(padded)
    ngrams = (
        padded[start:end]
        for start in range(n)
        for end in range(start + 1, min(start + 4, n) + 1)
    )
    return [ngram for ngram in ngrams if ngram.strip() and " " not in ngram[1:-1]]


def bucket(subword):
    value = 1
    for character in subword.replace(" ", "\0"):
        value = ((value ^ value >> 15) + ord(character)) * 0x9E3779B1 % 2**32
    return value >> 14


def test_subword_hashing_matches_reference():
    texts = ["A", "", "12", "Über-all  da", "раНо ми, 文字!", "x" * 9]
    actual = language.hash_subwords(language.normalize_letters(pa.array(texts)))
    assert [row.tolist() for row in actual] == [
        list(map(bucket, reference_subwords(t))) for t in texts
    ]


def test_sgd_on_averaged_embeddings_matches_reference():
    """Each text fits in one passage, and there are too few texts to hold any out for calibration."""
    texts = ["kal", "sch", "aka", "ран", "la"]
    labels = ["aa", "bb", "aa", "cc", "aa"]
    model = language.train(
        pa.array(texts), labels, language.SgdConfig(steps=23, rate=0.4)
    )

    rng = np.random.default_rng(0)
    rng.random(len(texts))
    rng.shuffle(examples := list(zip(texts, labels)))
    output_weights = rng.standard_normal((16, 3), np.float32).astype(float)
    embeddings = defaultdict(lambda: np.zeros(16))

    def mean_embedding(text):
        return np.mean(
            [embeddings[subword] for subword in reference_subwords(text)], axis=0
        )

    for step in range(23):
        text, label = examples[step % 5]
        hidden = mean_embedding(text)
        learning_rate = 0.4 * (1 - step / 23)
        exp_logits = np.exp(hidden @ output_weights)
        error = exp_logits / exp_logits.sum() - [
            lang == label for lang in ("aa", "bb", "cc")
        ]
        for subword in reference_subwords(text):
            embeddings[subword] -= (
                learning_rate * output_weights @ error / len(reference_subwords(text))
            )
        output_weights -= learning_rate * np.outer(hidden, error)

    assert model.output == pytest.approx(output_weights, abs=1e-5)
    for subword, vector in embeddings.items():
        assert model.embeddings[bucket(subword)] == pytest.approx(vector, abs=1e-5)
    buckets = language.hash_subwords(
        language.normalize_letters(pa.array(["Kala, ран"]))
    )
    logits = model.evidence(buckets)[0] / buckets.lengths[0]
    assert logits == pytest.approx(
        mean_embedding("Kala, ран") @ output_weights, abs=1e-5
    )


def test_fit_tolerates_high_cardinality_noisy_labels(spark):
    rng = random.Random(2)
    rows = [
        (i, random_language_text(rng, lang, 30), lang)
        for i, lang in enumerate(["aa", "cc"] * 200)
    ]
    rows += [(1000 + i, f"x{i}", f"typo-{i}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for sample_limit in (8000, 50):
        config = language.SgdConfig(
            steps=10, sample=SampleLimits(sample_limit, text_bytes=2**22)
        )
        model = language.fit_language_model(docs, config)
        assert min(sample_limit // 2, 1501) < len(model.languages) <= sample_limit
