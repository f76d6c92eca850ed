"""Naive, article-at-a-time reference implementations used to verify the library's results."""

import hashlib
import math
import string
import unicodedata
from collections import Counter, namedtuple
from itertools import groupby

import numpy as np

from tests.support import read_rows

Article = namedtuple("Article", "label article_id position split text")


def load_articles(data_dir):
    """Load the articles of both classes and assign each a position and split."""
    rows_by_label = {
        1: read_rows(data_dir, "genuine_articles"),
        0: read_rows(data_dir, "fake_articles"),
    }
    min_size = min(map(len, rows_by_label.values()))
    split_names = (
        ["train"] * (3 * min_size // 4)
        + ["dev"] * (min_size // 8)
        + ["test"] * (min_size // 8)
    )
    articles = []
    for label, rows in rows_by_label.items():
        rows.sort(key=lambda row: hashlib.md5(f"229:{row[0]}".encode()).hexdigest())
        for index, (article_id, title, body, *_) in enumerate(rows):
            text = None if title is None or body is None else f"{title} {body}"
            split = split_names[index] if index < len(split_names) else "unused"
            articles.append(Article(label, article_id, index + 1, split, text))
    return articles


def load_articles_with_text(data_dir, *splits):
    return [
        a
        for a in load_articles(data_dir)
        if a.text is not None and (not splits or a.split in splits)
    ]


def tokens(text):
    runs = groupby(
        text.lower(), lambda c: c == "_" or unicodedata.category(c)[0] in "LN"
    )
    return [
        word
        for word in ("".join(run) for is_word, run in runs if is_word)
        if len(word) > 1
    ]


def vocabulary(texts):
    counts = Counter(token for text in texts for token in tokens(text))
    return sorted(sorted(counts, key=lambda term: (-counts[term], term))[:100])


def build_count_matrix(texts, terms):
    """Return one row of term counts per text, with a final column of ones for the bias."""
    counts = [Counter(tokens(text)) for text in texts]
    return np.array([[row[term] for term in terms] + [1] for row in counts], float)


def load_valid_vectors(data_dir):
    return {
        article_id: np.array(vector)
        for article_id, vector in read_rows(data_dir, "encoder_vectors")
        if vector
        and len(vector) == 768
        and all(x is not None and math.isfinite(x) for x in vector)
    }


def normalise_and_split(text):
    cleaned = ""
    for char in text:
        category = unicodedata.category(char)
        if char in "\t\n\r" or category[0] == "Z":
            cleaned += " "
        elif char != "\N{REPLACEMENT CHARACTER}" and category not in ("Cc", "Cf"):
            cleaned += char
    normalised = ""
    for char in unicodedata.normalize("NFD", cleaned.lower()):
        category = unicodedata.category(char)
        name = unicodedata.name(char, "")
        is_ideograph = name.startswith(
            ("CJK UNIFIED IDEOGRAPH", "CJK COMPATIBILITY IDEOGRAPH")
        )
        if category[0] == "P" or char in string.punctuation or is_ideograph:
            normalised += f" {char} "
        elif category != "Mn":
            normalised += char
    return normalised.split()


def encode_word_pieces(text, pieces):
    def encode_word(word, start=0):
        if start == len(word):
            return []
        for end in range(len(word), start, -1):
            piece = "##" * (start > 0) + word[start:end]
            if piece in pieces:
                suffix_ids = encode_word(word, end)
                return None if suffix_ids is None else [pieces[piece], *suffix_ids]
        return None

    return [
        i
        for w in normalise_and_split(text)
        for i in (len(w) <= 100 and encode_word(w) or [100])
    ]


def encode_padded_sequence(text, pieces):
    return ([101, *encode_word_pieces(text, pieces)[:254], 102] + [0] * 254)[:256]


def load_word_pieces(data_dir):
    return {piece: token_id for token_id, piece in read_rows(data_dir, "word_pieces")}


def load_weights(data_dir):
    layers = read_rows(data_dir, "layer_weights")
    weights = {name: np.reshape(values, dims) for name, dims, values in layers}
    _, cnn, rnn = zip(*sorted(read_rows(data_dir, "token_vectors")))
    return weights | {"cnn.embedding": np.array(cnn), "rnn.embedding": np.array(rnn)}


def sigmoid(z):
    return 0.5 + 0.5 * np.tanh(z / 2)


def loss(z, label):
    return np.logaddexp(0, z * (1 - 2 * np.asarray(label)))


def cnn_logit(w, ids):
    def convolve(layer, inputs):
        padded = np.pad(inputs, ((1, 1), (0, 0)))
        windows = np.array([padded[t : t + 3].T for t in range(len(inputs))])
        return (
            np.tensordot(windows, w[f"{layer}.weight"], ([1, 2], [1, 2]))
            + w[f"{layer}.bias"]
        )

    downsampled = (
        convolve("cnn.conv1", w["cnn.embedding"][ids]).reshape(128, 2, 32).max(axis=1)
    )
    pooled = convolve("cnn.conv2", downsampled).max(axis=0)
    return (w["cnn.out.weight"] @ pooled + w["cnn.out.bias"]).item()


def rnn_logit(w, ids):
    def max_pool_lstm(layer, embeddings):
        h = np.zeros(128)
        c = np.zeros(128)
        max_hidden = np.full(128, -np.inf)
        for x in embeddings:
            input_proj = w[f"{layer}.input.weight"] @ x + w[f"{layer}.input.bias"]
            hidden_proj = w[f"{layer}.hidden.weight"] @ h + w[f"{layer}.hidden.bias"]
            i, f, g, o = (input_proj + hidden_proj).reshape(4, 128)
            c = sigmoid(f) * c + sigmoid(i) * np.tanh(g)
            h = sigmoid(o) * np.tanh(c)
            max_hidden = np.maximum(max_hidden, h)
        return max_hidden

    embeddings = w["rnn.embedding"][ids]
    pooled = np.concatenate(
        [
            max_pool_lstm("rnn.forward", embeddings),
            max_pool_lstm("rnn.backward", embeddings[::-1]),
        ]
    )
    return (w["rnn.out.weight"] @ pooled + w["rnn.out.bias"]).item()


def head_logit(w, vector):
    hidden = w["head.hidden.weight"] @ vector + w["head.hidden.bias"]
    return (w["head.out.weight"] @ hidden + w["head.out.bias"]).item()


def compute_metrics(predictions):
    """Compute (split, n, loss, accuracy, tp, fp, tn, fn) rows from (split, label, logit) triples."""
    metrics = []
    for split in {row[0] for row in predictions} - {"unused"}:
        rows = [(label, z) for name, label, z in predictions if name == split]
        confusion = Counter((int(z >= 0), label) for label, z in rows)
        tp = confusion[1, 1]
        fp = confusion[1, 0]
        tn = confusion[0, 0]
        fn = confusion[0, 1]
        mean_loss = float(np.mean([min(loss(z, label), 100) for label, z in rows]))
        metrics.append(
            (split, len(rows), mean_loss, (tp + tn) / len(rows), tp, fp, tn, fn)
        )
    return metrics


def gradient(x, y, w, decay=0.005):
    return x.T @ (sigmoid(x @ w) - y) / len(y) + decay * w


def objective(x, y, w, decay=0.005):
    return float(loss(x @ w, y).mean() + decay / 2 * w @ w)


def fit_logistic_regression(x, y, decay=0.005):
    w = np.zeros(x.shape[1])
    for _ in range(80):
        p = sigmoid(x @ w)
        hessian = (x.T * p * (1 - p)) @ x / len(y) + decay * np.eye(len(w))
        w -= 0.5 * np.linalg.solve(hessian, gradient(x, y, w, decay))
    assert np.abs(gradient(x, y, w, decay)).max() < 1e-10
    return w


def train_with_model_averaging(articles):
    """Train for 30 epochs on shards of 256 positions and return the history and term weights."""
    train, dev = (
        [a for a in articles if a.split == split] for split in ("train", "dev")
    )
    terms = vocabulary(a.text for a in train)
    x = build_count_matrix([a.text for a in train], terms)
    y = np.array([a.label for a in train])
    x_dev = build_count_matrix([a.text for a in dev], terms)
    positions = np.array([a.position - 1 for a in train])
    global_state, steps, history = np.zeros((3, x.shape[1])), Counter(), []
    for epoch in range(1, 31):
        weighted_sum, predictions = np.zeros_like(global_state), []
        for shard in set(positions // 256):
            w, m, v = global_state
            for batch in sorted(set(positions[positions // 256 == shard] // 16)):
                mask = positions // 16 == batch
                predictions += [
                    ("train", label, z) for label, z in zip(y[mask], x[mask] @ w)
                ]
                g = gradient(x[mask], y[mask], w)
                m = 0.9 * m + 0.1 * g
                v = 0.999 * v + 0.001 * g * g
                steps[shard] += 1
                bias_corrected = m / (1 - 0.9 ** steps[shard]), v / (
                    1 - 0.999 ** steps[shard]
                )
                w = w - 0.0001 * bias_corrected[0] / (np.sqrt(bias_corrected[1]) + 1e-8)
            weighted_sum += np.sum(positions // 256 == shard) * np.array([w, m, v])
        global_state = weighted_sum / len(y)
        predictions += [
            ("dev", a.label, row @ global_state[0]) for a, row in zip(dev, x_dev)
        ]
        history += [(epoch, *row[:4]) for row in compute_metrics(predictions)]
    return history, list(zip([*terms, "(bias)"], global_state[0].tolist()))
