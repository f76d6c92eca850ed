"""Small edge-case tables for the tests. All texts, including corrupted ones, are synthetic.

The logs and the feed are skewed: each has one hot key with about a third of the rows.
"""

import math
import random
from datetime import datetime, timedelta, timezone

NAN, INF = math.nan, math.inf
START = datetime(2024, 1, 1, tzinfo=timezone.utc)
HEADER = "article_id,title,text,subject"
WORDS = "dror skeon skor kim zuam jeov ru ne train run neo 1105 gértréöm vlunzen teskuar".split()

EDGE_CASE_TEXTS = [
    (None, "no title"),
    ("no body", None),
    (None, None),
    ("", ""),
    ("NA", "null"),
    ("a !", "b ? c"),
    ("two", "words"),
    ("  Outer  ", 'spaces,\r\n"quotes" and\ttabs\\ '),
    (
        "Été déjà",
        "e\N{COMBINING ACUTE ACCENT}te\N{COMBINING ACUTE ACCENT} \N{COMBINING TILDE} x_y",
    ),
    (
        "ПРИВЕТ мир",
        "丐代侶 dror丐kim 😀 \N{MATHEMATICAL BOLD SMALL A}\N{FULLWIDTH DIGIT ONE}",
    ),
    (
        "soft\xadhyphen",
        "zero\N{ZERO WIDTH SPACE}width bell\x07 nb\xa0sp \N{REPLACEMENT CHARACTER}",
    ),
    ("[SEP] [CLS]", "##ba (bias) $5+3=8 don't re-run…"),
    ("long", "ba" * 50 + " " + "ba" * 50 + "n"),
    *(("dror", "dror " * (count - 1)) for count in (253, 254, 255, 4_000)),
]


def tables():
    rng = random.Random(7)
    return {
        "genuine_articles": _articles(rng, range(1, 49), WORDS[:11]),
        "fake_articles": _articles(rng, [*range(40, 90), -5, 2**63 - 1], WORDS[4:]),
        "csv_uploads": _make_upload_rows(),
        "article_feed": _make_feed_rows(rng),
        "encoder_vectors": _vectors(rng),
        "score_log": _make_score_log_rows(rng),
        "batch_log": _make_batch_log_rows(rng),
        "documents": [
            (i, _random_text(rng, WORDS[i % 2 :: 2]) if i % 9 else None)
            for i in range(60)
        ],
        "labels": [(i, [0, 1, 2, 1, None][i % 5]) for i in range(20, 70)],
    }


def at(hours):
    return None if hours is None else START + timedelta(hours=hours)


def _random_text(rng, words):
    return " ".join(rng.choices(words, k=rng.randint(3, 40)))


def _articles(rng, ids, words):
    texts = EDGE_CASE_TEXTS + [("Same story", _random_text(rng, words)) for _ in ids]
    outlets = ["a.example", "A.example", "(unknown)", None]
    return [(i, *text, "news", rng.choice(outlets)) for i, text in zip(ids, texts)]


def _make_upload_rows():
    file_contents = [
        "",
        HEADER,
        HEADER + "\r\n",
        "\n" + HEADER + "\n1,a,b,c\n",
        HEADER + ",date\n1,a,b,c,d\n",
        '"article_id",title,text,subject\n1,a,b,c\n',
        HEADER
        + '\n1,"he said ""hi""\n\nline two, x", back\\slash\\ ,"ends in \\"\n\n2,a,b',
        HEADER
        + '\r\n3,NA,"N/A",#N/A N/A\r\n\r\n4,"",,null\n5, NA ,none,"""q"""\r\n6\r\n7,t',
        HEADER
        + '\n1,a,b,c,\n1,a,b,c,d,e\n,,,,\nx1,a,b,c\n1.0,a\n-1,a\n 1,a\n""\n   \n,\n"8\n",a',
        HEADER
        + f"\n{'9' * 18},a,b,c\n{'9' * 19},a,b,c\n007,#a,\"\"\"\",é😀\n١٢,a,b,c\n{HEADER}\n",
        HEADER + "\n" + "42,same,story,x\n42,same,Story,x\n42,same,,x\n" * 6,
        HEADER + '\n9,big,"' + 'word, ""and""\n' * 20_000 + '",x\n',
    ]
    classes = ["genuine", "fake", "Genuine", "../é" * 100]
    pairs = ((name, text) for name in classes for text in file_contents)
    return [(i, name, at(i % 7), text) for i, (name, text) in enumerate(pairs)]


def _make_feed_rows(rng):
    rows = []
    for event_id in range(150):
        article_id = 45 if event_id % 3 == 0 else rng.randint(30, 100)
        text = (
            rng.choice(EDGE_CASE_TEXTS)
            if event_id % 4 == 0
            else ("Edit", _random_text(rng, WORDS))
        )
        outlet = rng.choice(["a.example", None])
        label = rng.choice([0, 1, 1, 7, None, None])
        edited_at = at(rng.choice([None, -500_000.5, 0, 23.999, 24, 30]))
        rows.append(
            (
                event_id,
                article_id,
                *text,
                outlet,
                label,
                edited_at,
                at(rng.randint(0, 99)),
            )
        )
    return rows + rng.choices(rows, k=30)


def _vectors(rng):
    def random_vector():
        return [rng.randint(-4, 4) / 8 for _ in range(768)]

    invalid_vectors = [
        None,
        [],
        random_vector()[1:],
        [*random_vector(), 0.0],
        [None] * 768,
    ]
    invalid_vectors += [[*random_vector()[1:], last] for last in (None, NAN, INF, -INF)]
    rows = list(
        enumerate(invalid_vectors + [random_vector() for _ in range(75)], start=3)
    ) + [(999, random_vector())]
    return rows + rows[::4]


def _pick_run_and_model(rng, index, runs):
    return (
        (rng.randint(1, runs), rng.choice(["cnn", "rnn", "Z"]))
        if index % 3
        else (1, "cnn")
    )


def _make_score_log_rows(rng):
    edge_scores = [0.0, -0.0, 0.5, 1.0, 1e-300, NAN, INF, -INF, -1.0, 3.5, None]
    grid_scores = [
        math.nextafter(i / 99, toward) for i in range(100) for toward in (-1, i / 99, 2)
    ]
    rows = []
    for index in range(3_000):
        training_key = _pick_run_and_model(rng, index, runs=6)
        split = rng.choice(["train", "dev", "dev", "test", "test", "Dev"])
        score = rng.choice(
            [rng.choice(edge_scores), rng.choice(grid_scores), rng.random()]
        )
        score_id = rng.choice([index, rng.getrandbits(64) - 2**63])
        label = rng.choice([0, 0, 1, 1, 1, 2, None])
        rows.append(
            (
                score_id,
                *training_key,
                split,
                rng.randint(30, 95),
                label,
                score,
                at(index % 50),
            )
        )
    single_row_runs = [
        (7, "dev", 1, 0.2),
        (8, "test", 0, 0.9),
        (9, "dev", 0, NAN),
        (10, "dev", None, 0.3),
    ]
    rows += [
        (-run, run, "cnn", split, 1, *label_and_score, at(0))
        for run, split, *label_and_score in single_row_runs
    ]
    return rows + rows[::10] + rows[:1] * 500


def _make_batch_log_rows(rng):
    rows = []
    for batch_id in range(600):
        training_key = _pick_run_and_model(rng, batch_id, runs=12)
        epoch = rng.randint(1, 5)
        split = rng.choice(["train", "dev", "test"])
        n_rows = rng.choice([32, 32, 5, 0, -1])
        loss = rng.choice(
            [None, NAN, INF, -INF, *[0.25] * 12, *(rng.random() for _ in range(12))]
        )
        metrics = (n_rows, loss, rng.randint(0, max(n_rows, 0)))
        rows.append(
            (batch_id, *training_key, epoch, split, *metrics, at(rng.randint(0, 50)))
        )
    return rows + rows[::7]
