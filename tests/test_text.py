"""Test tokens, subwords, trigrams, sketches and word vectors against a pure Python reference."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsieve.functions.text import tokenize
from newsieve.operators import sketches, subwords, trigrams
from newsieve.operators.terms import fit_sequence_vocabulary
from newsieve.operators.trigrams import get_known_trigrams
from newsieve.operators.word_vectors import learn_vectors
from newsieve.plans import sequences, words
from newsieve.sources.tables import create_small_df
from newsieve.session import unless_configured
from tests import by_hand
from tests.support import assert_rows, collect_rows


def make_texts_df(spark, texts, labels=None):
    return create_small_df(
        spark, "label int, combined string", labels or [1] * len(texts), texts
    )


@pytest.fixture(scope="module")
def scrambled():
    # Random strings of characters with special Unicode casing, decomposition or category rules.
    rng = random.Random(3)
    cased = [0x130, 0x3A3, 0x391, 0x1E9E, 0x1C5, 0x2167, 0x10400]
    decomposing = [0x301, 0x903, 0xD55C, 0xF900, 0x2260, 0x37E]
    whitespace_and_control = [0x3000, 0x2028, 0x85, 0x0B, 0x00, 0x200D, 0xFFFD]
    code_points = [*cased, *decomposing, *whitespace_and_control, 0xB2, 0x20000, 0x3042]
    fragments = [*map(chr, code_points), *"aBé_-' \n#$", "ba", "dror", "skeon"]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(3_000)]


def test_tokens_follow_unicode_rules(spark, scrambled):
    result_df = make_texts_df(spark, scrambled).select("combined", tokenize())
    assert_rows(result_df, [(text, by_hand.tokens(text)) for text in scrambled])


def test_subwords_follow_unicode_rules(spark, tiny, scrambled):
    word_pieces = by_hand.load_word_pieces(tiny)
    texts_df = make_texts_df(spark, [None, *scrambled])
    expected = [
        (text, by_hand.encode_word_pieces(text, word_pieces)) for text in scrambled
    ]
    result_df = texts_df.select("combined", subwords.subword_ids(spark, word_pieces))
    assert_rows(result_df, [(None, None), *expected])
    counts = Counter(
        word for text in scrambled for word in by_hand.normalise_and_split(text)
    )
    assert_rows(
        subwords.segment_words(texts_df, word_pieces).select("word", "n"),
        counts.items(),
    )


def test_subword_ids_match_reference_wordpiece_tokenizer(spark, small):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordPiece(by_hand.load_word_pieces(small))
    )
    tokenizer.normalizer = tokenizers.normalizers.BertNormalizer()
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.BertPreTokenizer()
    expected = [
        (
            a.label,
            a.article_id,
            ([101, *tokenizer.encode(a.text).ids[:254], 102] + [0] * 254)[:256],
        )
        for a in by_hand.load_articles_with_text(small)
    ]
    assert_rows(
        sequences.encode_subword_ids(spark, small).drop("attention_mask"), expected
    )


def test_vocabulary_size_limit_drops_rarest_terms(spark):
    vocabulary_df = fit_sequence_vocabulary(
        make_texts_df(spark, ["cc bb aa zz zz"]), id_count=1_003
    )
    assert_rows(
        vocabulary_df.where("n > 0"),
        [("zz", 1_000, 2), ("aa", 1_001, 1), ("bb", 1_002, 1)],
    )


def test_long_hot_trigram_is_spread_across_partitions(spark):
    phrase = f"{'long' * 500} stock phrase"
    articles_df = spark.range(200).select(
        F.lit(1).alias("label"),
        F.col("id").alias("article_id"),
        F.when(F.col("id") < 150, "train").otherwise("dev").alias("split"),
        F.concat(F.lit(phrase), F.repeat(F.lit(" "), F.col("id").cast("int"))).alias(
            "combined"
        ),
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with unless_configured(spark, conf):
        rows = (
            get_known_trigrams(articles_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert [(row.trigram, row.n_train_articles) for row in rows] == [
        (phrase, 150)
    ] * 200
    assert len({row.task for row in rows}) > 2


@pytest.mark.parametrize("n_common", [0, 5, 1_000])
def test_trigram_counts_are_independent_of_common_trigram_limit(
    spark, monkeypatch, n_common
):
    monkeypatch.setattr(trigrams, "COMMON_TRIGRAMS", n_common)
    monkeypatch.setattr(trigrams, "PROBED_ARTICLES", 20)
    rng, rows, occurrences = random.Random(2), [], []
    for article_id in [*range(60), 3, None]:
        split = rng.choice(["train", "dev"])
        tokens = rng.choices(["aa", "bb", "cc", split], k=rng.randrange(12))
        rows.append((1, article_id, split, " ".join(tokens)))
        article_trigrams = set(map(" ".join, zip(tokens, tokens[1:], tokens[2:])))
        occurrences += [(1, article_id, trigram, split) for trigram in article_trigrams]
    train_counts = Counter(
        trigram for _, _, trigram, split in occurrences if split == "train"
    )
    schema = "label int, article_id bigint, split string, combined string"
    actual = Counter(
        collect_rows(get_known_trigrams(create_small_df(spark, schema, *zip(*rows))))
    )
    assert actual == Counter(
        (*row, train_counts[row[2]]) for row in occurrences if train_counts[row[2]]
    )


def assert_approximate_top_k(estimates, counts):
    max_error = 0.0001 * counts.total()
    assert len(estimates) == min(100, len(counts))
    assert all(
        counts[term] and abs(n - counts[term]) <= max_error
        for term, n in estimates.items()
    )
    max_omitted_count = max(
        (n for term, n in counts.items() if term not in estimates), default=0
    )
    assert max_omitted_count <= min(counts[term] for term in estimates) + 2 * max_error


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_sketch_estimates_are_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    docs = [
        (a.label, by_hand.tokens(a.text))
        for a in by_hand.load_articles_with_text(data_dir)
    ]

    top_terms = collect_rows(words.approx_top_terms(spark, data_dir))
    for label in (0, 1):
        counts = Counter(
            t for doc_label, tokens in docs if doc_label == label for t in tokens
        )
        assert_approximate_top_k(
            {term: n for row_label, term, n in top_terms if row_label == label}, counts
        )

    stats_by_scope = {
        row[0]: row[1:]
        for row in collect_rows(words.approx_distinct_terms(spark, data_dir))
    }
    for scope, labels in {"genuine": {1}, "fake": {0}, "all": {0, 1}}.items():
        token_lists = [tokens for label, tokens in docs if label in labels]
        distinct_terms = {token for tokens in token_lists for token in tokens}
        distinct_trigrams = {
            trigram for t in token_lists for trigram in zip(t, t[1:], t[2:])
        }
        assert stats_by_scope[scope][0] == sum(map(len, token_lists))
        assert stats_by_scope[scope][1:] == pytest.approx(
            (len(distinct_terms), len(distinct_trigrams)), rel=0.05, abs=2
        )

    quantiles = collect_rows(words.approx_length_quantiles(spark, data_dir))
    assert len(quantiles) == 12
    for label, percentile, n, length in quantiles:
        lengths = sorted(
            len(tokens) for doc_label, tokens in docs if doc_label == label
        )
        ranks = [rank for rank, value in enumerate(lengths, 1) if value == length]
        assert n == len(lengths)
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.005 * n + 1


def test_top_terms_are_within_error_bounds_when_sketch_overflows(spark):
    rng = np.random.default_rng(0)
    skewed_texts = [
        " ".join(f"w{n}" for n in rng.zipf(1.05, 1_000)) for _ in range(200)
    ]
    uniform_texts = [
        " ".join(f"u{row}_{n}" for n in range(1_000)) for row in range(120)
    ]
    articles_df = make_texts_df(
        spark,
        skewed_texts + uniform_texts,
        [1] * len(skewed_texts) + [0] * len(uniform_texts),
    )
    top_terms = collect_rows(sketches.estimate_top_terms(articles_df.repartition(2)))
    for label, texts in ((1, skewed_texts), (0, uniform_texts)):
        counts = Counter(" ".join(texts).split())
        assert len(counts) > sketches.MAX_TRACKED_TERMS
        assert_approximate_top_k(
            {term: n for row_label, term, n in top_terms if row_label == label}, counts
        )


def test_top_terms_are_filled_from_sketch_when_frequencies_are_uniform(spark):
    articles_df = make_texts_df(
        spark, [" ".join(f"u{n}" for n in range(100, 900))], [1]
    )
    top_terms_df = sketches.estimate_top_terms(articles_df, size=3, tracked=10)
    assert_rows(top_terms_df, [(1, "u100", 0), (1, "u101", 0), (1, "u102", 0)])


def test_words_with_same_context_get_similar_vectors(spark):
    rng = random.Random(5)
    templates = {
        ("cat", "dog"): "the furry {} sleeps indoors",
        ("bond", "share"): "one risky {} pays well",
    }
    texts = [
        template.format(rng.choice(group))
        for group, template in templates.items()
        for _ in range(400)
    ]
    tokens_df = make_texts_df(spark, [*texts, "alone"]).select(
        F.split("combined", " ").alias("tokens")
    )
    vectors = {
        term: np.array(vector)
        for term, _, vector in collect_rows(learn_vectors(tokens_df))
    }

    def cosine(a, b):
        return (
            vectors[a]
            @ vectors[b]
            / np.linalg.norm(vectors[a])
            / np.linalg.norm(vectors[b])
        )

    assert (
        min(cosine("cat", "dog"), cosine("bond", "share"))
        > 0.95
        > 0.3
        > cosine("cat", "bond")
    )
    assert not vectors["alone"].any()


def test_every_train_term_gets_a_vector(spark, awkward):
    counts = Counter(
        t
        for a in by_hand.load_articles_with_text(awkward, "train")
        for t in by_hand.tokens(a.text)
    )
    vectors_df = sequences.learn_word_vectors(spark, awkward).select(
        "term", "n", F.size("vector")
    )
    assert_rows(vectors_df, [(term, n, 64) for term, n in counts.items()])
