"""Jobs that build token sequences and embeddings as inputs for the neural models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import ARTICLE_KEY, SEQUENCE_LENGTH, UNK
from newsieve.functions.text import tokenize
from newsieve.models.neural import load_token_vectors, with_subword_features
from newsieve.models.saved import load_subword_vocab, save_model_tables
from newsieve.networks.recurrent import Recurrent
from newsieve.operators import subwords
from newsieve.operators.corpus import filter_with_text
from newsieve.operators.encoder_vectors import OK, checked, vector_key, with_vectors
from newsieve.operators.sequences import max_pool_embeddings, with_sequence, word_ids
from newsieve.operators.shards import power_of_two
from newsieve.operators.splits import SplitSizes
from newsieve.operators.subword_learning import learn_pieces
from newsieve.operators.terms import fit_sequence_vocabulary
from newsieve.operators.training import Recipe
from newsieve.operators.word_vectors import learn_vectors
from newsieve.plans.inputs import read_split, read_texts, read_vectors, train_texts
from newsieve.sources.buckets import write_bucketed
from newsieve.sources.files import resolve_output_dir
from newsieve.sources.store import replace_table

# Each bucket holds about 200 MB of vectors, enough for several training shards.
ROWS_PER_BUCKET = 2**16


def learn_subword_vocab(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: SplitSizes | None = None,
) -> DataFrame:
    """Learn up to 30,522 subword tokens from the train texts by merging the most frequent pairs.

    Writes the `vocabulary` directory, which encoding and training jobs accept as `pieces_path`.
    """
    vocabulary = learn_pieces(
        subwords.count_words(train_texts(read_split(spark, data_dir, sizes)))
    )
    save_model_tables(
        {"word_pieces": vocabulary}, f"{resolve_output_dir(spark, out_dir)}/vocabulary"
    )
    return vocabulary


def subword_segments(
    spark: SparkSession, data_dir: str, pieces_path: str | None = None
) -> DataFrame:
    """Normalise the corpus's words and segment each into subwords from the given vocabulary."""
    vocabulary = load_subword_vocab(spark, pieces_path or data_dir)
    return subwords.segment_words(read_texts(spark, data_dir), vocabulary)


def encode_subword_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pieces_path: str | None = None,
) -> DataFrame:
    """Encode every article as 256 subword ids with a mask; write `encoded` for reuse."""
    ids = subwords.subword_ids(
        spark, load_subword_vocab(spark, pieces_path or data_dir)
    )
    encoded = with_sequence(read_texts(spark, data_dir), ids).drop("combined")
    return replace_table(encoded, f"{resolve_output_dir(spark, out_dir)}/encoded")


def truncation_report(
    spark: SparkSession, data_dir: str, pieces_path: str | None = None
) -> DataFrame:
    """Report truncation, padding and unknown tokens per class at a sequence length of 256."""
    vocabulary = load_subword_vocab(spark, pieces_path or data_dir)
    return subwords.measure_truncation(read_texts(spark, data_dir), vocabulary)


def sequence_vocab(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit word-level ids on train, for users without a subword vocabulary; write `vocabulary`."""
    vocabulary = fit_sequence_vocabulary(train_texts(read_split(spark, data_dir)))
    return replace_table(vocabulary, f"{resolve_output_dir(spark, out_dir)}/vocabulary")


def encode_word_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all three splits as 256 word-level ids with a mask, using the train vocabulary."""
    articles = filter_with_text(read_split(spark, data_dir))
    ids = word_ids(fit_sequence_vocabulary(train_texts(articles)))
    n_unknown = SEQUENCE_LENGTH - F.size(F.array_remove("input_ids", UNK))
    return (
        with_sequence(articles, ids).drop("combined").withColumn("n_unknown", n_unknown)
    )


def embedding_maxpool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max-pool each article's token embeddings from the saved RNN."""
    encoded = with_subword_features(
        read_texts(spark, data_dir), load_subword_vocab(spark, data_dir)
    )
    pooled = max_pool_embeddings(
        spark, load_token_vectors(spark, data_dir, Recurrent()), "features"
    )
    return encoded.select(*ARTICLE_KEY, pooled.alias("pooled"))


def learn_word_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn a 64-dimensional embedding per train term from its context; write `word_vectors`."""
    texts = train_texts(read_split(spark, data_dir)).select(tokenize().alias("tokens"))
    return replace_table(
        learn_vectors(texts), f"{resolve_output_dir(spark, out_dir)}/word_vectors"
    )


def store_encoder_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Deduplicate encoder vectors, write them bucketed by key and return them with their status.

    Jobs that use the `vectors` output as their `vectors_dir` shuffle only the article keys in the
    join, never the vectors.
    """
    vectors = read_vectors(spark, data_dir, vectors_dir)
    key_cols = vector_key(vectors)
    table_dir = f"{resolve_output_dir(spark, out_dir)}/vectors"
    n_buckets = power_of_two(max(Recipe.min_shards, vectors.count() / ROWS_PER_BUCKET))
    deduplicated = vectors.select(*key_cols, "embedding").dropDuplicates(key_cols)
    return checked(write_bucketed(deduplicated, table_dir, key_cols, n_buckets))


def encoder_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vectors_dir: str | None = None,
) -> DataFrame:
    """Join the frozen encoder's vectors to the split articles and flag missing or invalid ones.

    `features` is partitioned by status and split, so ``status=ok/split=train`` holds the valid
    train vectors. Articles that need re-encoding are written to `to_encode`.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    joined = with_vectors(
        read_split(spark, data_dir), read_vectors(spark, data_dir, vectors_dir)
    )
    stored = replace_table(
        joined, f"{out_dir}/features", partition_by=["status", "split"]
    )
    replace_table(
        stored.where(F.col("status") != OK).drop("features"), f"{out_dir}/to_encode"
    )
    return stored
