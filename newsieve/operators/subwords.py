"""WordPiece tokenization with a supplied subword vocabulary.

Text is cleaned and lowercased with Spark built-ins. Spark has no Unicode decomposition or
longest-match lookup, so those two steps run in an Arrow UDF with an LRU cache of space-separated
chunks. The vocabulary is broadcast, so tokens are never shuffled.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import CONTENT_LENGTH, UNK

CONTINUATION_PREFIX = "##"
MAX_WORD_LENGTH = 100
CHUNK_CACHE_SIZE = 2**17

# Characters treated as single-character words: punctuation, ASCII symbols and CJK ideographs.
_STANDALONE_CHARS = (
    r"\p{P}$+<=>^`|~"
    r"\U00003400-\U00004DBF\U00004E00-\U00009FFF\U0000F900-\U0000FAFF"
    r"\U00020000-\U0002A6DF\U0002A700-\U0002CEAF\U0002F800-\U0002FA1F"
)
_WHITESPACE_CHARS = r"\t\n\r\p{Z}"
_WORD_PATTERN = regex.compile(
    rf"[^{_WHITESPACE_CHARS}{_STANDALONE_CHARS}]+|[^{_WHITESPACE_CHARS}]"
)
_ACCENT_PATTERN = regex.compile(r"\p{Mn}")


def clean_text(text: Column | str = "combined") -> Column:
    """Lowercase text and remove replacement, format and control characters, keeping whitespace."""
    return F.lower(F.regexp_replace(text, r"[\x{FFFD}\p{Cc}\p{Cf}&&[^\t\n\r]]", ""))


def subword_ids(
    spark: SparkSession, vocabulary: Mapping[str, int], text: str = "combined"
) -> Column:
    """Tokenize the full text into an array of subword ids; null text yields null."""
    broadcast_vocab = spark.sparkContext.broadcast(dict(vocabulary))

    def tokenize_chunk(chunk: str) -> list[int]:
        return [
            token
            for word in _split_words(chunk)
            for token in _wordpiece_tokenize(word, broadcast_vocab.value)
        ]

    @F.arrow_udf("array<int>")
    def tokenize_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenize_cached = lru_cache(CHUNK_CACHE_SIZE)(tokenize_chunk)
        for texts in batches:
            chunks = pc.split_pattern(texts.fill_null(""), " ")
            encoded_chunks = chunks.flatten().dictionary_encode()
            token_ids = [
                (
                    tokenize_cached(chunk)
                    if len(chunk) <= MAX_WORD_LENGTH
                    else tokenize_chunk(chunk)
                )
                for chunk in encoded_chunks.dictionary.to_pylist()
            ]
            ids_by_chunk = pa.array(token_ids, pa.list_(pa.int32())).take(
                encoded_chunks.indices
            )
            offsets = ids_by_chunk.offsets.take(chunks.offsets)
            yield pa.ListArray.from_arrays(
                offsets, ids_by_chunk.values, mask=texts.is_null()
            )

    return tokenize_texts(clean_text(text))


def count_words(articles: DataFrame) -> DataFrame:
    """Return each distinct normalised `word` with its occurrence count `n`.

    Chunks are aggregated first, so the Python UDF processes each distinct chunk only once.
    """

    @F.arrow_udf("array<string>")
    def split_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [_split_words(chunk) for chunk in chunks.to_pylist()], pa.list_(pa.string())
        )

    chunks = articles.select(F.explode(F.split(clean_text(), " ")).alias("chunk"))
    chunk_counts = chunks.groupBy("chunk").count()
    words = chunk_counts.select(F.explode(split_chunks("chunk")).alias("word"), "count")
    return words.groupBy("word").agg(F.sum("count").alias("n"))


def segment_words(articles: DataFrame, vocabulary: Mapping[str, int]) -> DataFrame:
    """Return the result of `count_words` with each word's `token_ids` added."""
    broadcast_vocab = articles.sparkSession.sparkContext.broadcast(dict(vocabulary))

    @F.arrow_udf("array<bigint>")
    def tokenize_words(words: pa.Array) -> pa.Array:
        token_to_id = broadcast_vocab.value
        token_ids = [
            _wordpiece_tokenize(word, token_to_id) for word in words.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.int64()))

    return count_words(articles).withColumn("token_ids", tokenize_words("word"))


def measure_truncation(articles: DataFrame, vocabulary: Mapping[str, int]) -> DataFrame:
    """Report total, truncated, padding and unknown token counts per label."""
    tokenized_df = articles.select(
        "label", subword_ids(articles.sparkSession, vocabulary).alias("ids")
    )
    length = F.size("ids").cast("bigint")
    excess = length - CONTENT_LENGTH
    return tokenized_df.groupBy("label").agg(
        F.count("*").alias("n_articles"),
        F.count_if(excess > 0).alias("n_truncated"),
        F.sum(length).alias("n_pieces"),
        F.sum(F.greatest(excess, F.lit(0))).alias("n_cut"),
        F.sum(F.greatest(-excess, F.lit(0))).alias("n_padding"),
        F.sum(length - F.size(F.array_remove("ids", UNK))).alias("n_unknown"),
        F.max(length).alias("max_pieces"),
    )


def _split_words(chunk: str) -> list[str]:
    """Strip accents from a cleaned chunk and split it into words."""
    if chunk.isascii():
        return [chunk] if chunk.isalnum() else _WORD_PATTERN.findall(chunk)
    return _WORD_PATTERN.findall(
        _ACCENT_PATTERN.sub("", unicodedata.normalize("NFD", chunk))
    )


def _wordpiece_tokenize(word: str, vocabulary: Mapping[str, int]) -> list[int]:
    """Tokenize a word by greedy longest match; return `[UNK]` if any part has no match."""
    if len(word) > MAX_WORD_LENGTH:
        return [UNK]
    ids, prefix = [], ""
    while word:
        piece = prefix + word
        while piece not in vocabulary and piece != prefix:
            piece = piece[:-1]
        if piece == prefix:
            return [UNK]
        ids.append(vocabulary[piece])
        word = word[len(piece) - len(prefix) :]
        prefix = CONTINUATION_PREFIX
    return ids
