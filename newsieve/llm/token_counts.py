"""Count tokens using a content-addressed cache, so that the same content is never encoded twice.

The cache is a table of counts keyed by the SHA-256 of a text's normalised content and the tokenizer
version digest. Each run joins its digests to the cache, encodes one copy of each missing text, and
appends the new counts. Recounting a mostly unchanged corpus therefore costs little more than
hashing it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.llm.bpe import CHUNK_BYTES
from newsieve.llm.screening import split_by_bloom_filter
from newsieve.llm.staging import broadcast_if_small, scratch_tables, staged
from newsieve.llm.texts import iter_slices, text_or_empty
from newsieve.llm.token_counters import TokenizerFile
from newsieve.session import get_shuffle_partitions
from newsieve.sources.store import AppendTable

CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens long"

_CACHE_KEY = ["content_digest", "tokenizer_digest"]

# The size of a digest in broadcast entries (pairs of longs).
_ENTRIES_PER_DIGEST = 3


def open_count_cache(spark: SparkSession, cache_dir: str) -> AppendTable:
    """Open the token count cache. It can be shared across corpora, tokenizers and concurrent jobs."""
    return AppendTable(spark, cache_dir, CACHE_SCHEMA)


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cache_hit`` for each row.

    Counts cover the full text and match the tokenizer's library, without added tokens; a special
    token that appears literally in a text counts as one token. Content is normalised only in ways
    that can't change a count: null becomes the empty string, and invalid UTF-8 becomes U+FFFD.
    Every row is returned, including duplicates and regardless of its id. Other columns are ignored,
    and empty input gives empty output. New counts are appended to the cache atomically, so an
    interrupted job leaves it unchanged.
    """
    spark = docs.sparkSession
    cache = open_count_cache(spark, cache_dir)
    version = tokenizer.version
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("content_digest"),
        F.lit(version).alias("tokenizer_digest"),
    )
    rows = staged(
        texts.withColumn("n_bytes", F.octet_length("text").cast("long")).drop("text")
    )

    # Salt the join key with each staged row's file position, so duplicates don't skew the join.
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    salted = rows.withColumn(
        "salt", F.pmod(position_hash, F.lit(get_shuffle_partitions(spark)))
    )
    with scratch_tables(spark) as stage:
        digests = stage(
            salted.groupBy(*_CACHE_KEY).agg(F.collect_set("salt").alias("salts"))
        )
        cached = cache.read().where(F.col("tokenizer_digest") == version)
        counts = stage(_lookup_cached_counts(digests, cached))
        misses = counts.where("NOT cache_hit").drop("n_tokens")
        if not misses.isEmpty():
            new_counts = stage(
                _count_cache_misses(texts, misses.select("content_digest"), tokenizer)
            )
            cache.append(new_counts)
            counts = counts.where("cache_hit").unionByName(
                misses.join(new_counts, _CACHE_KEY)
            )
        counts = staged(counts)

    joined = salted.join(
        counts.withColumn("salt", F.explode("salts")), [*_CACHE_KEY, "salt"]
    )
    return joined.select("doc_id", "n_bytes", "n_tokens", "cache_hit")


def _lookup_cached_counts(digests: DataFrame, cached: DataFrame) -> DataFrame:
    """Add ``cache_hit`` and ``n_tokens``, deduplicating cache rows written by concurrent jobs.

    The digests are broadcast if there are few enough, so a large cache is scanned but not shuffled.
    """
    lookup_keys = broadcast_if_small(
        digests.select(*_CACHE_KEY), F.lit(len(_CACHE_KEY) * _ENTRIES_PER_DIGEST)
    )
    deduplicated = cached.groupBy(*_CACHE_KEY).agg(F.min("n_tokens").alias("n_tokens"))
    counts = digests.join(
        deduplicated.join(lookup_keys, _CACHE_KEY, "left_semi"), _CACHE_KEY, "left"
    )
    return counts.withColumn("cache_hit", F.col("n_tokens").isNotNull())


def _count_cache_misses(
    texts: DataFrame, misses: DataFrame, tokenizer: TokenizerFile
) -> DataFrame:
    """Count tokens for each cache miss and return the new cache rows.

    Each task filters out cache hits with a Bloom filter and deduplicates map-side before the single
    shuffle of texts, which the join reuses. If there are few enough misses they are broadcast, and
    no other texts are shuffled at all.
    """
    candidates, _ = split_by_bloom_filter(texts, misses, ["content_digest"])
    distinct_texts = candidates.groupBy("content_digest").agg(
        F.first("text").alias("text")
    )
    misses = broadcast_if_small(misses, F.lit(_ENTRIES_PER_DIGEST))
    return distinct_texts.join(misses, "content_digest", "left_semi").select(
        "content_digest",
        F.lit(tokenizer.version).alias("tokenizer_digest"),
        _token_count(texts.sparkSession, tokenizer).alias("n_tokens"),
    )


def _token_count(spark: SparkSession, tokenizer: TokenizerFile) -> Column:
    make_counter = tokenizer.broadcast(spark)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or make_counter()
            yield from (
                pa.array(counter(chunk), pa.int64())
                for chunk in iter_slices(texts, CHUNK_BYTES)
            )

    return F.arrow_udf(count_batch_tokens, "long")("text")
