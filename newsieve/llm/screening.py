"""Join a corpus with decisions about some of its rows, without shuffling the other rows.

A decisions table too large to broadcast is summarised in a Bloom filter of bounded size. Rows that
the filter rules out are not shuffled, and only the rest go through the exact join. This is a split
block Bloom filter stored as a table: a key hashes to one block and to one bit in each of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsieve.llm.staging import fits_broadcast, staged

# Caps the filter size so that its broadcast hash table stays within about 100 MB.
MAX_BLOCKS = 2**20

_WORDS_PER_BLOCK = 4

# The false positive rate is about 0.3% at the target load, and about a third for a full block.
_KEYS_PER_BLOCK = 16
_KEYS_IN_FULL_BLOCK = 96


def filter_by_decisions(
    rows: DataFrame,
    decisions: DataFrame,
    keys: list[str],
    how: str,
    entries_per_row: Column,
) -> DataFrame:
    """Return the ``left`` or ``left_anti`` join of wide `rows` with a materialised `decisions` table.

    `decisions` is broadcast if it is small enough, as measured by `entries_per_row`. Otherwise
    `rows` is scanned twice and only its candidate matches are shuffled. The result is the same
    either way.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"a {how} join doesn't keep the rows without a decision")
    if fits_broadcast(decisions, entries_per_row):
        return rows.join(F.broadcast(decisions), keys, how)
    candidates, non_matches = split_by_bloom_filter(rows, decisions, keys)
    # Force a sort-merge join: Spark estimates from the compressed size and might still broadcast.
    joined = candidates.join(decisions.hint("merge"), keys, how)
    return joined.unionByName(non_matches, allowMissingColumns=True)


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidate matches of a materialised `table` and definite non-matches.

    `rows` is not shuffled. The key columns must have the same types on both sides. Every row is in
    exactly one output, and every true match is in the first. Above about 100 million keys the
    filter would prune too few rows to be worthwhile, so all rows are returned as candidates.
    """
    if rows.select(keys).dtypes != table.select(keys).dtypes:
        raise TypeError(f"equal {keys} of different types would not hash alike")
    n_keys = table.count()
    if n_keys > MAX_BLOCKS * _KEYS_IN_FULL_BLOCK:
        return rows, rows.limit(0)

    block = F.pmod(
        F.xxhash64(*keys), F.lit(min(n_keys // _KEYS_PER_BLOCK + 1, MAX_BLOCKS))
    )
    bits = [
        F.pmod(F.xxhash64(F.lit(word), *keys), F.lit(64)).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    ]
    words = [
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        for bit in bits
    ]
    blocks = staged(
        table.groupBy(block.alias("block")).agg(F.array(words).alias("words"))
    )

    probe_cols = [block.alias("block"), F.array(bits).alias("bits")]
    joined = rows.select(F.struct("*").alias("row"), *probe_cols).join(
        F.broadcast(blocks), "block", "left"
    )
    bit_values = [
        F.getbit(joined["words"][word], joined["bits"][word])
        for word in range(_WORDS_PER_BLOCK)
    ]
    is_candidate = F.least(*bit_values).eqNullSafe(1)
    return joined.where(is_candidate).select("row.*"), joined.where(
        ~is_candidate
    ).select("row.*")
