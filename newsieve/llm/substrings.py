"""Finding and removing repeated passages by level-wise doubling.

A window of words can only repeat if all shorter windows inside it do. So short windows are counted
over the whole corpus, only the passages made of repeated ones go on to the next level, and there
the windows are twice as long. Each level is a table of passages, smaller than the one before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.llm import copies
from newsieve.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    run_start_mask,
    concat_ranges,
    runs,
)
from newsieve.llm.exchange import (
    BLOCK_BYTES,
    ExchangeProtocol,
    count_fingerprints,
    run_exchange,
)
from newsieve.llm.screening import filter_by_decisions
from newsieve.llm.staging import Stage, scratch_tables, staged
from newsieve.llm.texts import row_keys, iter_slices, text_or_empty
from newsieve.llm.words import WordSpans, shingle_hashes

# Shorter windows repeat by chance so often that a level for them would rule out little.
FIRST_WINDOW = 5

_PASSAGE_SCHEMA = "order_id long, text_key long, first_word long, text string"
_CUT_SCHEMA = "order_id long, text_key long, first_word long, n_words long"
_OCCURRENCE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("order_id", "<i8"), ("word", "<u4")]
)


def remove_repeats(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a run of `window` words that also starts earlier in the corpus.

    Words are what stands between ASCII white space, compared unchanged. Earlier means a smaller
    ``doc_id``, or the same id and an earlier word. Windows are judged on the input. The doubling
    ends when no passage survives or at `window` words, since any longer repeat is covered by
    repeats of that length. The last level compares 128-bit fingerprints.

    Returns all rows with ``text`` cut, plus ``n_words`` (before cutting) and ``n_removed``. A cut
    takes the white space up to the next word with it; everything else stays as it is. Null and
    empty texts have no words and stay. A null id counts as the largest. Rows equal in id and text
    are one document listed twice: neither is earlier, and both get the same result. Other columns
    are kept unless they have a result's name, and an empty table stays empty.
    """
    row = F.col("row").withField("n_words", F.col("n_words"))
    row = row.withField("n_removed", F.col("n_removed"))
    return (
        _remove_repeats_from_rows(docs, window, block_bytes)
        .select(row.alias("row"))
        .select("row.*")
    )


def without_repeats(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """`remove_repeats` as a filter: no column is added, and a row that loses all its words goes."""
    something_left = (F.col("n_removed") < F.col("n_words")) | (F.col("n_words") == 0)
    return (
        _remove_repeats_from_rows(docs, window, block_bytes)
        .where(something_left)
        .select("row.*")
    )


def longest_repeats(
    docs: DataFrame, first_window: int = FIRST_WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Double the window until no passage survives, to show how long the corpus's repeats are.

    Returns ``doc_id`` and ``window`` for each document that has a repeat: the longest of the
    doubled lengths at which one of its windows occurs twice. Its longest repeat is shorter than
    twice that. Rows without an id take no part, and a repeated row repeats all its words.
    """
    lengths = (first_window * 2**level for level in count())
    passages = _to_passages(docs.where(F.col("doc_id").isNotNull()), listings=2)
    reached = docs.sparkSession.createDataFrame([], "doc_id long, window long")
    with scratch_tables(docs.sparkSession) as stage:
        for length, survivors in _iter_window_levels(
            passages, lengths, first_window, stage, block_bytes
        ):
            reached = reached.union(survivors.select("order_id", F.lit(length)))
        return staged(reached.groupBy("doc_id").agg(F.max("window").alias("window")))


def _remove_repeats_from_rows(
    docs: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Each ``row`` as a struct with its text cut, beside its ``n_words`` and ``n_removed``."""
    if window < 1:
        raise ValueError("a window has at least one word")
    lengths = [window]
    while lengths[0] >= 2 * FIRST_WINDOW:
        lengths.insert(0, (lengths[0] + 1) // 2)

    with scratch_tables(docs.sparkSession) as stage:
        candidates = _to_passages(docs, listings=1)
        for _, survivors in _iter_window_levels(
            candidates, lengths[:-1], window, stage, block_bytes
        ):
            candidates = survivors
        cuts = staged(
            _find_later_occurrences(candidates, window, block_bytes)
            .groupBy("order_id", "text_key")
            .agg(F.collect_set(F.struct("first_word", "n_words")).alias("cuts"))
        )

    # Marked as it is, the function isn't run a second time for a filter on its result.
    cut = F.arrow_udf(
        _apply_cuts_to_batches, "text string, n_words long, n_removed long"
    ).asNondeterministic()
    rows = docs.select(F.struct("*").alias("row"), *row_keys())
    joined = filter_by_decisions(
        rows, cuts, ["order_id", "text_key"], "left", 1 + F.size("cuts")
    )
    result = joined.withColumn(
        "cut", cut(text_or_empty("row.text"), F.coalesce("cuts", F.array()))
    )
    row = F.col("row").withField("text", F.coalesce("cut.text", "row.text"))
    return result.select(row.alias("row"), "cut.n_words", "cut.n_removed")


def _to_passages(docs: DataFrame, listings: int) -> DataFrame:
    """Each whole text as one passage. Of a repeated row, only so many `listings` can matter."""
    first_word = F.lit(0).cast("long").alias("first_word")
    passages = docs.select(*row_keys(), first_word, text_or_empty().alias("text"))
    return copies.limit_duplicates(passages, "order_id", listings)


def _iter_window_levels(
    passages: DataFrame,
    lengths: Iterable[int],
    min_words: int,
    stage: Stage,
    block_bytes: int,
) -> Iterator[tuple[int, DataFrame]]:
    """Each window length with the passages that survive it, up to the first that none survives."""
    for length in lengths:
        passages = stage(_find_repeated_spans(passages, length, min_words, block_bytes))
        yield length, passages
        if passages.isEmpty():
            return


def _find_repeated_spans(
    passages: DataFrame, length: int, min_words: int, block_bytes: int
) -> DataFrame:
    """The stretches of at least `min_words` words in which every window of `length` repeats."""

    def fingerprints_of(block: pa.Table) -> RaggedArray:
        return shingle_hashes(_split_words(block).hashes(), length)

    def narrow(
        block: pa.Table, fingerprints: RaggedArray, counts: np.ndarray
    ) -> pa.Table:
        stretches = _windows_to_word_ranges(
            RaggedArray(counts > 1, fingerprints.bounds), length
        )
        passage, first, n_words = stretches[:, stretches[2] >= min_words]
        words = _split_words(block)
        first_in_block = words.bounds[passage] + first
        starts = words.starts[first_in_block]
        sizes = words.ends[first_in_block + n_words - 1] - starts
        parts = [
            words.data[start : start + size].tobytes()
            for start, size in zip(starts, sizes)
        ]
        return _build_location_table(block, passage, first).append_column(
            "text", pa.array(parts, pa.string())
        )

    return count_fingerprints(
        passages, fingerprints_of, narrow, _PASSAGE_SCHEMA, block_bytes
    )


def _find_later_occurrences(
    passages: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """The word ranges covered by windows that aren't the first with their words."""

    def claims_of(block: pa.Table) -> RaggedArray:
        words = _split_words(block)
        high, low = (shingle_hashes(words.hashes(seed), length) for seed in (1, 2))
        claims = np.empty(len(high.values), _OCCURRENCE_DTYPE)
        claims["high"], claims["low"] = high.values, low.values
        claims["order_id"] = np.repeat(block["order_id"].to_numpy(), high.lengths)
        claims["word"] = concat_ranges(block["first_word"].to_numpy(), high.lengths)
        return RaggedArray(claims, high.bounds)

    def ask(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        earliest, _ = _find_first_occurrences(claims_of(block).values)
        return earliest["high"], earliest

    def pool(_: np.ndarray, claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _find_first_occurrences(claims)

    def lost(claims: np.ndarray) -> np.ndarray:
        return _is_later_occurrence(claims, *_find_first_occurrences(claims))

    def share(claims: np.ndarray, lost_elsewhere: np.ndarray) -> np.ndarray:
        return lost_elsewhere | lost(claims)

    def to_cuts(block: pa.Table, lost_elsewhere: np.ndarray) -> pa.Table:
        claims = claims_of(block)
        earliest, group = _find_first_occurrences(claims.values)
        later = lost_elsewhere[group] | _is_later_occurrence(
            claims.values, earliest, group
        )
        passage, first, n_words = _windows_to_word_ranges(
            RaggedArray(later, claims.bounds), length
        )
        return _build_location_table(block, passage, first).append_column(
            "n_words", pa.array(n_words)
        )

    inquiry = ExchangeProtocol(
        _OCCURRENCE_DTYPE, np.dtype(bool), ask, pool, lost, share, to_cuts
    )
    # A claim takes several times the memory of a counted fingerprint.
    return run_exchange(passages, inquiry, _CUT_SCHEMA, max(block_bytes // 2, 1))


def _find_first_occurrences(claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first claim on each window, ordered by fingerprint, and each claim's index among them."""
    order = np.argsort(claims["high"])
    new = run_start_mask(claims["high"][order])
    if (run_start_mask(claims["low"][order]) & ~new).any():
        order = np.lexsort((claims["low"], claims["high"]))
        new = run_start_mask(claims["high"][order]) | run_start_mask(
            claims["low"][order]
        )
    group = np.empty(len(claims), np.int64)
    group[order] = np.cumsum(new) - 1

    earliest = claims[order[new]]
    ids = earliest["order_id"].copy()
    words = np.full(len(earliest), 2**32 - 1, np.uint32)
    np.minimum.at(ids, group, claims["order_id"].copy())
    in_first_document = claims["order_id"] == ids[group]
    np.minimum.at(words, group[in_first_document], claims["word"][in_first_document])
    earliest["order_id"], earliest["word"] = ids, words
    return earliest, group


def _is_later_occurrence(
    claims: np.ndarray, earliest: np.ndarray, group: np.ndarray
) -> np.ndarray:
    other_document = claims["order_id"] != earliest["order_id"][group]
    return other_document | (claims["word"] != earliest["word"][group])


def _windows_to_word_ranges(marked_windows: RaggedArray, length: int) -> np.ndarray:
    """Passage, first word and number of words of each run of marked windows, as three rows."""
    starts, ends = runs(marked_windows)
    passage = np.searchsorted(marked_windows.bounds, starts, "right") - 1
    return np.stack(
        [passage, starts - marked_windows.bounds[passage], ends - starts + length - 1]
    )


def _build_location_table(
    block: pa.Table, passage: np.ndarray, first: np.ndarray
) -> pa.Table:
    first_word = pa.array(block["first_word"].to_numpy()[passage] + first)
    keys = block.select(["order_id", "text_key"]).take(passage)
    return keys.append_column("first_word", first_word)


def _split_words(block: pa.Table) -> WordSpans:
    return WordSpans.of(RaggedArray.from_bytes(block["text"]))


def _apply_cuts_to_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Apply the cuts. The new text is null where nothing is cut, which saves sending it back."""
    for all_texts, all_cuts in batches:
        done = 0
        for texts in iter_slices(all_texts):
            yield _apply_cuts(
                RaggedArray.from_bytes(texts), all_cuts[done : done + len(texts)]
            )
            done += len(texts)


def _apply_cuts(texts: RaggedArray, cuts: pa.ListArray) -> pa.Array:
    words = WordSpans.of(texts)
    first, n_words = (field.to_numpy() for field in cuts.flatten().flatten())
    first = first + np.repeat(words.bounds[:-1], cuts.value_lengths().to_numpy())
    removed = np.zeros(len(words.starts), bool)
    removed[concat_ranges(first, n_words)] = True
    n_removed = np.diff(lengths_to_bounds(removed)[words.bounds])

    kept = np.repeat(n_removed > 0, texts.lengths)
    starts, ends = runs(RaggedArray(removed, words.bounds))
    text_ends = texts.bounds[np.searchsorted(words.bounds, starts, "right")]
    next_words = np.append(words.starts, len(kept))[ends]
    for start, end in zip(words.starts[starts], np.minimum(next_words, text_ends)):
        kept[start:end] = False
    new_texts = pc.if_else(n_removed > 0, texts.where(kept).to_bytes(pa.string()), None)
    columns = [new_texts, np.diff(words.bounds), n_removed]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
