"""Detect and collapse periodic runs: spans of text that repeat the same sequence of words.

Each document is exploded into overlapping tiles, once for every power-of-two band of periods (1, 2
to 3, 4 to 7, ...), with a tile size that grows with the period. Tiles are searched independently
(`run_tiles`). The resulting fragments are shuffled by document and period and merged into runs.
Tiles are searched in the task that creates them, so only fragments are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.llm.arrays import RaggedArray, lengths_to_bounds, concat_ranges, runs
from newsieve.llm.run_tiles import PeriodBand, find_tile_runs
from newsieve.llm.screening import filter_by_decisions
from newsieve.llm.staging import staged
from newsieve.llm.texts import row_keys, iter_slices, text_or_empty
from newsieve.llm.words import WordSpans
from newsieve.session import get_shuffle_partitions

_KEYS = ["order_id", "text_key"]
_TILE_SCHEMA = (
    "order_id long, text_key long, lowest long, first_word long, words binary"
)
_FRAGMENT_SCHEMA = "order_id long, text_key long, period long, start long, end long"

# Minimum ratio of a tile's length to its overlap with the next tile.
_OVERLAPS_PER_TILE = 4


@dataclass(frozen=True)
class RunCriteria:
    """Run length thresholds: at least `min_words` words and at least `min_repeats` periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("a run repeats its period at least three times")

    def octave(self, min_period: int) -> PeriodBand:
        """Return the search band for periods in ``[min_period, 2 * min_period)``."""
        return PeriodBand(
            min_period,
            max(
                self.min_words - 2 * min_period + 1, (self.min_repeats - 1) * min_period
            ),
        )


@dataclass(frozen=True)
class TilingConfig:
    """Tile size and partitioning settings. Neither affects the result.

    `words` is the minimum stride between tiles. With `spread`, tiles are repartitioned across the
    cluster before they are searched, which helps when a corpus has a few very large documents.
    """

    words: int = 2**13
    spread: bool = False


def find_runs(
    docs: DataFrame,
    rule: RunCriteria = RunCriteria(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Add ``runs``, an array of (``start``, ``period``, ``length``) sorted by start and period.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span of words that
    repeats at its smallest period and is long enough to satisfy `rule`. Runs may overlap or nest,
    and there is no limit on the period.

    Null, empty and blank texts have no runs. Every row is kept and evaluated on its own text,
    regardless of its id or of duplicates. Other columns are preserved, except that an existing
    ``runs`` is replaced. Empty input produces empty output.
    """
    tiles = _tiles(
        docs.select(*row_keys(), text_or_empty().alias("text")), rule, tiling
    )
    doc_runs = staged(_stitch(_find_run_fragments(tiles, rule), rule))
    rows = docs.drop("runs").select(F.struct("*").alias("row"), *row_keys())
    return filter_by_decisions(
        rows, doc_runs, _KEYS, "left", 1 + F.size("runs")
    ).select("row.*", F.coalesce("runs", F.array()).alias("runs"))


def collapse_runs(
    docs: DataFrame,
    rule: RunCriteria = RunCriteria(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Remove from ``text`` every word that falls in a run after that run's first period.

    Each word is removed with its trailing whitespace; the rest of the text is unchanged, and null
    stays null. Adds or replaces ``runs`` as `find_runs` does, with the same edge case handling.
    """
    collapse_udf = F.arrow_udf(_collapse_batches, "string")
    # Most texts have no runs, so avoid serializing those to Python.
    text_with_runs = F.when(F.size("runs") > 0, text_or_empty()).otherwise("")
    text = F.when(F.size("runs") > 0, collapse_udf(text_with_runs, "runs")).otherwise(
        F.col("text")
    )
    return find_runs(docs, rule, tiling).withColumn("text", text)


def _tiles(texts: DataFrame, rule: RunCriteria, tiling: TilingConfig) -> DataFrame:
    """Return one row per tile, with its band's ``lowest`` period and its integer-encoded words.

    Tiles overlap by the band's required match count plus its longest period. This ensures that
    every part of a run falls within a single tile, with enough context to be detected.
    """

    def build_tiles(
        keys: pa.RecordBatch, words: RaggedArray
    ) -> Iterator[pa.RecordBatch]:
        lengths = words.lengths
        for level in range(int(lengths.max() // rule.min_repeats).bit_length()):
            band = rule.octave(2**level)
            overlap = band.matches + 2 * band.lowest
            stride = max(tiling.words, (_OVERLAPS_PER_TILE - 1) * overlap)
            counts = np.maximum(-((overlap - lengths) // stride), 1)
            counts *= lengths >= rule.min_repeats * band.lowest
            doc_idx = np.repeat(np.arange(len(words)), counts)
            first_word = concat_ranges(0, counts) * stride
            starts = words.bounds[doc_idx] + first_word
            ends = np.minimum(starts + stride + overlap, words.bounds[doc_idx + 1])
            tiles = RaggedArray.of(
                [words.values[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            )
            columns = [np.full(len(doc_idx), band.lowest), first_word, tiles.to_bytes()]
            names = [*_KEYS, "lowest", "first_word", "words"]
            yield pa.record_batch([*keys.take(doc_idx).columns, *columns], names)

    def explode_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in iter_slices(batch["text"]):
                yield from build_tiles(
                    batch.select(_KEYS).slice(offset, len(chunk)), _encode_words(chunk)
                )
                offset += len(chunk)

    tiles = texts.mapInArrow(explode_tiles, _TILE_SCHEMA)
    if not tiling.spread:
        return tiles
    return tiles.repartition(
        get_shuffle_partitions(texts.sparkSession), *_KEYS, "lowest", "first_word"
    )


def _encode_words(texts: pa.Array) -> RaggedArray:
    """Dictionary-encode each text's words, so that ids are equal exactly when the words are."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    word_ids = tokens.dictionary_encode().indices.to_numpy()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return RaggedArray(
        word_ids, lengths_to_bounds(token_lists.value_lengths().to_numpy())
    ).where(is_word)


def _find_run_fragments(tiles: DataFrame, rule: RunCriteria) -> DataFrame:
    """Return the periodic spans of every tile, with word offsets relative to the document."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for min_period in batch["lowest"].unique():
                band_tiles = batch.filter(pc.equal(batch["lowest"], min_period))
                words = RaggedArray.from_bytes(band_tiles["words"], np.int32)
                if fragments := list(
                    find_tile_runs(words, rule.octave(min_period.as_py()))
                ):
                    tile_idx, period, start, end = np.array(fragments).T
                    first_word = band_tiles["first_word"].to_numpy()[tile_idx]
                    keys = band_tiles.select(_KEYS).take(tile_idx).columns
                    names = [*_KEYS, "period", "start", "end"]
                    yield pa.record_batch(
                        [*keys, period, first_word + start, first_word + end], names
                    )

    return tiles.mapInArrow(search_tiles, _FRAGMENT_SCHEMA)


def _stitch(fragments: DataFrame, rule: RunCriteria) -> DataFrame:
    """Merge fragments that overlap by at least a full period into each document's ``runs``.

    Fragments from duplicate rows are deduplicated before the shuffle, so the size of a group is
    bounded by the size of one text.
    """
    period = F.col("period")
    starts = F.col("starts")
    ends = F.col("ends")
    spans = F.collect_set(F.struct("start", "end"))
    by_period = fragments.groupBy(*_KEYS, "period").agg(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )

    def is_gap(end, start):
        return F.coalesce(end - start < period, F.lit(True))

    run_starts = F.filter(starts, lambda start, i: is_gap(F.get(ends, i - 1), start))
    run_ends = F.filter(ends, lambda end, i: is_gap(end, F.get(starts, i + 1)))
    merged_spans = F.inline(
        F.arrays_zip(run_starts.alias("start"), run_ends.alias("end"))
    )
    length = F.col("end") - F.col("start")
    run = F.struct("start", "period", length.alias("length"))
    return (
        by_period.select(*_KEYS, "period", merged_spans)
        .where(length >= F.greatest(F.lit(rule.min_words), rule.min_repeats * period))
        .groupBy(*_KEYS)
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )


def _collapse_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, doc_runs in batches:
        offset = 0
        for chunk in iter_slices(texts):
            yield _remove_repeated_words(
                RaggedArray.from_bytes(chunk), doc_runs[offset : offset + len(chunk)]
            )
            offset += len(chunk)


def _remove_repeated_words(texts: RaggedArray, doc_runs: pa.ListArray) -> pa.Array:
    words = WordSpans.of(texts)
    start, period, length = (field.to_numpy() for field in doc_runs.flatten().flatten())
    start = start + np.repeat(words.bounds[:-1], doc_runs.value_lengths().to_numpy())
    is_dropped_word = _interval_mask(start + period, start + length, len(words.starts))

    drop_starts, drop_ends = runs(RaggedArray(is_dropped_word, words.bounds))
    text_ends = texts.bounds[np.searchsorted(words.bounds, drop_starts, "right")]
    next_word_starts = np.append(words.starts, len(texts.values))[drop_ends]
    is_dropped_byte = _interval_mask(
        words.starts[drop_starts],
        np.minimum(next_word_starts, text_ends),
        len(texts.values),
    )
    return texts.where(~is_dropped_byte).to_bytes(pa.string())


def _interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the intervals."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
