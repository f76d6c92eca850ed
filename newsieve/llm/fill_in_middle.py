"""Fill-in-the-middle (FIM): move the middle span of a text to its end to train a model on infilling.

The transformation follows Bavarian et al., "Efficient Training of Language Models to Fill in the
Middle" (2022). Texts are split at unit boundaries, where a unit is a run of ASCII letters or any
other single code point. A `rank_index` over all boundaries maps a sampled rank to an offset.

Only the `index_boundaries` step runs Python code. Its result can be persisted, so that each epoch's
splits are computed with native Spark expressions. Nothing in this module triggers a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsieve.llm import rank_index
from newsieve.llm.arrays import RaggedArray
from newsieve.llm.texts import map_texts, text_or_empty

PLAIN, PSM, SPM = "plain", "psm", "spm"
INDEX_COLUMN = "boundary_index"

_RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class Sentinels:
    """The tokens that mark the start of each segment. No token may overlap another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        token_suffixes = tuple(
            token[i:] for token in self.all for i in range(1, len(token))
        )
        has_nested_token = any(
            inner in outer for inner, outer in permutations(self.all, 2)
        )
        if has_nested_token or any(
            token.startswith(token_suffixes) for token in self.all
        ):
            raise ValueError(
                "sentinels that can overlap would make an output ambiguous"
            )

    @property
    def all(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle tokens."""
        return self.prefix, self.suffix, self.middle


@dataclass(frozen=True)
class FimRates:
    """`percent` of the texts are transformed, and `spm_percent` of those put the suffix first."""

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20


def fill_in_middle(
    docs: DataFrame, rates: FimRates = FimRates(), sentinels: Sentinels = Sentinels()
) -> DataFrame:
    """Index each full ``text`` and apply `transform`, without keeping the index column."""
    return _apply_fim(docs, _fit_boundary_index(rank_index.MAX_ERROR), rates, sentinels)


def index_boundaries(
    docs: DataFrame, max_error: int = rank_index.MAX_ERROR
) -> DataFrame:
    """Add ``boundary_index``, which maps n to the code point offset after n units of ``text``.

    Null is treated as empty text, which has one boundary. Fitting a very long text takes about 40
    bytes per unit. All rows and columns are preserved, except that an existing index is replaced.
    """
    return docs.withColumn(INDEX_COLUMN, _fit_boundary_index(max_error))


def transform(
    indexed_df: DataFrame,
    rates: FimRates = FimRates(),
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the FIM text as ``output``.

    `indexed_df` is the output of `index_boundaries`. Both split points and the form are derived
    from a hash of the seed and ``doc_id`` (or the text if the id is null), so retries and duplicate
    rows give the same result. Equal split points produce an empty middle. The form is 'psm'
    (prefix, suffix, middle), 'spm' (suffix first) or 'plain'. Texts that are null, empty or contain
    a sentinel are always plain: the output is the original text, with null as empty, and both
    lengths are null. Other columns are preserved unless their names collide with a result column.
    Empty input produces empty output.
    """
    return _apply_fim(indexed_df, F.col(INDEX_COLUMN), rates, sentinels)


def restore_text(df: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add ``restored``, the original text reconstructed from only ``output`` and ``form``.

    It is null if either column is null, the form is unknown or the output doesn't match the form.
    """
    output, form = F.col("output"), F.col("form")

    def extract_segments(*tokens: str) -> list[Column]:
        first, second, third = (F.instr(output, token) for token in tokens)
        starts = [
            pos + len(token) for pos, token in zip((first, second, third), tokens)
        ]
        ends = [second, third, F.length(output) + 1]
        well_formed = (first == 1) & (first < second) & (second < third)
        return [
            F.when(well_formed, F.substr(output, start, end - start))
            for start, end in zip(starts, ends)
        ]

    prefix, suffix, middle = extract_segments(
        sentinels.prefix, sentinels.suffix, sentinels.middle
    )
    text = F.when(form == PLAIN, output).when(
        form == PSM, F.concat(prefix, middle, suffix)
    )
    suffix, prefix, middle = extract_segments(
        sentinels.suffix, sentinels.prefix, sentinels.middle
    )
    return df.withColumn(
        "restored", text.when(form == SPM, F.concat(prefix, middle, suffix))
    )


def unit_boundaries(texts: RaggedArray) -> RaggedArray:
    """Return the code point offset of each unit in each UTF-8 text, followed by the text length."""
    leading_bytes = texts.where(texts.values & 0xC0 != 0x80)
    # Append a non-letter terminator to each text; its position is the text's final boundary.
    lowercased = np.insert(leading_bytes.values, leading_bytes.bounds[1:], 0) | 0x20
    bounds = leading_bytes.bounds + np.arange(len(texts) + 1)
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    unit_starts = np.flatnonzero(~(is_letter & np.append(False, is_letter[:-1])))
    unit_bounds = np.searchsorted(unit_starts, bounds)
    return RaggedArray(
        unit_starts - np.repeat(bounds[:-1], np.diff(unit_bounds)), unit_bounds
    )


def _fit_boundary_index(max_error: int) -> Column:
    if not 0 <= max_error <= rank_index.MAX_ERROR:
        raise ValueError(f"the error bound lies between 0 and {rank_index.MAX_ERROR}")

    def fit_batch(texts: pa.Array) -> pa.Array:
        return rank_index.fit_index(
            unit_boundaries(RaggedArray.from_bytes(texts)), max_error
        )

    return map_texts(fit_batch, rank_index.INDEX_TYPE, _SLICE_BYTES)


def _apply_fim(
    docs: DataFrame, index: Column, rates: FimRates, sentinels: Sentinels
) -> DataFrame:
    sampling_key = F.coalesce(F.col("doc_id").cast("string"), text_or_empty())
    hashed_df = docs.drop(*_RESULT_COLUMNS).select(
        F.struct("*").alias("row"),
        text_or_empty().alias("text"),
        index.alias("index"),
        F.sha2(F.concat(F.lit(f"{rates.seed}:"), sampling_key), 256).alias("digest"),
    )

    text, index = F.col("text"), F.col("index")
    random_ints = [
        F.conv(F.substring("digest", pos, 8), 16, 10).cast("long")
        for pos in (1, 9, 17, 25)
    ]
    n_units = rank_index.last_rank(index)
    split_ranks = [value % (n_units + 1) for value in random_ints[:2]]
    is_plain = (text == "") | (random_ints[2] % 100 >= rates.percent)
    for token in sentinels.all:
        is_plain |= text.contains(token)
    form = (
        F.when(is_plain, PLAIN)
        .when(random_ints[3] % 100 < rates.spm_percent, SPM)
        .otherwise(PSM)
    )
    splits_df = hashed_df.withColumns(
        {
            "n_units": n_units,
            "form": form,
            "low": F.least(*split_ranks),
            "high": F.greatest(*split_ranks),
        }
    )

    form = F.col("form")
    low = F.col("low")
    high = F.col("high")
    offsets = {
        name: rank_index.exact_offset(index, F.col(name)) for name in ("low", "high")
    }
    prefix = F.concat(F.lit(sentinels.prefix), F.left(text, low.cast("int")))
    middle = F.concat(F.lit(sentinels.middle), F.substr(text, low + 1, high - low))
    suffix = F.concat(F.lit(sentinels.suffix), F.substr(text, high + 1))
    reordered = F.when(form == PSM, F.concat(prefix, suffix, middle))
    return splits_df.withColumns(offsets).select(
        "row.*",
        "n_units",
        "form",
        F.when(form != PLAIN, low).alias("prefix_chars"),
        F.when(form != PLAIN, high - low).alias("middle_chars"),
        reordered.when(form == SPM, F.concat(suffix, prefix, middle))
        .otherwise(text)
        .alias("output"),
    )
