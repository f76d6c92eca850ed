"""Detect and mask personally identifiable information (PII).

Regular expressions find candidate spans, validators such as Luhn and mod-97 check them, and context
words adjust their scores. There is no shuffle, and only texts with a match become Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsieve.llm.pii_kinds import BASE_RECOGNIZERS, RECOGNIZERS, PiiRecognizer
from newsieve.llm.texts import map_texts

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, OPPOSITION = 0.25, 0.2

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"
_SLICE_BYTES = 2**23


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and the end is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def find_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    kinds: Sequence[PiiRecognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``spans``, the PII detected in each full ``text``, sorted by start and then by kind.

    For each kind, candidates are the leftmost non-overlapping matches, and a candidate that fails
    validation isn't retried. Spans of different base kinds may overlap, but a span of any other
    kind is dropped if spans of earlier kinds fully cover it. Null and empty texts have no spans.
    Rows are processed independently, regardless of duplicates or other columns. Other columns are
    preserved, except that an existing ``spans`` is replaced. Empty input produces empty output.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans_by_row(texts, min_score, kinds)
        span_type = pa.struct(
            zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64()))
        )
        return pa.array(
            [spans_by_row.get(row, ()) for row in range(len(texts))],
            pa.list_(span_type),
        )

    return docs.withColumn("spans", map_texts(detect_batch, _SPANS_TYPE, _SLICE_BYTES))


def mask_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    kinds: Sequence[PiiRecognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each `find_personal_data` span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, named after the first. Texts without spans,
    including null and empty ones, are unchanged. All rows are kept, including duplicates, and other
    columns are preserved. Empty input produces empty output.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans_by_row(texts, min_score, kinds)
        masked = {
            row: _mask_spans(texts[row].as_py(), spans)
            for row, spans in spans_by_row.items()
            if spans
        }
        return pa.array([masked.get(row) for row in range(len(texts))], pa.string())

    return docs.withColumn(
        "text", F.coalesce(map_texts(mask_batch, "string", _SLICE_BYTES), "text")
    )


def find_spans(
    text: str,
    min_score: float = MIN_SCORE,
    kinds: Sequence[PiiRecognizer] = RECOGNIZERS,
) -> list[Span]:
    """Return the PII spans in a single text."""
    base_names = {recognizer.name for recognizer in BASE_RECOGNIZERS}
    spans, covered = [], np.zeros(len(text), bool)
    for recognizer in kinds:
        for span in _iter_validated_spans(text, recognizer):
            is_eligible = (
                recognizer.name in base_names
                or not covered[span.start : span.end].all()
            )
            if span.score >= min_score and is_eligible:
                covered[span.start : span.end] = True
                spans.append(span)
    return sorted(spans, key=lambda span: span.start)


def _find_spans_by_row(
    texts: pa.Array, min_score: float, kinds: Sequence[PiiRecognizer]
) -> dict[int, list[Span]]:
    combined_pattern = "|".join(f"(?:{recognizer.pattern})" for recognizer in kinds)
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, combined_pattern))
    candidates = texts.take(rows)
    match_flags = zip(
        *(
            pc.match_substring_regex(candidates, recognizer.pattern).to_pylist()
            for recognizer in kinds
        )
    )
    return {
        row: find_spans(
            text,
            min_score,
            [recognizer for recognizer, has_match in zip(kinds, flags) if has_match],
        )
        for row, text, flags in zip(
            rows.to_pylist(), candidates.to_pylist(), match_flags
        )
    }


def _iter_validated_spans(text: str, recognizer: PiiRecognizer) -> Iterator[Span]:
    for match in regex.finditer(
        f"{recognizer.before}(?:{recognizer.pattern}){recognizer.after}", text
    ):
        if recognizer.confirm(match[0]):
            context = _context_words(text, *match.span())
            score = recognizer.score + SUPPORT * (
                not context.isdisjoint(recognizer.supporting.split())
            )
            score -= OPPOSITION * (not context.isdisjoint(recognizer.opposing.split()))
            yield Span(recognizer.name, *match.span(), round(min(max(score, 0), 1), 6))


def _context_words(text: str, start: int, end: int) -> set[str]:
    """Return the lowercased whole words within `CONTEXT_CHARACTERS` of a span."""
    window_start = start - CONTEXT_CHARACTERS - 1
    window_end = end + CONTEXT_CHARACTERS + 1
    context = f"{' ' * (window_start < 0)}{text[max(window_start, 0) : start]} {text[end:window_end]}"
    return set(
        regex.split(r"\W+", context.lower() + " " * (window_end > len(text)))[1:-1]
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]
