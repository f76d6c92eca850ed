r"""Streaming pre-tokenisation: split a byte stream into pieces that BPE merges never cross.

The pieces are the matches of the byte-level pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``, and special tokens.
A piece boundary depends only on a few surrounding characters, so the stream can be split without
buffering an entire match.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# This byte never occurs in valid UTF-8, so it can terminate each text in a stream.
END_OF_TEXT = 0xFF

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
_CONTEXT_BYTES = 16
_OTHER, _LETTER, _NUMBER, _BLANK, _EDGE = range(5)


class PreTokenizer:
    """Finds piece boundaries in a byte stream, buffering only a small context window."""

    def __init__(self, special_tokens: Collection[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._context = _CONTEXT_BYTES + max(map(len, special_tokens), default=0)
        self._byte_kinds = np.full(256, _EDGE, np.uint8)
        self._byte_kinds[:128] = _classify_characters(
            [chr(byte) for byte in range(128)]
        )
        self._held = np.empty(0, np.uint8)
        self._released = 0

    def feed(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Consume a chunk and return the next bytes with enough context and a piece-start mask."""
        window = np.concatenate([self._held, chunk])
        is_terminated = len(window) and window[-1] == END_OF_TEXT
        start = self._released
        end = len(window) if is_terminated else max(len(window) - self._context, start)
        num_discarded = max(end - self._context, 0)
        self._held, self._released = window[num_discarded:].copy(), end - num_discarded
        return window[start:end], self._starts(window)[start:end]

    def _starts(self, window: np.ndarray) -> np.ndarray:
        data = np.concatenate([window, np.full(4, END_OF_TEXT, np.uint8)])
        special_spans = (
            [m.span() for m in self._specials.finditer(window)]
            if self._specials
            else []
        )
        for start, end in special_spans:
            data[start:end] = END_OF_TEXT

        is_char_start = (data & 0xC0) != 0x80
        classes = self._character_kinds(data)[is_char_start]
        class_changed = classes != np.roll(classes, 1)
        is_whitespace = classes == _BLANK
        follows_space = np.roll(data == 0x20, 1)[is_char_start]
        starts = np.zeros(len(data), bool)
        starts[is_char_start] = (
            class_changed & ~follows_space
            | is_whitespace & (np.roll(classes, -1) < _BLANK)
            | (classes == _EDGE)
        )

        apostrophes = np.flatnonzero(starts & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[data[matches + offset] == byte]
            starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
        for start, end in special_spans:
            starts[start + 1 : end] = False
        return starts

    def _character_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of each character, stored at the position of its first byte."""
        classes = np.frombuffer(bytearray(data).translate(self._byte_kinds), np.uint8)
        lead_indices = np.flatnonzero((data >= 0xC0) & (data != END_OF_TEXT))
        shift_bits = np.uint32(8) * (data[lead_indices] < 0xE0) + np.uint32(8) * (
            data[lead_indices] < 0xF0
        )
        uint32_view = np.ndarray(len(data) - 3, ">u4", data, strides=(1,))
        inverse, uniques = pd.factorize(
            uint32_view[lead_indices].astype(np.uint32) >> shift_bits
        )
        encoded_chars = (int(code).to_bytes(4, "big") for code in uniques)
        classes[lead_indices] = _classify_characters(
            [utf8.decode(errors="replace")[-1] for utf8 in encoded_chars]
        )[inverse]
        return classes


def _classify_characters(characters: list[str]) -> np.ndarray:
    column = pa.array(characters, pa.string())
    masks = (
        pc.utf8_is_alpha(column),
        pc.utf8_is_numeric(column),
        pc.match_substring_regex(column, _WHITE_SPACE),
    )
    return np.select(
        [np.array(mask, bool) for mask in masks], [_LETTER, _NUMBER, _BLANK], _OTHER
    )
