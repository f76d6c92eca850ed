"""Whitespace tokenization of UTF-8 texts, and 64-bit hashing of words and word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from newsieve.llm.arrays import RaggedArray, lengths_to_bounds, concat_ranges, runs

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Word byte ranges for a batch of texts. Text `i` has words `bounds[i]` to `bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> WordSpans:
        """Split on ASCII whitespace: space and the control characters tab to carriage return."""
        data = texts.values
        starts, ends = runs(
            RaggedArray((data != 0x20) & ((data < 0x09) | (data > 0x0D)), texts.bounds)
        )
        return cls(data, starts, ends, np.searchsorted(starts, texts.bounds))

    def hashes(self, seed: int = 0) -> RaggedArray:
        """Return each text's word hashes. Words of any length are hashed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(
            offsets: np.ndarray, remaining: np.ndarray, chunk_idx: np.ndarray
        ) -> np.ndarray:
            key = mix64(chunk_idx.astype(np.uint64) + np.uint64((seed << 32) + 1))
            return mix64(
                (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]) ^ key
            )

        lengths = self.ends - self.starts
        hashes = (
            hash_chunks(self.starts, lengths, np.zeros(1))
            + lengths.view(np.uint64) * _GOLDEN_GAMMA
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        chunk_idx = concat_ranges(1, n_extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_idx] + 8 * chunk_idx,
            lengths[word_idx] - 8 * chunk_idx,
            chunk_idx,
        )
        np.add.at(hashes, word_idx, chunk_hashes)
        return RaggedArray(hashes, self.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on the argument order."""
    return mix64(first * _GOLDEN_GAMMA + second)


def shingle_hashes(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Hash every shingle of `shingle_size` consecutive words in each text, in order."""
    hashes, window_size = words.values, 1
    while window_size < shingle_size:
        step = min(window_size, shingle_size - window_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        window_size += step
    counts = np.maximum(words.lengths - shingle_size + 1, 0)
    return RaggedArray(
        hashes[concat_ranges(words.bounds[:-1], counts)], lengths_to_bounds(counts)
    )
