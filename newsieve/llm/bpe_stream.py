"""Streaming BPE encoder (bytes to token ids) and decoder (token ids to text)."""

from __future__ import annotations

import codecs
import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from newsieve.llm.arrays import RaggedArray
from newsieve.llm.bpe_pieces import END_OF_TEXT, PreTokenizer
from newsieve.llm.bpe_vocabulary import MAX_TOKENS, Vocabulary

# Sentinel id that the encoder emits for the `END_OF_TEXT` byte.
END_ID = MAX_TOKENS

_SHORT_PIECE_BYTES = 32
_STEP_BYTES = 8192
_REMOVED_ID = -1


class StreamEncoder:
    """Encodes arbitrarily chunked UTF-8 to token ids, emitting each as soon as it is stable.

    A token is stable once its piece has ended or at least `Vocabulary.lookahead` bytes follow it.
    Only unstable bytes are buffered between chunks, regardless of text or piece length.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._splitter = PreTokenizer(vocabulary.specials)
        self._whole_pieces = {**vocabulary.specials, bytes([END_OF_TEXT]): END_ID}
        self._pairs = pd.Index(
            _pair_keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        )
        self.unstable = np.empty(0, np.uint8)

    def feed(self, chunk: np.ndarray) -> np.ndarray:
        """Consume a chunk and return the newly stable ids. `END_OF_TEXT` flushes prior input."""
        data, starts = self._splitter.feed(chunk)
        bounds = np.flatnonzero(starts) + len(self.unstable)
        data = np.concatenate([self.unstable, data])
        if len(data) and data[-1] == END_OF_TEXT:
            bounds = np.append(bounds, len(data))
        bounds = np.append(0, bounds[bounds > 0])

        complete_ids = self._encode_pieces(RaggedArray(data[: bounds[-1]], bounds))
        stable_ids, unstable_bytes = self._stable_tokens(data[bounds[-1] :])
        self.unstable = unstable_bytes.copy()
        return np.concatenate([complete_ids, np.array(stable_ids, np.int32)])

    def _encode_pieces(self, pieces: RaggedArray) -> np.ndarray:
        """Encode complete pieces, running the merges only once per distinct piece."""
        dict_array = pieces.to_bytes().dictionary_encode()
        distinct = RaggedArray.from_bytes(dict_array.dictionary)
        ids = np.full(len(distinct.values), _REMOVED_ID, np.int32)
        pending_lengths = distinct.lengths
        for piece, token in self._whole_pieces.items():
            if (row := pc.index(dict_array.dictionary, piece).as_py()) >= 0:
                ids[distinct.bounds[row]], pending_lengths[row] = token, 0
        for row in np.flatnonzero(pending_lengths > _SHORT_PIECE_BYTES):
            start, end = distinct.bounds[row : row + 2]
            tokens, remainder = self._stable_tokens(distinct.values[start:end])
            tokens += self._merge_window(remainder)
            ids[start : start + len(tokens)], pending_lengths[row] = tokens, 0
        self._merge_side_by_side(distinct, pending_lengths, ids)
        tokens = RaggedArray(ids, distinct.bounds).where(ids != _REMOVED_ID)
        return RaggedArray.from_bytes(
            tokens.to_bytes().take(dict_array.indices), np.int32
        ).values

    def _stable_tokens(self, piece: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Return the stable token ids and the remaining bytes of a possibly incomplete piece."""
        lookahead = self._vocabulary.lookahead
        token_bytes = self._vocabulary.tokens
        stable_ids = []
        while len(piece) > lookahead:
            window = piece[: lookahead + _STEP_BYTES]
            consumed = 0
            for token in self._merge_window(window):
                if consumed + len(token_bytes[token]) + lookahead > len(window):
                    break
                stable_ids.append(token)
                consumed += len(token_bytes[token])
            if not consumed:
                break
            piece = piece[consumed:]
        return stable_ids, piece

    def _merge_window(self, window: np.ndarray) -> list[int]:
        """Apply BPE merges to a byte window, lowest rank first, breaking ties left to right."""
        ids = [*self._vocabulary.byte_ids[window].tolist(), _REMOVED_ID]
        prev_index = list(range(-1, len(ids)))
        next_index = list(range(1, len(ids) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if merge := self._merge_of.get((ids[left], ids[right])):
                heapq.heappush(heap, (merge, left, right))

        for left in range(len(window) - 1):
            push_candidate(left, left + 1)
        while heap:
            merge, left, right = heapq.heappop(heap)
            if self._merge_of.get((ids[left], ids[right])) == merge:
                ids[left], ids[right] = merge[1], _REMOVED_ID
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return [token for token in ids if token != _REMOVED_ID]

    def _merge_side_by_side(
        self, pieces: RaggedArray, lengths: np.ndarray, out: np.ndarray
    ) -> None:
        """Vectorised `_merge_window` for short pieces; writes ids to `out` at each piece's offset.

        Pieces of equal length form a matrix. Each iteration applies the lowest-rank merge in every
        row, then batches those rows with the pieces that are one token shorter. A trailing sentinel
        column that never merges serves as the neighbour at both ends.
        """
        max_length = int(lengths.max(initial=0))
        starts = np.empty(0, np.int64)
        ids = np.empty((0, max_length + 1), np.int32)
        ranks = self._ranks(ids, ids)
        for width in range(max_length, 0, -1):
            new_starts = pieces.bounds[:-1][lengths == width]
            columns = np.arange(width)
            new_ids = np.full((len(new_starts), width + 1), END_ID, np.int32)
            new_ids[:, :-1] = self._vocabulary.byte_ids[
                pieces.values[new_starts[:, None] + columns]
            ]
            starts = np.append(starts, new_starts)
            ids = np.vstack([ids, new_ids])
            ranks = np.vstack(
                [ranks, self._ranks(new_ids, np.roll(new_ids, -1, axis=1))]
            )

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_rank < len(self._pairs)
            out[starts[~can_merge, None] + columns] = ids[~can_merge, :-1]

            keep_mask = can_merge[:, None] & (
                np.arange(width + 1) != merge_pos[:, None]
            )
            ids = ids[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            starts = starts[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.arange(len(ids))
            ids[rows, merge_pos] = merged = self._vocabulary.merges[
                min_rank[can_merge], 2
            ]
            ranks[rows, merge_pos - 1] = self._ranks(ids[rows, merge_pos - 1], merged)
            ranks[rows, merge_pos] = self._ranks(merged, ids[rows, merge_pos + 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge."""
        ranks = self._pairs.get_indexer(_pair_keys(left, right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)

    @cached_property
    def _merge_of(self) -> dict[tuple[int, int], tuple[int, int]]:
        merges = enumerate(self._vocabulary.merges.tolist())
        return {(left, right): (rank, merged) for rank, (left, right, merged) in merges}


class StreamDecoder:
    """Decodes arbitrarily chunked token ids to text.

    It buffers up to three bytes of a partial character that a later token may complete. Invalid
    UTF-8 becomes U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = pa.array(vocabulary.tokens, pa.binary())
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Consume a chunk of ids and return the newly completed characters."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._tokens))]
        return self._utf8.decode(
            RaggedArray.from_bytes(self._tokens.take(valid_ids)).values.tobytes()
        )

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        return self._utf8.decode(b"", final=True)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left * np.int64(2 * MAX_TOKENS + 1021) + right
