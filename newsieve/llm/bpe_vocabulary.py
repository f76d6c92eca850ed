"""Load a byte-level BPE vocabulary from a tokenizer file and compute its merge lookahead."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Limits the broadcast size, at about 30 bytes per token.
MAX_TOKENS = 2**21

# Tokenizer files map these bytes to the same code point, and the rest to U+0100, U+0101 and so on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: `tokens` maps id to bytes, `merges` rank to (left, right, merged) ids."""

    tokens: list[bytes]
    merges: np.ndarray
    specials: dict[bytes, int]
    byte_ids: np.ndarray
    lookahead: int

    @classmethod
    def of(
        cls,
        tokens: list[bytes],
        pairs: Sequence[tuple[bytes, bytes]],
        special_tokens: dict[bytes, int] | None = None,
    ) -> Vocabulary:
        """Build from tokens ordered by id and merge pairs ordered by rank."""
        special_tokens = special_tokens or {}
        ids = {token: token_id for token_id, token in enumerate(tokens)}
        if len(tokens) > MAX_TOKENS or any(
            bytes([byte]) not in ids for byte in range(256)
        ):
            raise ValueError(
                f"a vocabulary has all 256 bytes and at most {MAX_TOKENS} tokens"
            )
        suffixes = tuple(
            token[i:] for token in special_tokens for i in range(1, len(token))
        )
        if any(token.startswith(suffixes) for token in special_tokens):
            raise ValueError(
                "special tokens that can overlap have no bounded lookahead"
            )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        lookahead = compute_lookahead(merges, [len(token) for token in tokens])
        return cls(
            tokens,
            np.array(merges, np.int32).reshape(-1, 3),
            special_tokens,
            byte_ids,
            lookahead,
        )

    @classmethod
    def from_json(cls, content: bytes | str) -> Vocabulary:
        """Parse a `tokenizers` library JSON file, rejecting anything but plain byte-level BPE."""
        spec = json.loads(content)
        _validate_byte_level_bpe(spec)
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}

        def token_to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        special_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {token_id: token for token, token_id in special_tokens.items()}
        for token, token_id in spec["model"]["vocab"].items():
            if token_id not in id_to_token:
                id_to_token[token_id] = token_to_bytes(token)
        merges = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        pairs = [
            (token_to_bytes(left), token_to_bytes(right)) for left, right in merges
        ]
        return cls.of(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)],
            pairs,
            special_tokens,
        )


def compute_lookahead(
    merges: Sequence[tuple[int, int, int]], token_lengths: Sequence[int]
) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    Further input can only change tokens through a chain of merges of increasing rank, each of which
    consumes one more token to the left. `max_distance` tracks how far before the end of the input
    an unstable token can start, given the merges so far. The bound assumes that no token is
    produced after a merge has used it, which holds for any merge list from BPE training.
    """
    max_distance = [0] * len(token_lengths)
    used_ids = set()
    for left, right, merged in merges:
        used_ids.update((left, right))
        if merged in used_ids:
            raise ValueError("a merge makes a token that an earlier merge uses")
        max_distance[left] = max(
            max_distance[left], max_distance[right] + token_lengths[left]
        )
        max_distance[merged] = max(max_distance[merged], max_distance[left])
    return max(max_distance)


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
