"""Build token counters from tokenizer files, versioned by a digest."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from importlib import metadata

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from newsieve.llm import bpe
from newsieve.llm.bpe_vocabulary import Vocabulary
from newsieve.llm.texts import broadcast_model

# Maps non-null texts to their token counts.
TokenCounter = Callable[[pa.Array], np.ndarray]

# Caps the broadcast size.
MAX_FILE_BYTES = 2**26

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Included in the version digest. Update it whenever a change to this module could alter a count.
_COUNTING_RULES = "1: whole text, no added tokens, no truncation, no padding"


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a tokenizer file and the library that defines its format."""

    library: str
    content: bytes

    @classmethod
    def load(cls, path: str | None = None) -> TokenizerFile:
        """Read a local `tokenizers` (``.json``) or `sentencepiece` (``.model``) file.

        Defaults to the 50k byte-level tokenizer in ``$TOKENIZER_DIR``.
        """
        file = bpe.resolve_tokenizer_path(path)
        if file.suffix not in _LIBRARIES or file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{file} is no .json or .model file of up to {MAX_FILE_BYTES} bytes"
            )
        return cls(_LIBRARIES[file.suffix], file.read_bytes())

    @property
    def version(self) -> str:
        """A hex digest of everything that affects counts: file, library version and counting rules."""
        header = f"{self.library} {metadata.version(self.library)} {_COUNTING_RULES}\n"
        return hashlib.sha256(header.encode() + self.content).hexdigest()

    def broadcast(self, spark: SparkSession) -> Callable[[], TokenCounter]:
        """Broadcast the tokenizer and return a factory that tasks call to create a counter.

        Plain byte-level BPE uses the streaming encoder in `bpe`, which produces the same ids as the
        library, several times faster and in bounded memory. Any other file falls back to importing
        the library, which holds all tokens of a text in memory at once.
        """
        if self.library == "sentencepiece":
            get_file = broadcast_model(spark, self)
            return lambda: get_file()._sentencepiece_counter()
        try:
            get_vocabulary = broadcast_model(spark, Vocabulary.from_json(self.content))
        except ValueError:
            get_file = broadcast_model(spark, self)
            return lambda: get_file()._tokenizers_counter()
        return lambda: partial(_count_with_stream_encoder, get_vocabulary())

    def _tokenizers_counter(self) -> TokenCounter:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return _make_batch_counter(
            lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        )

    def _sentencepiece_counter(self) -> TokenCounter:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=self.content)
        return _make_batch_counter(lambda text: len(processor.encode(text)))


def _count_with_stream_encoder(vocabulary: Vocabulary, texts: pa.Array) -> np.ndarray:
    return bpe.encode_texts(texts, vocabulary).lengths


def _make_batch_counter(count_fn: Callable[[str], int]) -> TokenCounter:
    return lambda texts: np.fromiter(
        map(count_fn, texts.to_pylist()), np.int64, len(texts)
    )
