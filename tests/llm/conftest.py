"""Shared fixtures that load the same tokenizer with this library and with `tokenizers`."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from newsieve.llm import bpe


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR must name the folder of the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir):
    return bpe.load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / bpe.DEFAULT_TOKENIZER))
