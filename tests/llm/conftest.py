"""Fixtures that load the public tokenizer with this package and with the `tokenizers` library."""

import os
from pathlib import Path

import pytest
import tokenizers

from offblock.llm.bpe.tokenizer import DEFAULT_FILE, Tokenizer


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@pytest.fixture(scope="session")
def tokenizer(spark, tokenizer_file):
    return Tokenizer(spark, str(tokenizer_file))


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_file):
    return tokenizers.Tokenizer.from_file(str(tokenizer_file))
