"""Fixtures for the corpus operators. ``TOKENIZER_DIR`` points to the directory of vocabulary files."""

import pytest

from lorehouse.llm.queries import TOKENIZER
from lorehouse.llm.vocabulary import tokenizer_path
from tests.llm.corpus import TextGenerator


@pytest.fixture
def prose():
    return TextGenerator(0)


@pytest.fixture(scope="session")
def tokenizer_file():
    return tokenizer_path(TOKENIZER)
