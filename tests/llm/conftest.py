"""Shared document and tokenizer fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from boughline.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import EDGE_CASE_DOCS, documents


@pytest.fixture(scope="session")
def awkward(spark):
    return documents(spark, EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def nothing(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def ids_of():
    """Return a reference encoder that tokenizes the full text directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
