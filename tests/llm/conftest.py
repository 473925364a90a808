"""Shared tokenizer fixtures for the text processing tests."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.queries import TRAINING_VOCABULARY
from tallyhouse.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TRAINING_VOCABULARY, by_word=True)


@pytest.fixture(scope="session")
def plain_ids(vocabulary: Vocabulary) -> Callable[[str | None], list[int]]:
    """Reference encoder that returns a whole text's token IDs from a single call to the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
