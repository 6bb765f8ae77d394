"""Fixtures for the text operators. Vocabularies are loaded from TOKENIZER_DIR."""

from collections.abc import Callable
from functools import cache

import pytest
from tokenizers import Tokenizer

from furlong.llm.queries import END_ID
from furlong.llm.tokenizing import vocabulary_path


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str, str | None], list[int]]:
    """Return a reference encoder that runs `tokenizers` on the full text and appends END_ID."""

    @cache
    def load_tokenizer(name: str) -> Tokenizer:
        tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
        tokenizer.encode_special_tokens = True
        return tokenizer

    return lambda name, text: [
        *load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
