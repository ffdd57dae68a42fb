import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cohortcast.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="session")
def plain_ids(tokenizer_definition):
    """Return a function that computes reference token ids by passing a whole text directly to the tokenizer."""
    tokenizer = Tokenizer.from_str(tokenizer_definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
