from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from dnsferry.llm.bpe import BytePairCodec
from dnsferry.llm.tables import TOKENIZER_FILE


@pytest.fixture(scope="session")
def tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def codec(tokenizer_path: Path) -> BytePairCodec:
    return BytePairCodec(tokenizer_path)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path: Path) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path))
