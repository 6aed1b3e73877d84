import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from terrapanel.llm.bpe import DEFAULT_TOKENIZER, BytePairCodec


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(spark)
