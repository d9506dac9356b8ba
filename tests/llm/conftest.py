import os
from collections.abc import Callable

import pytest
import tokenizers

from stormledger.llm.tokenization import DEFAULT_TOKENIZER, Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.load(spark)


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text to token IDs using `tokenizers` directly."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
