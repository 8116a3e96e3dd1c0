import pytest
from tokenizers import Tokenizer

from careledger.llm.queries import PACKING_TOKENIZER, tokenizer_file


@pytest.fixture(scope="session")
def plain_tokenizer() -> Tokenizer:
    """Load the packing tokenizer directly with `tokenizers`, as a reference for encoding whole texts."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return tokenizer
